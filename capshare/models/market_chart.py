"""Draft pick value chart implied by observed trades.

Pick ``p`` has value ``exp(-decay * (p - 1) ** shape)``. A trade's imbalance is the log ratio of the values given by its
two sides, and the fit minimises mean squared imbalance. Each pass over the trades evaluates the loss, gradient and
approximate Hessian at many parameter settings: first on a grid, then along Gauss-Newton steps from its local minima.
"""

from __future__ import annotations

import math
import warnings
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.matrix_sums import sum_over_batches
from capshare.plans.draft.charts import pick_value_chart
from capshare.plans.draft.trades import with_pick_value
from capshare.rules import STANDARD, Rules
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize
from capshare.sources.tables import read_table

pickle_module_by_value(__name__)

# Each parameter setting is a (log decay, shape) pair.
LOWEST = np.array([math.log(0.001), 0.1])
HIGHEST = np.array([0.0, 1.0])
GRID, MOST_DIPS, MOST_STEPS = (22, 10), 4, 60
STEP_SIZES = np.array([0, 1 / 64, 1 / 16, 1 / 4, 1 / 2, 3 / 4, 1, 3 / 2, 2, 4])


def extract_pick_swaps(trades: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return distinct two-team, single-draft pick swaps in the study period, with occurrence counts in ``trades``.

    ``picks`` is sorted, with one side's picks negated, and ``times`` holds the number of times each pick is given.
    """
    in_study_period = f"season BETWEEN {rules.first_year} AND {rules.last_year}"
    signed_picks = trades.distinct().selectExpr(
        "trade_id",
        "if(giving_team < receiving_team, -1L, 1L) * pick AS pick",
        "struct(season, least(giving_team, receiving_team), greatest(giving_team, receiving_team)) AS parties",
        f"({in_study_period} AND pick > 0 AND giving_team != receiving_team) IS TRUE AS sound",
    )
    agg_exprs = [
        "min(parties) AS low",
        "max(parties) AS high",
        "bool_and(sound) AS sound",
        "count(*) AS times",
    ]
    pick_counts = signed_picks.groupBy("trade_id", "pick").agg(*map(F.expr, agg_exprs))
    is_valid_swap = "bool_and(sound) AND min(low) = max(high) AND min(pick) < 0 AND max(pick) > 0 AS kept"
    swaps = pick_counts.groupBy("trade_id").agg(
        F.expr(is_valid_swap),
        F.expr("sort_array(collect_list(struct(pick, times))) AS all"),
    )
    valid_swaps = swaps.where("kept").selectExpr(
        "all.pick AS picks", "all.times AS times"
    )
    return valid_swaps.groupBy("picks", "times").agg(F.count("*").alias("trades"))


def fit_market_chart(
    trades: DataFrame, chart: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return each swapped pick's market and chart values relative to pick 1, with the fitted parameters and loss."""
    swaps = materialize(extract_pick_swaps(trades, rules))
    trade_count = swaps.agg(F.sum("trades")).first()[0] or 0
    (log_decay, shape), rss = _fit(swaps) if trade_count else (LOWEST, 0.0)
    decay = min(max(math.exp(log_decay), 0.001), 1.0)

    first_pick_value = (
        with_pick_value(trades.sparkSession.sql("SELECT 1 AS pick"), chart, rules)
        .first()
        .worth
    )
    picks = (
        swaps.selectExpr("explode(picks) AS pick")
        .selectExpr("int(abs(pick)) AS pick")
        .distinct()
    )
    return with_pick_value(picks, chart, rules).select(
        "pick",
        F.exp(-decay * F.pow(F.col("pick") - 1, float(shape))).alias("market_value"),
        F.try_divide("worth", F.lit(first_pick_value)).alias("chart_value"),
        F.lit(decay).alias("decay"),
        F.lit(float(shape)).alias("shape"),
        F.lit(float(rss) / max(trade_count, 1)).alias("loss"),
        F.lit(trade_count).cast("bigint").alias("trades"),
    )


def _fit(swaps: DataFrame) -> tuple[np.ndarray, float]:
    """Return the best-fitting parameters and their sum of squared imbalances."""

    def evaluate(settings: np.ndarray) -> np.ndarray:
        return sum_over_batches(
            swaps, partial(_sum_cross_products, settings=settings.reshape(-1, 2))
        ).reshape(*settings.shape[:-1], 3, 3)

    grid = np.stack(
        np.meshgrid(*map(np.linspace, LOWEST, HIGHEST, GRID), indexing="ij"), axis=-1
    )
    products = evaluate(grid)
    losses = products[..., 0, 0]
    is_local_min = losses == np.lib.stride_tricks.sliding_window_view(
        np.pad(losses, 1, "edge"), (3, 3)
    ).min(axis=(2, 3))
    start_indices = np.argsort(losses[is_local_min], kind="stable")[:MOST_DIPS]
    settings, products = (
        grid[is_local_min][start_indices],
        products[is_local_min][start_indices],
    )
    for _ in range(MOST_STEPS):
        steps = np.array(
            [_gauss_newton_step(*start) for start in zip(settings, products)]
        )
        candidates = np.clip(
            settings[:, None] + STEP_SIZES[:, None] * steps[:, None], LOWEST, HIGHEST
        )
        candidate_products = evaluate(candidates)
        prev_losses = products[:, 0, 0]
        best_idx = np.arange(len(candidates)), candidate_products[..., 0, 0].argmin(
            axis=1
        )
        settings, products = candidates[best_idx], candidate_products[best_idx]
        if (prev_losses - products[:, 0, 0] <= 1e-7 * prev_losses + 1e-13).all():
            break
    else:
        warnings.warn(
            f"the trade-implied chart was still improving after {MOST_STEPS} steps",
            stacklevel=2,
        )
    best_idx = products[:, 0, 0].argmin()
    return settings[best_idx], products[best_idx, 0, 0]


def _gauss_newton_step(setting: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Return the unconstrained Gauss-Newton step if it stays in bounds, otherwise the best step to a boundary."""
    gradient = products[0, 1:]
    hessian = products[1:, 1:]
    steps = [-np.linalg.pinv(hessian) @ gradient]
    for bound in (LOWEST, HIGHEST):
        for fixed, free in ((0, 1), (1, 0)):
            step = bound - setting
            step[free] = -(gradient[free] + hessian[free, fixed] * step[fixed]) / (
                hessian[free, free] or 1.0
            )
            steps.append(step)
    steps = np.clip(steps, LOWEST - setting, HIGHEST - setting)
    return min(steps, key=lambda step: 2 * gradient @ step + step @ hessian @ step)


def _sum_cross_products(swaps: pd.DataFrame, settings: np.ndarray) -> np.ndarray:
    """Sum the cross products of the imbalance and its two partial derivatives for each parameter setting."""
    picks = np.concatenate(swaps["picks"].tolist())
    pick_counts = np.concatenate(swaps["times"].tolist())
    side_starts = np.flatnonzero(np.diff(picks > 0, prepend=True))
    pick_offsets = np.abs(picks)[:, None] - 1.0
    exponents = -np.exp(settings[:, 0]) * pick_offsets ** settings[:, 1]
    log_values = exponents + np.log(pick_counts)[:, None]
    log_side_totals = np.logaddexp.reduceat(log_values, side_starts)
    weighted_exponents = (
        np.exp(
            log_values
            - np.repeat(
                log_side_totals, np.diff(side_starts, append=len(picks)), axis=0
            )
        )
        * exponents
    )
    derivatives = (
        np.add.reduceat(terms, side_starts)
        for terms in (
            weighted_exponents,
            weighted_exponents * np.log(np.maximum(pick_offsets, 1)),
        )
    )
    side_stats = np.stack([log_side_totals, *derivatives])
    side_diffs = side_stats[:, 1::2] - side_stats[:, ::2]
    return np.einsum(
        "its,jts->sij", side_diffs * swaps["trades"].to_numpy()[:, None], side_diffs
    ).reshape(len(settings), -1)


def trade_implied_chart(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Estimate the pick values that best balance observed trades, and return them alongside the standard chart."""
    return fit_market_chart(
        read_table(spark, data_dir, "pick_trades"),
        pick_value_chart(spark, data_dir),
        rules,
    )
