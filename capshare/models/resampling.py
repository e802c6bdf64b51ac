"""Nonparametric inference: a cluster bootstrap by team and a permutation test.

Resamples are never materialized as rows. A row's weight or permuted index is a function of the seed, the resample
number and the row's team or index. Each task computes partial sums for all resamples and Spark aggregates them, so the
result is independent of partitioning and task retries.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.models.least_squares import COLLINEARITY_TOLERANCE, fit_ols, invert
from capshare.models.regression import cap_moments
from capshare.models.tables import create_result_table
from capshare.operators.matrix_sums import sum_over_batches
from capshare.operators.ordering import with_running_total
from capshare.plans.panels.features import CAP_SHARE_COLUMNS, load_cap_features
from capshare.rules import STANDARD, Rules
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize, temporary_table

pickle_module_by_value(__name__)

# Target number of distinct (year, win_pct) pairs sent to the tasks per pass. Real seasons have a few dozen each.
LEVELS_PER_PASS = 200_000
FEISTEL_ROUNDS = 6


def bootstrap_intervals(features: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return the main model's estimates with bootstrap standard errors and 95% intervals. Reads ``features`` twice.

    Each team is sampled as a whole with a Poisson(1) weight, so the expected resample size equals the input size.
    """
    terms = ["intercept", *CAP_SHARE_COLUMNS]
    stats = np.full((len(terms), 4), np.nan)
    moments = cap_moments(features)
    if fit := fit_ols(moments):
        stats[:, 0] = fit.estimates
        boot_estimates = _fit_resamples(
            _sum_bootstrap_products(features, moments.mean, resamples, seed),
            moments.mean,
        )
        if len(boot_estimates) > 1:
            stats[:, 1] = boot_estimates.std(axis=0, ddof=1)
            stats[:, 2:] = np.percentile(boot_estimates, [2.5, 97.5], axis=0).T
    schema = (
        "term string, estimate double, boot_se double, ci_low double, ci_high double"
    )
    return create_result_table(
        features.sparkSession, [(term, *row) for term, row in zip(terms, stats)], schema
    )


def permutation_p_values(features: DataFrame, shuffles: int, seed: int) -> DataFrame:
    """Return each cap share's correlation with win percentage and its two-sided permutation p-value.

    Win percentages are permuted within each year. Reads ``features`` several times.
    """
    moments = cap_moments(features)
    stats = np.full((len(CAP_SHARE_COLUMNS), 2), np.nan)
    if (testable := moments.varies[:-1] & moments.varies[-1]).any():
        scale = np.sqrt(np.diag(moments.scatter)[:-1] * moments.scatter[-1, -1])[
            testable
        ]
        observed = moments.scatter[:-1, -1][testable] / scale
        permuted = (
            _sum_permuted_products(features, moments.mean, shuffles, seed)[:, testable]
            / scale
        )
        extreme_counts = (np.abs(permuted) >= np.abs(observed) - 1e-12).sum(axis=0)
        stats[testable] = np.column_stack(
            [observed, (1 + extreme_counts) / (1 + shuffles)]
        )
    rows = [(term, *row) for term, row in zip(CAP_SHARE_COLUMNS, stats)]
    return create_result_table(
        features.sparkSession, rows, "term string, correlation double, p_value double"
    )


def permute(places: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Map the indices in ``places`` through one pseudorandom permutation of ``range(size)`` per key.

    A Feistel network permutes the integers below a power of four and is reapplied until the result is in range (cycle
    walking). See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
    """
    half_bits = max(3, math.ceil(math.log2(size) / 2))
    mask = (1 << half_bits) - 1
    permuted = np.tile(places.astype(np.uint64), len(keys))
    keys = np.repeat(keys, len(places))
    pending = np.arange(len(permuted))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        pending_keys = keys[pending]
        for round_idx in range(FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ _hash_array(pending_keys + right * FEISTEL_ROUNDS + round_idx) & mask,
            )
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64).reshape(-1, len(places))


def _hash_array(values: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(values.ravel()).reshape(values.shape)


def _sum_bootstrap_products(
    features: DataFrame, means: np.ndarray, resamples: int, seed: int
) -> np.ndarray:
    """Compute each resample's cross-product matrix of a constant 1 and the centred cap shares and win percentage."""
    columns = [*CAP_SHARE_COLUMNS, "win_pct"]
    keys = _hash_array(np.arange(1, resamples + 1, dtype=np.uint64))
    poisson_cdf = np.cumsum([2.0**64 / math.e / math.factorial(k) for k in range(16)])

    def sum_weighted_products(rows: pd.DataFrame) -> np.ndarray:
        weights = np.searchsorted(
            poisson_cdf,
            _hash_array(keys[:, None] + rows["luck"].to_numpy().view(np.uint64)),
        )
        values = np.column_stack([np.ones(len(rows)), rows[columns] - means])
        return weights @ (values[:, :, None] * values[:, None, :]).reshape(
            len(rows), -1
        )

    hashed_df = features.selectExpr(f"xxhash64({seed:d}, team) AS luck", *columns)
    return sum_over_batches(hashed_df, sum_weighted_products).reshape(
        resamples, len(columns) + 1, -1
    )


def _fit_resamples(cross_products: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the OLS coefficients of each resample, skipping rank-deficient ones."""
    means = cross_products[:, 0, 1:] / np.maximum(cross_products[:, :1, 0], 1)
    scatter = cross_products[:, 1:, 1:] - cross_products[:, 1:, :1] * means[:, None, :]
    inverses, full_rank = invert(scatter[:, :-1, :-1])
    centred_ss, raw_ss = (
        np.diagonal(sums, axis1=1, axis2=2)[:, :-1]
        for sums in (scatter, cross_products[:, 1:, 1:])
    )
    slopes = np.einsum("rij,rj->ri", inverses, scatter[:, :-1, -1])
    means = means + centre
    intercepts = means[:, -1] - (slopes * means[:, :-1]).sum(axis=1)
    return np.column_stack([intercepts, slopes])[
        full_rank & (centred_ss > COLLINEARITY_TOLERANCE * raw_ss).all(axis=1)
    ]


def _sum_permuted_products(
    features: DataFrame, means: np.ndarray, shuffles: int, seed: int
) -> np.ndarray:
    """Sum the products of each centred cap share and the centred, permuted win percentage, per permutation.

    Rows are indexed by win percentage within each year, so each distinct value (*level*) covers a contiguous index
    range. The value at a permuted index is looked up from these ranges, which avoids a self-join.
    """
    df = features.selectExpr("year", "team", "win_pct", *CAP_SHARE_COLUMNS, "1 AS one")
    with temporary_table(
        with_running_total(df, ["year"], ["win_pct", "team"], "one")
    ) as indexed:
        levels = indexed.groupBy("year", "win_pct").agg(
            F.min("before").alias("first"), F.max("before").alias("last")
        )
        num_passes, total = math.ceil(levels.count() / LEVELS_PER_PASS), 0.0
        for i in range(num_passes):
            chunk = (
                levels.where(f"pmod(hash(year, first), {num_passes}) = {i}")
                .toArrow()
                .sort_by("first")
                .to_pandas()
            )
            total += sum_over_batches(
                indexed,
                partial(
                    _sum_permuted_batch,
                    levels=chunk,
                    means=means,
                    shuffles=shuffles,
                    seed=seed,
                ),
            )
        return total


def _sum_permuted_batch(
    rows: pd.DataFrame,
    levels: pd.DataFrame,
    means: np.ndarray,
    shuffles: int,
    seed: int,
) -> np.ndarray:
    sums = np.zeros((shuffles, len(CAP_SHARE_COLUMNS)))
    for (year, size), year_rows in rows[rows["year"].isin(levels["year"])].groupby(
        ["year", "overall"]
    ):
        year_levels = levels[levels["year"] == year]
        first, last, win_pct = (
            year_levels[name].to_numpy() for name in ("first", "last", "win_pct")
        )
        keys = np.random.default_rng([seed, year]).integers(
            2**64, size=shuffles, dtype=np.uint64
        )
        permuted_idx = permute(year_rows["before"].to_numpy(), int(size), keys)
        level = np.searchsorted(last[:-1], permuted_idx)
        permuted_wins = (win_pct[level] - means[-1]) * (
            (first[level] <= permuted_idx) & (permuted_idx <= last[level])
        )
        sums += permuted_wins @ (
            year_rows[list(CAP_SHARE_COLUMNS)].to_numpy() - means[:-1]
        )
    return sums


def win_regression_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 1000,
    seed: int = 0,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the main model, resampling by team to account for repeated seasons."""
    return bootstrap_intervals(
        materialize(load_cap_features(spark, data_dir, rules)), resamples, seed
    )


def allocation_permutation_test(
    spark: SparkSession,
    data_dir: str,
    *,
    shuffles: int = 999,
    seed: int = 0,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Test the correlation between each position's cap share and win percentage without assuming normal errors."""
    return permutation_p_values(
        materialize(load_cap_features(spark, data_dir, rules)), shuffles, seed
    )
