"""Out-of-sample prediction of season win percentages and individual game outcomes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import clip
from capshare.models.least_squares import fit_ridge, held_out_errors, linear_sql
from capshare.models.tables import create_result_table
from capshare.operators.joins import join_null_safe
from capshare.operators.moments import Moments, cross_products, compute_moments_by_key
from capshare.plans.cap.ledger import load_player_shares
from capshare.plans.games.franchises import played_games
from capshare.plans.panels.features import (
    CAP_SHARE_COLUMNS,
    DRAFT_SHARE_COLUMNS,
    load_all_features,
    pivot_cap_allocations,
)
from capshare.rules import STANDARD, Rules
from capshare.session import run_concurrently
from capshare.sources.scratch import materialize
from capshare.sources.sinks import export_csv

# Candidate ridge penalties (on standardised predictors) for the season forecast, strongest first.
FORECAST_PENALTIES = (100.0, 10.0, 3.0, 1.0, 0.3, 0.1, 0.03, 0.01)
GAME_PENALTY = 0.00005


def forecast_seasons(features: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Forecast each held-out team-season by ridge regression on its shares and prior-season features.

    The penalty is selected by leave-one-year-out cross-validation on the training years.
    """
    current_cols = [*CAP_SHARE_COLUMNS, "cap_vdu", *DRAFT_SHARE_COLUMNS]
    lagged_cols = [*current_cols, "games", "win_pct"]
    lag_expr = f"lag(struct(year, {', '.join(lagged_cols)})) OVER (PARTITION BY team ORDER BY year) AS earlier"
    examples = materialize(
        features.selectExpr("*", lag_expr)
        .filter("earlier.year = year - 1")
        .selectExpr(
            "year",
            "team",
            "win_pct",
            *current_cols,
            *(f"earlier.{name} AS last_{name}" for name in lagged_cols),
        )
    )
    terms = [*current_cols, *(f"last_{name}" for name in lagged_cols)]
    is_training = F.col("year") <= rules.last_training_year
    moments_by_year = compute_moments_by_key(
        examples.filter(is_training), [*terms, "win_pct"], "year"
    )

    baseline = predicted = F.lit(None).cast("double")
    if moments_by_year:
        train_moments = sum(
            moments_by_year.values(), Moments.of_nothing([*terms, "win_pct"])
        )
        variances = np.diag(train_moments.scatter)[:-1] / train_moments.n

        def compute_cv_error(penalty: float) -> float:
            return sum(
                moments_by_year[year].n * mse
                for year, mse in held_out_errors(
                    moments_by_year, penalty * variances
                ).items()
            )

        estimates = fit_ridge(
            train_moments, min(FORECAST_PENALTIES, key=compute_cv_error) * variances
        )
        baseline = F.lit(float(train_moments.mean[-1]))
        predicted = clip(F.expr(linear_sql(estimates, terms)), 0.0, 1.0)
    held_out = examples.filter(~is_training)
    return held_out.select(
        "year",
        "team",
        "win_pct",
        baseline.alias("baseline"),
        predicted.alias("predicted"),
    )


def build_game_examples(games: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return home-minus-away cap share differences for non-tied games where both teams have cap shares."""
    examples = games.filter("result != 0")
    for side in ("home", "away"):
        shares = allocations.selectExpr(
            "year", "team", f"struct({', '.join(CAP_SHARE_COLUMNS)}) AS {side}_shares"
        )
        examples = join_null_safe(
            examples, shares, {"year": "year", side: "team"}, "inner"
        )
    diff_exprs = (
        f"home_shares.{name} - away_shares.{name} AS {name}"
        for name in CAP_SHARE_COLUMNS
    )
    return examples.selectExpr("game_id", "year", "result > 0 AS home_won", *diff_exprs)


def fit_logistic(
    examples: DataFrame, terms: Sequence[str], label: str, penalty: float
) -> np.ndarray | None:
    """Return the intercept and slopes that minimise mean log loss plus ``penalty`` times the sum of squared slopes.

    Newton's method converges in a few passes, each aggregating the loss, gradient and Hessian. A step that increases
    the loss is halved. Returns None unless both classes are present.
    """
    design = ["1", *terms]
    penalty_matrix = 2 * penalty * np.diag([0.0, *np.ones(len(terms))])
    estimates = np.zeros(len(design))
    step = np.zeros(len(design))
    best_loss = np.inf
    while True:
        candidate = estimates + step
        scored = (
            examples.selectExpr(
                *terms, f"double({label}) AS y", f"{linear_sql(candidate, terms)} AS z"
            )
            .selectExpr("*", "1 / (1 + exp(-z)) AS p")
            .selectExpr(
                *terms, "y", "p", "greatest(z, 0) + log1p(exp(-abs(z))) - y * z AS loss"
            )
        )
        sums = cross_products(
            scored,
            design,
            ["1", "y", "loss", "p - y", *(f"p * (1 - p) * {x}" for x in design)],
        )
        n, positives, loss = sums[0, :3]
        if not 0 < positives < n:
            return None
        loss = loss / n + candidate @ penalty_matrix @ candidate / 2
        if not np.isfinite(loss):
            raise ValueError(
                "cannot fit a logistic regression to values that are not finite"
            )
        if loss > best_loss + 1e-12:
            step /= 2
        else:
            estimates, best_loss = candidate, loss
            step = -np.linalg.solve(
                sums[:, 4:] / n + penalty_matrix,
                sums[:, 3] / n + penalty_matrix @ candidate,
            )
        # Newton's method converges quadratically, so the remaining error is of the order of the step squared.
        if np.abs(step).max() < 1e-6:
            return estimates + step


def predict_games(
    examples: DataFrame, rules: Rules = STANDARD
) -> tuple[DataFrame, DataFrame]:
    """Return home win probabilities for held-out games from ``build_game_examples``, and the model coefficients."""
    is_training = F.col("year") <= rules.last_training_year
    estimates = fit_logistic(
        examples.filter(is_training), CAP_SHARE_COLUMNS, "home_won", GAME_PENALTY
    )
    prob_expr = (
        "double(NULL)"
        if estimates is None
        else f"1 / (1 + exp(-{linear_sql(estimates, CAP_SHARE_COLUMNS)}))"
    )
    predictions = examples.filter(~is_training).selectExpr(
        "game_id", "year", "home_won", f"{prob_expr} AS home_win_prob"
    )
    coefficients = (
        [] if estimates is None else zip(["intercept", *CAP_SHARE_COLUMNS], estimates)
    )
    return predictions, create_result_table(
        examples.sparkSession, coefficients, "term string, estimate double"
    )


def season_win_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Forecast held-out seasons from each team's allocation and prior season, and write the error metrics."""
    forecasts = forecast_seasons(load_all_features(spark, data_dir, rules), rules)
    metrics = forecasts.selectExpr(
        "count(*) AS test_rows",
        "avg(pow(predicted - win_pct, 2)) AS mse",
        "avg(pow(baseline - win_pct, 2)) AS baseline_mse",
    )
    export_csv(metrics, output_dir, "results/season_win_forecast")
    return forecasts


def game_win_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Predict games in held-out seasons from team cap allocations, and write the coefficients and log loss."""
    allocations = pivot_cap_allocations(load_player_shares(spark, data_dir, rules))
    examples = materialize(
        build_game_examples(played_games(spark, data_dir, rules=rules), allocations)
    )
    predictions, coefficients = predict_games(examples, rules)
    log_loss_expr = (
        "-avg(ln(if(home_won, home_win_prob, 1 - home_win_prob))) AS log_loss"
    )
    metrics = predictions.selectExpr("count(*) AS test_games", log_loss_expr)
    run_concurrently(
        spark,
        lambda: export_csv(
            coefficients, output_dir, "results/game_win_model_coefficients"
        ),
        lambda: export_csv(metrics, output_dir, "results/game_win_model"),
    )
    return predictions
