"""Linear regression models of win percentage."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.models.distributions import f_upper_tail, t_two_sided
from capshare.models.least_squares import fit_ols, min_rss, linear_sql
from capshare.models.tables import create_result_table
from capshare.operators.moments import Moments, compute_moments
from capshare.plans.draft.capital import load_priced_picks
from capshare.plans.panels.features import (
    CAP_SHARE_COLUMNS,
    RECENT_VALUE_COLUMNS,
    load_cap_features,
    first_recent_year,
    recent_draft_values,
)
from capshare.rules import POSITIONS, STANDARD, Rules
from capshare.sources.scratch import materialize
from capshare.sources.sinks import export_csv

# Recent draft capital enters the model in units of this many chart points.
DRAFT_UNIT = 1000
# A residual variance or (1 - leverage) below this threshold is treated as floating-point error.
NEGLIGIBLE = 1e-12
T_TEST_COLUMNS = "std_error double, t_value double, p_value double"


def cap_moments(features: DataFrame) -> Moments:
    """Compute the moments of the cap shares and win percentage, used to fit the main model."""
    return compute_moments(features, [*CAP_SHARE_COLUMNS, "win_pct"])


def draft_moments(
    features: DataFrame, priced_picks: DataFrame, rules: Rules = STANDARD
) -> Moments:
    """Extend ``cap_moments`` with recent draft capital, excluding undrafted positions and years without that data."""
    seasons = features.filter(F.col("year") >= first_recent_year(rules))
    scaled = {
        name: F.expr(f"coalesce({name}, 0D) / {DRAFT_UNIT}")
        for name in RECENT_VALUE_COLUMNS
    }
    joined_df = seasons.join(
        recent_draft_values(priced_picks, rules), ["year", "team"], "left"
    ).withColumns(scaled)
    moments = compute_moments(
        joined_df, [*CAP_SHARE_COLUMNS, *RECENT_VALUE_COLUMNS, "win_pct"]
    )
    draft_cols = [
        name for name in RECENT_VALUE_COLUMNS if moments.select(name).products.any()
    ]
    return moments.select(*CAP_SHARE_COLUMNS, *draft_cols, "win_pct")


def t_test(
    estimate: float, variance: float, dof: float
) -> tuple[float, float | None, float | None]:
    """Return the standard error, t-value and two-sided p-value. The last two are None if the standard error is 0."""
    se = math.sqrt(variance)
    return (
        (se, estimate / se, t_two_sided(estimate / se, dof)) if se else (se, None, None)
    )


def build_coefficient_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return OLS coefficients with classical t-tests. Without a unique fit, only ``term`` and ``n`` are populated."""
    terms = ["intercept", *moments.columns[:-1]]
    if fit := fit_ols(moments):
        rows = [
            (
                term,
                estimate,
                *t_test(estimate, variance, fit.df),
                moments.n,
                fit.r_squared,
            )
            for term, estimate, variance in zip(terms, fit.estimates, fit.variances)
        ]
    else:
        rows = [(term, None, None, None, None, moments.n, None) for term in terms]
    schema = (
        f"term string, estimate double, {T_TEST_COLUMNS}, n bigint, r_squared double"
    )
    return create_result_table(spark, rows, schema)


def build_tradeoff_table(
    spark: SparkSession, moments: Moments, moved: float
) -> DataFrame:
    """Estimate the main model's win percentage gain from reallocating cap share between each pair of positions."""
    fit, rows = fit_ols(moments), []
    for source, target in permutations(POSITIONS, 2):
        stats = (None,) * 4
        if fit:
            contrast = moved * np.array(
                [0, *((name == target) - (name == source) for name in POSITIONS)]
            )
            gain = contrast @ fit.estimates
            stats = (
                gain,
                *t_test(
                    gain, contrast @ fit.unscaled @ contrast * fit.rss / fit.df, fit.df
                ),
            )
        rows.append((source, target, *stats))
    schema = f"from_position string, to_position string, gain double, {T_TEST_COLUMNS}"
    return create_result_table(spark, rows, schema)


def draft_f_test(spark: SparkSession, moments: Moments) -> DataFrame:
    """Run an F-test of the full ``draft_moments`` model against the reduced model with only the cap shares."""
    row = (moments.n, None, None, None, None, None, None)
    if full := fit_ols(moments):
        reduced = moments.select(*CAP_SHARE_COLUMNS, "win_pct")
        extra_terms = len(moments.columns) - len(reduced.columns)
        reduced_rss = max(min_rss(reduced), full.rss)
        f_value = p_value = None
        if extra_terms and full.rss >= NEGLIGIBLE:
            f_value = (reduced_rss - full.rss) / extra_terms / (full.rss / full.df)
            p_value = f_upper_tail(f_value, extra_terms, full.df)
        row = (moments.n, extra_terms, full.df, reduced_rss, full.rss, f_value, p_value)
    schema = "n bigint, df1 int, df2 bigint, rss_reduced double, rss_full double, f_value double, p_value double"
    return create_result_table(spark, [row], schema)


def diagnose(features: DataFrame) -> DataFrame:
    """Compute the main model's fitted values, residuals, leverage and influence. Reads ``features`` twice."""
    moments = cap_moments(features)
    base_cols = ["year", "team", "win_pct"]
    if not (fit := fit_ols(moments)):
        diagnostic_cols = [
            "fitted",
            "residual",
            "leverage",
            "std_residual",
            "cooks_distance",
        ]
        return features.selectExpr(
            *base_cols, *(f"double(NULL) AS {name}" for name in diagnostic_cols)
        )

    # Leverage is 1/n plus the squared norm of the centred row after whitening the cap shares.
    whitening = np.linalg.cholesky(fit.unscaled[1:, 1:]).T
    squares = (
        f"pow({linear_sql([-axis @ moments.mean[:-1], *axis], CAP_SHARE_COLUMNS)}, 2)"
        for axis in whitening
    )
    variance = f"{float(fit.rss / fit.df)!r}D"
    is_valid = f"least({variance}, 1 - leverage) >= {NEGLIGIBLE}"
    return (
        features.withColumn(
            "fitted", F.expr(linear_sql(fit.estimates, CAP_SHARE_COLUMNS))
        )
        .withColumn("leverage", F.expr(f"1D / {moments.n} + {' + '.join(squares)}"))
        .selectExpr(*base_cols, "fitted", "win_pct - fitted AS residual", "leverage")
        .selectExpr(
            "*",
            f"CASE WHEN {is_valid} THEN residual / sqrt({variance} * (1 - leverage)) END AS std_residual",
        )
        .selectExpr(
            "*",
            f"try_divide(pow(std_residual, 2) * leverage, {len(fit.estimates)} * (1 - leverage)) AS cooks_distance",
        )
    )


def win_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Fit and write the main model: win percentage regressed on the cap shares of the eleven positions."""
    moments = cap_moments(load_cap_features(spark, data_dir, rules))
    return export_csv(
        build_coefficient_table(spark, moments), output_dir, "results/win_regression"
    )


def cap_tradeoffs(
    spark: SparkSession, data_dir: str, *, moved: float = 0.01, rules: Rules = STANDARD
) -> DataFrame:
    """Estimate what a team would gain by moving part of its cap from one position to another."""
    return build_tradeoff_table(
        spark, cap_moments(load_cap_features(spark, data_dir, rules)), moved
    )


def draft_win_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Fit and write a regression of win percentage on cap shares and recent draft capital by position."""
    moments = draft_moments(
        load_cap_features(spark, data_dir, rules),
        load_priced_picks(spark, data_dir, rules),
        rules,
    )
    return export_csv(
        build_coefficient_table(spark, moments),
        output_dir,
        "results/draft_win_regression",
    )


def draft_effect_test(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Test whether recent draft capital explains win percentage after controlling for cap shares."""
    moments = draft_moments(
        load_cap_features(spark, data_dir, rules),
        load_priced_picks(spark, data_dir, rules),
        rules,
    )
    return draft_f_test(spark, moments)


def win_regression_diagnostics(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the main model's residual, leverage and Cook's distance for every team-season."""
    return diagnose(materialize(load_cap_features(spark, data_dir, rules)))
