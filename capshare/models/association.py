"""Per-position measures of association between spending and win percentage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.models.least_squares import fit_ols
from capshare.models.tables import create_result_table
from capshare.operators.moments import Moments, compute_moments_by_key
from capshare.operators.ordering import with_running_total
from capshare.operators.reshape import filter_not_null, union_all, unpivot_groups
from capshare.plans.panels.features import (
    CAP_SHARE_COLUMNS,
    DRAFT_SHARE_COLUMNS,
    load_all_features,
    load_cap_features,
)
from capshare.rules import POSITIONS, STANDARD, VDU, Rules
from capshare.sources.scratch import materialize

LAGS = range(4)
RESOURCES = {"cap": CAP_SHARE_COLUMNS, "draft": DRAFT_SHARE_COLUMNS}


def lagged_correlations(features: DataFrame) -> DataFrame:
    """Correlate each share with the same team's win percentage at each of the ``LAGS``, in years.

    Each partition of the lookahead window holds only one team's seasons.
    """
    lead_sql = "max(win_pct) OVER (PARTITION BY team ORDER BY year RANGE BETWEEN {0} FOLLOWING AND {0} FOLLOWING)"
    share_cols = [*CAP_SHARE_COLUMNS, *DRAFT_SHARE_COLUMNS]
    with_leads = features.selectExpr(
        *share_cols, *(f"{lead_sql.format(lag)} AS after_{lag}" for lag in LAGS)
    )
    lagged = unpivot_groups(
        with_leads,
        [(str(lag), f"after_{lag}") for lag in LAGS],
        ["lag_years", "won"],
        keep=share_cols,
    )
    series = [
        (resource, *pair)
        for resource, names in RESOURCES.items()
        for pair in zip(POSITIONS, names)
    ]
    column_groups = [
        (f"'{resource}'", f"'{position}'", name) for resource, position, name in series
    ]
    pairs = unpivot_groups(
        filter_not_null(lagged, "won"),
        column_groups,
        ["resource", "position", "share"],
        keep=["lag_years", "won"],
    )

    group_keys = [
        (resource, position, lag) for resource, position, _ in series for lag in LAGS
    ]
    placeholders = create_result_table(
        features.sparkSession,
        group_keys,
        "resource string, position string, lag_years int",
    )
    both_vary = "least(max(share) - min(share), max(won) - min(won)) > 1e-12"
    pearson = "try_divide(covar_pop(share, won), stddev_pop(share) * stddev_pop(won))"
    agg_exprs = [
        "count(won) AS pairs",
        f"CASE WHEN {both_vary} THEN {pearson} END AS correlation",
    ]
    return (
        union_all([pairs, placeholders])
        .groupBy(*placeholders.columns)
        .agg(*map(F.expr, agg_exprs))
    )


def spend_quintiles(features: DataFrame) -> DataFrame:
    """Return the mean share and win percentage per position and spending quintile, ranking teams within each year."""
    column_groups = [
        (f"'{position}'", f"cap_{position.lower()}") for position in (*POSITIONS, VDU)
    ]
    shares = unpivot_groups(
        features, column_groups, ["position", "share"], keep=["year", "team", "win_pct"]
    )
    rounded = shares.selectExpr("*", "round(share, 9) AS level", "1 AS one")
    ranked = with_running_total(rounded, ["position", "year"], ["level", "team"], "one")
    agg_exprs = [
        "count(*) AS team_seasons",
        "avg(share) AS mean_share",
        "avg(win_pct) AS mean_win_pct",
    ]
    return ranked.groupBy(
        "position", F.expr("int(5 * before DIV overall) + 1 AS quintile")
    ).agg(*map(F.expr, agg_exprs))


def spend_curves(features: DataFrame) -> DataFrame:
    """Fit win percentage as a quadratic in each cap share, reporting the peak if it lies within the observed range.

    The regressors are ``rise``, the share minus its minimum, and ``bend``, a quadratic term that is 0 at both ends of
    the range. Unlike a share and its square, these avoid near-collinearity however narrow the range is. Scans
    ``features`` twice.
    """
    ranges = features.selectExpr(
        *(
            f"array(nvl(min({name}), 0), nvl(max({name}), 0))"
            for name in CAP_SHARE_COLUMNS
        )
    ).first()
    terms = [
        (f"'{name}'", name, f"{low!r}D", f"{high!r}D")
        for name, (low, high) in zip(CAP_SHARE_COLUMNS, ranges)
    ]
    shares = unpivot_groups(
        features, terms, ["term", "share", "low", "high"], keep=["win_pct"]
    ).selectExpr(
        "term",
        "double(round(low, 9) < round(share, 9) AND round(share, 9) < round(high, 9)) AS inside",
        "share - low AS rise",
        "(share - low) * (share - high) AS bend",
        "win_pct",
    )
    moments_by_term = compute_moments_by_key(shares, shares.columns[1:], "term")
    empty_moments = Moments.of_nothing(shares.columns[1:])
    rows = [
        (term, *_fit_quadratic(moments_by_term.get(term, empty_moments), *bounds))
        for term, bounds in zip(CAP_SHARE_COLUMNS, ranges)
    ]
    schema = "term string, n bigint, intercept double, linear double, quadratic double, r_squared double"
    return create_result_table(
        features.sparkSession, rows, f"{schema}, best_share double"
    )


def _fit_quadratic(moments: Moments, low: float, high: float) -> tuple:
    """Fit one share's quadratic, which requires at least three distinct values when rounded to nine decimals.

    That holds if and only if some value lies strictly between ``low`` and ``high``.
    """
    if moments.select("inside").high[0] < 1 or not (
        fit := fit_ols(moments.select("rise", "bend", "win_pct"), min_df=0)
    ):
        return moments.n, None, None, None, None, None
    value_at_low, slope, quadratic = fit.estimates
    intercept = value_at_low - slope * low + quadratic * low * high
    linear = slope - quadratic * (low + high)
    peak_in_range = quadratic < 0 and low <= -linear / (2 * quadratic) <= high
    return (
        moments.n,
        intercept,
        linear,
        quadratic,
        fit.r_squared,
        -linear / (2 * quadratic) if peak_in_range else None,
    )


def allocation_win_correlation(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Correlate cap and draft shares per position with winning in the same season and up to three seasons later."""
    return lagged_correlations(load_all_features(spark, data_dir, rules))


def win_pct_by_spend_quintile(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Compare win percentage across yearly spending quintiles for each position."""
    return spend_quintiles(load_cap_features(spark, data_dir, rules))


def position_spend_curves(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Fit a curve of win percentage against spending for each position to check for diminishing returns."""
    return spend_curves(materialize(load_cap_features(spark, data_dir, rules)))
