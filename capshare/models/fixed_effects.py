"""Two-way fixed-effects regression of win percentage on cap shares, controlling for franchise and year."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.models.least_squares import COLLINEARITY_TOLERANCE, invert, linear_sql
from capshare.models.tables import create_result_table
from capshare.operators.moments import compute_moments
from capshare.plans.panels.features import CAP_SHARE_COLUMNS, load_cap_features
from capshare.rules import STANDARD, Rules
from capshare.sources.scratch import materialize


def fit_fixed_effects(features: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Fit OLS with team and year fixed effects, and standard errors clustered by team.

    There are many teams, so team effects are removed by demeaning; each team has at most one row per year. There are
    few years, so they are encoded as indicator columns and then partialled out. This is exact even for unbalanced
    panels, and needs no iteration.
    """
    indicators = {f"in_{year}": f"double(year = {year})" for year in rules.years}
    column_exprs = {
        **{name: name for name in [*CAP_SHARE_COLUMNS, "win_pct"]},
        **indicators,
    }
    demean_exprs = (
        f"{expr} - avg({expr}) OVER (PARTITION BY team) AS {name}"
        for name, expr in column_exprs.items()
    )
    demeaned = materialize(features.selectExpr("team", *demean_exprs))
    moments = compute_moments(demeaned, list(column_exprs))

    k = len(CAP_SHARE_COLUMNS)
    year_coefficients = (
        invert(moments.scatter[k + 1 :, k + 1 :])[0] @ moments.scatter[k + 1 :, : k + 1]
    )
    residual_transform = np.vstack([np.eye(k + 1), -year_coefficients])
    scatter = residual_transform.T @ moments.scatter @ residual_transform
    bread, full_rank = invert(scatter[:k, :k])
    estimates = bread @ scatter[:k, k]

    def build_linear_combination(weights: np.ndarray) -> str:
        nonzero = np.flatnonzero(weights)
        return linear_sql(
            [0, *weights[nonzero]], [moments.columns[idx] for idx in nonzero]
        )

    residuals = demeaned.withColumn(
        "residual",
        F.expr(build_linear_combination(residual_transform @ np.append(-estimates, 1))),
    )
    team_scores = residuals.groupBy("team").agg(
        *(F.expr(f"sum({name} * residual) AS {name}") for name in column_exprs)
    )
    score_moments = compute_moments(team_scores, list(column_exprs))
    meat = (residual_transform.T @ score_moments.products @ residual_transform)[:k, :k]
    std_errors = np.sqrt(np.maximum(np.diag(bread @ meat @ bread), 0))

    # If the team and year effects fully absorb a share, its remaining variance is only floating-point error.
    identified = (
        full_rank
        and (
            np.diag(scatter)[:k] > COLLINEARITY_TOLERANCE * np.diag(moments.scatter)[:k]
        ).all()
    )
    term_stats = zip(estimates, std_errors) if identified else [(None, None)] * k
    rows = [
        (term, *stats, moments.n, score_moments.n)
        for term, stats in zip(CAP_SHARE_COLUMNS, term_stats)
    ]
    schema = "term string, estimate double, std_error double, n bigint, teams bigint"
    return create_result_table(features.sparkSession, rows, schema)


def win_regression_fixed_effects(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Estimate the effects of cap shares within franchises, with team and year effects and errors clustered by team."""
    return fit_fixed_effects(load_cap_features(spark, data_dir, rules), rules)
