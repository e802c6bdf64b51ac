"""Per-position distributed-lag models of whether draft capital lowers or raises cap spending at that position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.models.least_squares import fit_ols
from capshare.models.regression import DRAFT_UNIT, T_TEST_COLUMNS, t_test
from capshare.models.tables import create_result_table
from capshare.operators.joins import join_null_safe
from capshare.operators.moments import Moments, compute_moments_by_key
from capshare.operators.reshape import filter_not_null, union_all
from capshare.operators.shares import sum_by
from capshare.plans.cap.ledger import CELL_KEY, aggregate_cap_cells, load_player_shares
from capshare.plans.draft.capital import load_priced_picks
from capshare.rules import POSITIONS, STANDARD, VDU, Rules
from capshare.sources.sinks import export_csv
from capshare.sources.tables import read_table

DRAFT_LAG_COLUMNS = tuple(f"drafted_{lag}" for lag in range(5))


def build_draft_lag_features(
    cells: DataFrame, priced_picks: DataFrame, teams: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return each position's cap share and capital from the last five drafts, for every team-year with cap charges.

    Includes only franchises in the draft lookup table, and years whose five drafts all fall within the study period.
    Missing values are filled with 0.
    """
    # Every team-year with cap charges has a VDU cell. Explode it to zero-fill the positions that have no charge.
    is_vdu = F.col("position") == VDU
    cap_shares = cells.select(
        "year",
        "team",
        F.when(is_vdu, 0.0).otherwise(F.col("cap_pct_team")).alias("cap_pct_team"),
        F.explode(
            F.when(is_vdu, F.lit(list(POSITIONS))).otherwise(F.array("position"))
        ).alias("position"),
    )
    draft_capital = sum_by(
        priced_picks.selectExpr("year", "cap_team AS team", "position", "fs_val"),
        CELL_KEY,
        "fs_val",
    )
    lagged_capital = draft_capital.withColumn(
        "lag", F.explode(F.lit(list(range(len(DRAFT_LAG_COLUMNS)))))
    )
    lagged_capital = lagged_capital.withColumns(
        {"year": F.expr("year + lag"), "fs_val": F.col("fs_val") / DRAFT_UNIT}
    )

    combined = filter_not_null(union_all([cap_shares, lagged_capital]), "team").filter(
        F.col("position").isin(*POSITIONS)
    )
    lag_sums = (
        sum_or_zero("fs_val", name, f"lag = {lag}")
        for lag, name in enumerate(DRAFT_LAG_COLUMNS)
    )
    in_period = combined.filter(
        F.col("year").between(
            rules.first_year + len(DRAFT_LAG_COLUMNS) - 1, rules.last_year
        )
    )
    features = in_period.groupBy(*CELL_KEY).agg(
        *lag_sums, F.sum("cap_pct_team").alias("cap_pct_team")
    )
    return join_null_safe(
        filter_not_null(features, "cap_pct_team"),
        teams.select("cap_team").distinct(),
        {"team": "cap_team"},
        "semi",
    )


def fit_draft_response(features: DataFrame) -> DataFrame:
    """Estimate each position's lag coefficients with classical t-tests, in a single pass over the data.

    If a position has no unique fit, all its statistics except ``n`` are null.
    """
    columns = [*DRAFT_LAG_COLUMNS, "cap_pct_team"]
    rows = []
    moments_by_position = compute_moments_by_key(features, columns, "position")
    for position in POSITIONS:
        moments = moments_by_position.get(position, Moments.of_nothing(columns))
        fit = fit_ols(moments)
        for lag in range(len(DRAFT_LAG_COLUMNS)):
            stats = (None,) * 4
            if fit:
                stats = fit.estimates[lag + 1], *t_test(
                    fit.estimates[lag + 1], fit.variances[lag + 1], fit.df
                )
            rows.append((position, lag, *stats, moments.n, fit and fit.r_squared))
    schema = f"position string, lag_years int, estimate double, {T_TEST_COLUMNS}, n bigint, r_squared double"
    return create_result_table(features.sparkSession, rows, schema)


def draft_cap_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Regress each position's cap share on its capital from the team's last five drafts, and write the results."""
    cells = aggregate_cap_cells(load_player_shares(spark, data_dir, rules))
    priced_picks = load_priced_picks(spark, data_dir, rules)
    features = build_draft_lag_features(
        cells, priced_picks, read_table(spark, data_dir, "draft_team_mapping"), rules
    )
    return export_csv(
        fit_draft_response(features), output_dir, "results/draft_cap_response"
    )
