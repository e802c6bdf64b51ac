"""The analysis-ready team panel (keyed by franchise name, with no nulls) and its rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.operators.reshape import filter_not_null, union_all
from capshare.operators.shares import sum_by
from capshare.plans.cap.ledger import CELL_KEY, aggregate_cap_cells, load_player_shares
from capshare.plans.draft.capital import aggregate_draft_cells, load_priced_picks
from capshare.rules import STANDARD, VDU, Rules


def aggregate_franchise_cells(shares: DataFrame, priced_picks: DataFrame) -> DataFrame:
    """Aggregate charges and picks by year, franchise and position, filling missing cap or draft measures with 0."""
    draft_cells = aggregate_draft_cells(priced_picks).withColumnRenamed(
        "cap_team", "team"
    )
    return (
        filter_not_null(
            union_all([aggregate_cap_cells(shares), draft_cells]), *CELL_KEY
        )
        .groupBy(*CELL_KEY)
        .agg(
            sum_or_zero("cap_pct_team"),
            F.expr("coalesce(sum(picks), 0) AS picks"),
            sum_or_zero("draft_value"),
            sum_or_zero("draft_pct_team"),
        )
    )


def build_cube(cells: DataFrame) -> DataFrame:
    """Cube the output of ``aggregate_franchise_cells`` by year, team and position. Null marks a rolled-up dimension."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("cap_pct_team", "picks", "draft_value")
    )
    return cells.cube(*CELL_KEY).agg(F.expr("count(*) AS cells"), *sum_exprs)


def compute_share_trends(shares: DataFrame, priced_picks: DataFrame) -> DataFrame:
    """Compute each position's yearly share of franchise cap spending and draft capital, with trend metrics.

    The window functions run on data already aggregated to one row per year and position.
    """
    spending = union_all(
        [
            shares.select(*CELL_KEY, "cap_pct_team"),
            priced_picks.selectExpr("year", "cap_team AS team", "position", "fs_val"),
        ]
    )
    player_spending = filter_not_null(spending, "team").filter(F.col("position") != VDU)
    yearly_shares = sum_by(
        player_spending, ["year", "position"], "cap_pct_team", "fs_val"
    ).selectExpr(
        "year",
        "position",
        "try_divide(cap_pct_team, sum(cap_pct_team) OVER (PARTITION BY year)) AS cap_share",
        "try_divide(fs_val, sum(fs_val) OVER (PARTITION BY year)) AS draft_share",
    )
    window_prefix = "PARTITION BY position ORDER BY year RANGE BETWEEN"
    return yearly_shares.selectExpr(
        "*",
        "draft_share - cap_share AS gap",
        f"cap_share - max(cap_share) OVER ({window_prefix} 1 PRECEDING AND 1 PRECEDING) AS cap_change",
        f"avg(draft_share) OVER ({window_prefix} 2 PRECEDING AND CURRENT ROW) AS draft_share_3y",
    )


def franchise_panel(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return each franchise's cap share, pick count and draft capital by year and position, with no nulls."""
    return aggregate_franchise_cells(
        load_player_shares(spark, data_dir, rules),
        load_priced_picks(spark, data_dir, rules),
    )


def allocation_cube(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return cap and draft capital totals for every grouping of year, team and position, for drill-down analysis."""
    return build_cube(franchise_panel(spark, data_dir, rules=rules))


def position_share_trend(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return yearly trends in each position's cap share and draft share, and the gap between the two."""
    return compute_share_trends(
        load_player_shares(spark, data_dir, rules),
        load_priced_picks(spark, data_dir, rules),
    )
