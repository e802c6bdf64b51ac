"""Draft capital: picks priced from a value chart, and their shares of league and team totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.operators.ordering import rank_descending
from capshare.operators.reshape import filter_not_null
from capshare.operators.shares import sum_by
from capshare.plans.draft.charts import find_latest_chart, pick_value_chart
from capshare.rules import STANDARD, Rules
from capshare.sources.tables import read_table

PICK_COLUMNS = (
    "year",
    "round",
    "pick",
    "team",
    "gsis_id",
    "pfr_player_name",
    "team_id",
    "cap_team",
    "position",
)


def select_studied_picks(
    picks: DataFrame, positions: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Filter picks to the study period and map their positions to groups, yielding one row per lookup match."""
    picks_in_range = picks.filter(
        F.col("season").between(rules.first_year, rules.last_year)
    )
    position_groups = positions.select("draft_data_position", "position_mapping")
    mapped_picks = join_null_safe(
        picks_in_range, position_groups, {"position": "draft_data_position"}
    )
    return mapped_picks.drop("position").withColumnsRenamed(
        {"season": "year", "position_mapping": "position"}
    )


def price_picks(
    picks: DataFrame,
    chart: DataFrame,
    teams: DataFrame,
    positions: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Enrich each pick in the study period with its franchise, position group and chart value (``fs_val``).

    ``picks`` may be a streaming DataFrame. Unmapped labels become null, and picks missing from the chart get the
    default value. Duplicate lookup keys produce duplicate pick rows.
    """
    priced_picks = join_null_safe(
        select_studied_picks(picks, positions, rules), chart, ["pick"]
    )
    pick_value = F.coalesce("fs_val", F.lit(float(rules.default_pick_value))).alias(
        "fs_val"
    )
    return join_null_safe(priced_picks, teams, {"team": "draft_team_abv"}).select(
        *PICK_COLUMNS, pick_value
    )


def with_league_total(df: DataFrame, priced_picks: DataFrame) -> DataFrame:
    """Add the league's total draft value for each row's year, including unmapped picks.

    The totals have one row per year in the study period, so they are safe to broadcast.
    """
    totals = sum_by(priced_picks, ["year"], "fs_val").withColumnRenamed(
        "fs_val", "total_league_draft_value"
    )
    return join_null_safe(df, F.broadcast(totals), ["year"])


def with_pick_shares(priced_picks: DataFrame) -> DataFrame:
    """Add the yearly league and team totals to each priced pick, along with its share of each."""
    team_totals = priced_picks.groupBy("year", "team_id").agg(
        F.sum("fs_val").alias("fs_val")
    )
    team_total_expr = (
        "CASE WHEN team_id IS NOT NULL THEN fs_val END AS total_team_draft_value"
    )
    totals = with_league_total(team_totals, team_totals).selectExpr(
        "year", "team_id", "total_league_draft_value", team_total_expr
    )
    picks_with_totals = join_null_safe(priced_picks, totals, ["year", "team_id"])
    return picks_with_totals.selectExpr(
        "*",
        "try_divide(fs_val, total_league_draft_value) AS draft_pct_lg",
        "try_divide(fs_val, total_team_draft_value) AS draft_pct_team",
    )


def aggregate_draft_cells(priced_picks: DataFrame) -> DataFrame:
    """Compute ``picks``, ``draft_value`` and ``draft_pct_team`` per year, franchise and position, keeping null keys.

    Picks are aggregated before shares are computed, so each window partition has one row per position.
    """
    position_totals = priced_picks.groupBy(
        "year", "team_id", "cap_team", "position"
    ).agg(F.expr("count(*) AS picks"), F.expr("sum(fs_val) AS draft_value"))
    share_expr = (
        "try_divide(draft_value, sum(draft_value) OVER (PARTITION BY year, team_id))"
    )
    return position_totals.withColumn(
        "draft_pct_team", F.expr(f"CASE WHEN team_id IS NOT NULL THEN {share_expr} END")
    )


def rank_teams(priced_picks: DataFrame) -> DataFrame:
    """Return each franchise's pick count, draft value, share of the league total and rank per year."""
    picks_by_team = filter_not_null(priced_picks, "team_id").groupBy("year", "team_id")
    team_totals = picks_by_team.agg(
        F.expr("count(*) AS picks"), F.expr("sum(fs_val) AS draft_value")
    )
    ranked = rank_descending(
        team_totals, ["year"], F.round("draft_value", 6), "team_id", "value_rank"
    )
    share_expr = "try_divide(draft_value, total_league_draft_value) AS draft_pct_lg"
    return with_league_total(ranked, priced_picks).selectExpr(
        *team_totals.columns, share_expr, "value_rank"
    )


def read_draft_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the team and position lookup tables for the draft feed."""
    return read_table(spark, data_dir, "draft_team_mapping"), read_table(
        spark, data_dir, "draft_position_mapping"
    )


def load_priced_picks(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = STANDARD,
    chart: DataFrame | None = None,
) -> DataFrame:
    """Read the picks in ``data_dir`` and price them with ``chart``, which defaults to the standard chart."""
    chart = pick_value_chart(spark, data_dir) if chart is None else chart
    return price_picks(
        read_table(spark, data_dir, "draft_picks"),
        chart,
        *read_draft_lookups(spark, data_dir),
        rules,
    )


def draft_capital(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Price each pick with the standard chart and compute its share of league and team draft capital."""
    return with_pick_shares(load_priced_picks(spark, data_dir, rules))


def draft_capital_from_page(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Price each pick and compute its shares using the latest saved page that contains a chart."""
    page_id, chart = find_latest_chart(read_table(spark, data_dir, "chart_pages"))
    shares = with_pick_shares(load_priced_picks(spark, data_dir, rules, chart))
    return shares.select(F.lit(page_id).cast("bigint").alias("page_id"), "*")


def team_draft_capital(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Aggregate and rank each team's draft capital per year."""
    return rank_teams(load_priced_picks(spark, data_dir, rules))
