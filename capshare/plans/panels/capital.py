"""Build the league and team panels of draft capital and salary cap shares by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null
from capshare.operators.shares import sum_by
from capshare.plans.cap.ledger import (
    CELL_KEY,
    aggregate_cap_cells,
    load_player_shares,
    with_league_share,
)
from capshare.plans.draft.capital import load_priced_picks, with_league_total
from capshare.rules import STANDARD, Rules
from capshare.sources.sinks import export_csv
from capshare.sources.tables import read_table

LEAGUE_PANEL = "capital_by_position_year"
TEAM_PANEL = "capital_by_position_team_year"
DRAFT_COLUMNS = ("draft_pct_lg", "draft_pct_team")


def league_cap_shares(cap_cells: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Sum cap shares by year and position across all teams, including charges with an unknown team."""
    return with_league_share(
        sum_by(cap_cells, ["year", "position"], "cap_pct_team"), rules
    )


def team_cap_shares(cap_cells: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return cap shares by year, team and position. Null positions are dropped, so a team's total can be below 1."""
    return with_league_share(filter_not_null(cap_cells, *CELL_KEY), rules)


def league_draft_shares(priced_picks: DataFrame) -> DataFrame:
    """Compute each position's share of yearly draft capital. Picks with a null position count toward the total."""
    position_values = priced_picks.groupBy("year", "position").agg(
        F.sum("fs_val").alias("worth")
    )
    share_expr = "coalesce(try_divide(worth, sum(worth) OVER (PARTITION BY year)), 0D) AS draft_pct_lg"
    return filter_not_null(
        position_values.selectExpr("year", "position", share_expr), "position"
    )


def team_draft_shares(priced_picks: DataFrame) -> DataFrame:
    """Compute shares of league and team draft capital by year, position and ``team_id``.

    Unmapped picks produce no output row but count toward the totals. Both totals reuse the same aggregation, so the
    picks are scanned once.
    """
    is_mapped = "team_id IS NOT NULL AND position IS NOT NULL"
    agg_exprs = (
        f"sum(fs_val) FILTER (WHERE {is_mapped}) AS mapped",
        f"sum(fs_val) FILTER (WHERE NOT ({is_mapped})) AS unmapped",
    )
    cells = priced_picks.groupBy("year", "position", "team_id").agg(
        *map(F.expr, agg_exprs)
    )
    cells = cells.withColumn("fs_val", F.coalesce("mapped", "unmapped"))
    totals = (
        "total_league_draft_value",
        "sum(fs_val) OVER (PARTITION BY year, team_id)",
    )
    share_exprs = (
        f"coalesce(try_divide(mapped, {total}), 0D) AS {name}"
        for total, name in zip(totals, DRAFT_COLUMNS)
    )
    shares = with_league_total(cells, cells).selectExpr(
        "year", "position", "team_id", *share_exprs, "mapped"
    )
    return filter_not_null(shares, "mapped").drop("mapped")


def build_league_panel(
    cap_cells: DataFrame, priced_picks: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Build the league panel with one row per year and drafted position, which excludes VDU."""
    return league_draft_shares(priced_picks).join(
        league_cap_shares(cap_cells, rules), ["year", "position"], "left"
    )


def team_panel(
    cap_cells: DataFrame,
    priced_picks: DataFrame,
    teams: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Full outer join each team's draft and cap shares, with ``team_id`` as the last column.

    Draft shares are 0 for rows without picks. The team name comes from the cap side of the join, so the name and cap
    shares are null for rows without charges.
    """
    team_ids = teams.select("cap_team", "team_id").distinct()
    cap_shares = join_null_safe(
        team_cap_shares(cap_cells, rules), team_ids, {"team": "cap_team"}
    )
    # Null team IDs never match. Salt them with the team name to avoid skewing the join.
    cap_shares = cap_shares.withColumn("_salt", F.expr("if(team_id IS NULL, team, '')"))
    draft_shares = team_draft_shares(priced_picks).withColumn(
        "_salt", F.expr("if(team_id IS NULL, NULL, '')")
    )
    joined = draft_shares.join(
        cap_shares, ["year", "position", "team_id", "_salt"], "full"
    )
    columns = [
        "year",
        "position",
        *DRAFT_COLUMNS,
        "team",
        "cap_pct_team",
        "cap_pct_lg",
        "team_id",
    ]
    return joined.fillna(0.0, list(DRAFT_COLUMNS)).select(*columns)


def export_league_panel(panel: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the league panel as CSV, ordered by year and position."""
    return export_csv(panel.orderBy("year", "position"), output_dir, LEAGUE_PANEL)


def export_team_panel(
    panel: DataFrame, output_dir: str | None, keep_team_id: bool = False
) -> DataFrame:
    """Write the team panel as CSV, ordered by year, position and team ID."""
    ordered = panel.orderBy("year", "position", F.asc_nulls_last("team_id"), "team")
    return export_csv(
        ordered if keep_team_id else ordered.drop("team_id"), output_dir, TEAM_PANEL
    )


def load_team_panel(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """Read the input tables from ``data_dir`` and build the ``team_panel``."""
    cap_cells = aggregate_cap_cells(load_player_shares(spark, data_dir, rules))
    teams = read_table(spark, data_dir, "draft_team_mapping")
    return team_panel(
        cap_cells, load_priced_picks(spark, data_dir, rules), teams, rules
    )


def cap_by_position_year(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return league cap shares by position and year, including VDU and undrafted positions that the panel omits."""
    return league_cap_shares(
        aggregate_cap_cells(load_player_shares(spark, data_dir, rules)), rules
    )


def cap_by_position_team_year(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return cap shares with one row per team, position and year, independent of the draft team lookup."""
    return team_cap_shares(
        aggregate_cap_cells(load_player_shares(spark, data_dir, rules)), rules
    )


def draft_by_position_year(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return each position's share of league draft capital by year, without reading the contracts."""
    return league_draft_shares(load_priced_picks(spark, data_dir, rules))


def draft_by_position_team_year(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return draft shares by franchise ID, position and year, without reading the contracts."""
    return team_draft_shares(load_priced_picks(spark, data_dir, rules))


def capital_by_position_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Export the league panel: draft capital and cap shares by position and year."""
    cap_cells = aggregate_cap_cells(load_player_shares(spark, data_dir, rules))
    return export_league_panel(
        build_league_panel(cap_cells, load_priced_picks(spark, data_dir, rules), rules),
        output_dir,
    )


def capital_by_position_team_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keep_team_id: bool = False,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Export the team panel: draft and cap shares by team, position and year, including unaccounted cap.

    ``keep_team_id`` includes the franchise ID, which is the only team identifier on rows with picks but no charges.
    """
    return export_team_panel(
        load_team_panel(spark, data_dir, rules), output_dir, keep_team_id
    )
