"""Join drafted players to the cap ledger to compute rookie returns and homegrown cap shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null
from capshare.operators.shares import sum_by
from capshare.plans.cap.ledger import load_player_shares
from capshare.plans.contracts.identity import extract_id_links
from capshare.rules import STANDARD, Rules
from capshare.sources.scratch import materialize
from capshare.sources.tables import read_contracts, read_table

PICK_KEY = ("season", "pick", "gsis_id")
ROOKIE_YEARS = 4
# An ID drafted by more teams than this is treated as shared by many players (e.g. a placeholder).
SHARED_ID_TEAMS = 8


def select_identified_picks(picks: DataFrame) -> DataFrame:
    """Return the distinct combinations of season, pick and player ID where all three are non-null."""
    return filter_not_null(picks, *PICK_KEY).select(*PICK_KEY).distinct()


def compute_rookie_returns(
    picks: DataFrame, id_links: DataFrame, shares: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Sum each drafted player's cap share over their first four seasons.

    Only drafts with all four seasons in the study period are included. Shares are aggregated by ID and year before
    and after the ID mapping, so join fan-out is bounded by the number of years.
    """
    last_draft_year = rules.last_year - ROOKIE_YEARS + 1
    eligible_picks = select_identified_picks(
        picks.filter(F.col("season").between(rules.first_year, last_draft_year))
    )
    shares_by_otc_id = sum_by(
        filter_not_null(shares, "cap_pct_team"), ["year", "otc_id"], "cap_pct_team"
    )
    shares_by_gsis_id = sum_by(
        join_null_safe(shares_by_otc_id, id_links, ["otc_id"], "inner"),
        ["gsis_id", "year"],
        "cap_pct_team",
    )
    is_rookie_year = f"year BETWEEN season AND season + {ROOKIE_YEARS - 1}"
    return (
        join_null_safe(eligible_picks, shares_by_gsis_id, ["gsis_id"])
        .groupBy(*PICK_KEY)
        .agg(
            sum_or_zero("cap_pct_team", "cap_return", is_rookie_year),
            F.expr(f"int(count_if({is_rookie_year})) AS paid_years"),
        )
    )


def find_first_draft_seasons(picks: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the first ``season`` in which each franchise (``team``) drafted each ``gsis_id``."""
    franchises = filter_not_null(teams, "draft_team_abv", "cap_team")
    mapped_picks = join_null_safe(
        filter_not_null(picks, "gsis_id", "season"),
        franchises,
        {"team": "draft_team_abv"},
        "inner",
    )
    return mapped_picks.groupBy("gsis_id", F.col("cap_team").alias("team")).agg(
        F.min("season").alias("season")
    )


def compute_homegrown_shares(
    shares: DataFrame, id_links: DataFrame, drafts: DataFrame
) -> DataFrame:
    """Sum cap shares per team-year, for all players and for those the team had drafted by that year."""
    player_shares = sum_by(
        filter_not_null(shares, "cap_pct_team"),
        ["year", "otc_id", "team"],
        "cap_pct_team",
    )
    return (
        join_null_safe(
            player_shares,
            _find_first_linked_drafts(id_links, drafts, player_shares),
            ["otc_id", "team"],
        )
        .groupBy("year", "team")
        .agg(
            sum_or_zero("cap_pct_team", "player_cap"),
            sum_or_zero("cap_pct_team", "homegrown_cap", "since <= year"),
            F.expr("count_if(since <= year) AS homegrown_players"),
        )
    )


def _find_first_linked_drafts(
    id_links: DataFrame, drafts: DataFrame, player_shares: DataFrame
) -> DataFrame:
    """Return the first season in which each team drafted any ``gsis_id`` linked to each ``otc_id``.

    Shared IDs are hot keys: joining on ``gsis_id`` alone would pair every player with that ID with every team that
    drafted it. These links are instead joined to the teams that paid the player, then matched against the drafts.
    """
    drafts_with_counts = materialize(
        join_null_safe(drafts, drafts.groupBy("gsis_id").count(), ["gsis_id"])
    )
    regular_drafts, shared_id_drafts = (
        drafts_with_counts.filter(f"count {op} {SHARED_ID_TEAMS}").drop("count")
        for op in ("<=", ">")
    )
    matches = join_null_safe(id_links, regular_drafts, ["gsis_id"], "inner")
    if not shared_id_drafts.isEmpty():
        shared_id_links = join_null_safe(
            id_links, shared_id_drafts.select("gsis_id").distinct(), ["gsis_id"], "semi"
        )
        candidates = join_null_safe(
            shared_id_links,
            player_shares.select("otc_id", "team").distinct(),
            ["otc_id"],
            "inner",
        )
        matches = matches.unionByName(
            join_null_safe(candidates, shared_id_drafts, ["gsis_id", "team"], "inner")
        )
    return matches.groupBy("otc_id", "team").agg(F.min("season").alias("since"))


def pick_cap_return(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return each drafted player's total cap share over their first four seasons."""
    id_links = extract_id_links(read_contracts(spark, data_dir))
    picks = read_table(spark, data_dir, "draft_picks")
    return compute_rookie_returns(
        picks, id_links, load_player_shares(spark, data_dir, rules), rules
    )


def homegrown_cap_share(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return the share of each team's cap spent on players it drafted."""
    drafts = find_first_draft_seasons(
        read_table(spark, data_dir, "draft_picks"),
        read_table(spark, data_dir, "draft_team_mapping"),
    )
    return compute_homegrown_shares(
        load_player_shares(spark, data_dir, rules),
        extract_id_links(read_contracts(spark, data_dir)),
        drafts,
    )
