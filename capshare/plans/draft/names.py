"""Fuzzy name matching between contracts and draft picks that have no player ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.labels import normalize_letters, recode
from capshare.operators.edit_distance import join_within_distance
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null
from capshare.rules import STANDARD, Rules
from capshare.sources.tables import read_contracts, read_table

PICK_KEY = ("season", "pick", "cap_team", "pfr_player_name")


def match_by_name(
    picks: DataFrame,
    teams: DataFrame,
    contracts: DataFrame,
    max_distance: int,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Match each pick without a player ID to the closest name among its team's signings that year.

    Ties in edit distance are broken by the lowest ``otc_id``.
    """
    franchises = filter_not_null(teams, "draft_team_abv")
    mapped_picks = join_null_safe(
        picks.filter("gsis_id IS NULL"), franchises, {"team": "draft_team_abv"}, "inner"
    )
    picks_to_match = (
        filter_not_null(mapped_picks, *PICK_KEY)
        .select(*PICK_KEY)
        .distinct()
        .withColumn("name", normalize_letters("pfr_player_name"))
    )

    blocking_keys = ["season", "cap_team"]
    signings = filter_not_null(contracts, "otc_id", "year_signed", "team").select(
        F.col("year_signed").alias("season"),
        recode("team", rules.team_aliases).alias("cap_team"),
        normalize_letters("player").alias("signed_name"),
        "otc_id",
    )
    candidates = signings.groupBy(*blocking_keys, "signed_name").agg(
        F.min("otc_id").alias("otc_id")
    )
    names = picks_to_match.select(*blocking_keys, "name").distinct()
    matches = join_within_distance(
        names, candidates, blocking_keys, "name", "signed_name", max_distance
    )
    best_matches = matches.groupBy(*blocking_keys, "name").agg(
        F.expr("min(struct(distance, otc_id)) AS best")
    )
    return join_null_safe(
        picks_to_match, best_matches, [*blocking_keys, "name"]
    ).select(*PICK_KEY, "best.otc_id", "best.distance")


def pick_name_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    max_distance: int = 2,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Link picks without a player ID to contracts by team, year and fuzzy name match."""
    picks = read_table(spark, data_dir, "draft_picks")
    teams = read_table(spark, data_dir, "draft_team_mapping")
    return match_by_name(
        picks, teams, read_contracts(spark, data_dir), max_distance, rules
    )
