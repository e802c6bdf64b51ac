"""Feature tables for model training, with one row per team-season and one column per position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.operators.reshape import filter_not_null, union_all, unpivot_groups
from capshare.plans.cap.ledger import (
    load_player_shares,
    read_cap_inputs,
    standardise_charges,
)
from capshare.plans.draft.capital import aggregate_draft_cells, load_priced_picks
from capshare.plans.games.franchises import franchise_standings
from capshare.rules import POSITIONS, STANDARD, VDU, Rules
from capshare.sources.files import Location
from capshare.sources.sinks import export_table
from capshare.sources.tables import has_table

FEATURES_TABLE = "team_season_features"
CAP_SHARE_COLUMNS = tuple(f"cap_{position.lower()}" for position in POSITIONS)
DRAFT_SHARE_COLUMNS = tuple(f"draft_{position.lower()}" for position in POSITIONS)
RECENT_VALUE_COLUMNS = tuple(f"recent_{position.lower()}" for position in POSITIONS)
RECENT_DRAFTS = 4


def pivot_cap_allocations(shares: DataFrame) -> DataFrame:
    """Pivot the ledger to one row per team-year, with ``CAP_SHARE_COLUMNS`` and the unaccounted ``cap_vdu``."""
    unaccounted = 1 - sum_or_zero(
        "cap_pct_team", where=f"position IS DISTINCT FROM '{VDU}'"
    )
    team_years = filter_not_null(shares, "team").groupBy("year", "team")
    return team_years.agg(
        *sum_per_position("cap_pct_team", CAP_SHARE_COLUMNS),
        unaccounted.alias("cap_vdu"),
    )


def with_cap_shares(standings: DataFrame, shares: DataFrame) -> DataFrame:
    """Join the standings to ``pivot_cap_allocations``, keeping team-seasons with both games and charges."""
    return standings.select("year", "team", "games", "win_pct").join(
        pivot_cap_allocations(shares), ["year", "team"]
    )


def with_draft_shares(seasons: DataFrame, priced_picks: DataFrame) -> DataFrame:
    """Add ``DRAFT_SHARE_COLUMNS``: each position's share of the team's draft capital for that year."""
    draft_cells = aggregate_draft_cells(priced_picks).withColumnRenamed(
        "cap_team", "team"
    )
    pivoted = draft_cells.groupBy("year", "team").agg(
        *sum_per_position("draft_pct_team", DRAFT_SHARE_COLUMNS)
    )
    return seasons.join(pivoted, ["year", "team"], "left").fillna(
        0.0, list(DRAFT_SHARE_COLUMNS)
    )


def sum_per_position(measure: str, aliases: Sequence[str]) -> list[Column]:
    """Build a conditional sum of ``measure`` for each position in ``POSITIONS``, named by ``aliases``."""
    return [
        sum_or_zero(measure, alias, f"position = '{position}'")
        for position, alias in zip(POSITIONS, aliases)
    ]


def first_recent_year(rules: Rules) -> int:
    """Return the first year whose rolling draft window falls entirely within the study period."""
    return rules.first_year + RECENT_DRAFTS - 1


def recent_draft_values(
    priced_picks: DataFrame, rules: Rules = STANDARD, teams: DataFrame | None = None
) -> DataFrame:
    """Compute ``RECENT_VALUE_COLUMNS`` per team-year: pick value by position over that draft and the previous three.

    A team-year without recent picks is included only if its ``team`` is in ``teams``.
    """
    exploded = filter_not_null(priced_picks, "cap_team", "position").selectExpr(
        f"explode(sequence(year, year + {RECENT_DRAFTS - 1})) AS year",
        "cap_team AS team",
        "position",
        "fs_val",
    )
    if teams is not None:
        year_spine = teams.selectExpr(
            f"explode(sequence({rules.first_year}, {rules.last_year})) AS year", "team"
        )
        exploded = union_all([exploded, year_spine])
    in_range = exploded.filter(
        F.col("year").between(first_recent_year(rules), rules.last_year)
    )
    return in_range.groupBy("year", "team").agg(
        *sum_per_position("fs_val", RECENT_VALUE_COLUMNS)
    )


def recent_draft_shares(
    charges: DataFrame, priced_picks: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Unpivot ``recent_draft_values`` to a value and share per position for every franchise with charges or picks."""
    draft_teams = filter_not_null(priced_picks, "position").selectExpr(
        "cap_team AS team"
    )
    teams = filter_not_null(
        charges.select("team").union(draft_teams), "team"
    ).distinct()
    pivoted = recent_draft_values(priced_picks, rules, teams).selectExpr(
        "*", f"{' + '.join(RECENT_VALUE_COLUMNS)} AS total"
    )
    position_exprs = [
        (f"'{position}'", name, f"try_divide({name}, total)")
        for position, name in zip(POSITIONS, RECENT_VALUE_COLUMNS)
    ]
    return unpivot_groups(
        pivoted,
        position_exprs,
        ["position", "recent_value", "recent_share"],
        keep=["year", "team"],
    )


def load_cap_features(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """Load the feature table without draft shares, which avoids reading the draft data."""
    if _has_features_only(spark, data_dir):
        return load_all_features(spark, data_dir, rules).drop(*DRAFT_SHARE_COLUMNS)
    return with_cap_shares(
        franchise_standings(spark, data_dir, rules=rules),
        load_player_shares(spark, data_dir, rules),
    )


def load_all_features(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """The regression table: built from an input folder, or as ``team_season_features`` wrote it to an output folder."""
    if _has_features_only(spark, data_dir):
        features = spark.read.parquet(f"{data_dir}/{FEATURES_TABLE}")
        return features.filter(F.col("year").between(rules.first_year, rules.last_year))
    return with_draft_shares(
        load_cap_features(spark, data_dir, rules),
        load_priced_picks(spark, data_dir, rules),
    )


def _has_features_only(spark: SparkSession, data_dir: str) -> bool:
    return Location(spark, f"{data_dir}/{FEATURES_TABLE}").exists() and not has_table(
        spark, data_dir, "contracts"
    )


def team_season_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Write the regression feature table: each team-season's win percentage and its cap and draft shares by position.

    Model jobs that only need this table can use the output directory as their input to avoid rebuilding the ledger.
    """
    seasons = with_cap_shares(
        franchise_standings(spark, data_dir, rules=rules),
        load_player_shares(spark, data_dir, rules),
    )
    return export_table(
        with_draft_shares(seasons, load_priced_picks(spark, data_dir, rules)),
        output_dir,
        FEATURES_TABLE,
    )


def rolling_draft_capital(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return each team's draft capital by position over a rolling four-draft window."""
    charges = standardise_charges(*read_cap_inputs(spark, data_dir), rules)
    return recent_draft_shares(
        charges, load_priced_picks(spark, data_dir, rules), rules
    )
