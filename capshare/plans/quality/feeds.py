"""Row-level validation of the feeds.

Each job adds a ``broken_rules`` array to its feed and writes one table with two partitions: ``verdict=clean`` and
``verdict=quarantine``. Either partition directory can be read as a standalone table. Both are written in a single
pass and commit, so every row is in exactly one partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe, join_on_non_null_key
from capshare.operators.reshape import collapse_copies, filter_not_null, restore_copies
from capshare.plans.contracts.history import is_year
from capshare.plans.draft.capital import read_draft_lookups
from capshare.plans.draft.charts import pick_value_chart
from capshare.rules import TOTAL
from capshare.sources.sinks import export_table
from capshare.sources.tables import read_table

_IS_YEARLY = f"entry.team IS DISTINCT FROM '{TOTAL}'"

# Each rule name maps to a SQL predicate that is true when a row or yearly ``entry`` violates the rule.
CONTRACT_RULES = {
    "no_player_id": "otc_id IS NULL",
    "no_history": "cols IS NULL",
    "empty_history": f"NOT exists(cols, entry -> {_IS_YEARLY})",
}
ENTRY_RULES = {
    "bad_year": f"({is_year('entry.year')}) IS NOT TRUE",
    "no_team": "entry.team IS NULL",
    "no_share": "entry.cap_percent IS NULL OR isnan(entry.cap_percent)",
    "share_out_of_range": "(entry.cap_percent < 0 OR entry.cap_percent > 1) AND NOT isnan(entry.cap_percent)",
}
GAME_RULES = {
    "missing_field": "season IS NULL OR week IS NULL OR game_type IS NULL OR home_team IS NULL OR away_team IS NULL",
    "no_result": "result IS NULL",
    "same_team": "home_team = away_team",
    "unknown_team": (
        "(home_team IS NOT NULL AND home_team_matches = 0) OR (away_team IS NOT NULL AND away_team_matches = 0)"
    ),
    "superseded": "loaded_at < last_loaded_at",
    "repeated": "copy_no > 0",
}
PICK_RULES = {
    "incomplete": "pick IS NULL OR team IS NULL OR position IS NULL",
    "repeated": "copy_no > 0",
    "drafted_twice": "first_slot != last_slot",
    "off_chart": "pick_matches = 0",
    "multiplied": "greatest(pick_matches, team_matches, position_matches) > 1",
}


def check_contracts(contracts: DataFrame) -> DataFrame:
    """Add ``broken_rules``: each ``rule`` that a contract violates, with the number of invalid ``entries``."""
    # Scan each history once to find the few invalid entries, then evaluate individual rules only on those.
    invalid_entries = f"filter(cols, entry -> {_IS_YEARLY} AND ({' OR '.join(ENTRY_RULES.values())})) AS faulty"
    count_exprs = {
        rule: f"CASE WHEN {predicate} THEN 0 END"
        for rule, predicate in CONTRACT_RULES.items()
    }
    count_exprs |= {
        rule: f"nullif(array_size(filter(faulty, entry -> {predicate})), 0)"
        for rule, predicate in ENTRY_RULES.items()
    }
    rule_structs = ", ".join(
        f"named_struct('rule', '{rule}', 'entries', {expr})"
        for rule, expr in count_exprs.items()
    )
    broken_rules = (
        f"filter(array({rule_structs}), it -> it.entries IS NOT NULL) AS broken_rules"
    )
    return contracts.selectExpr("*", invalid_entries).selectExpr(
        *contracts.columns, broken_rules
    )


def check_games(schedules: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the ``GAME_RULES`` that a row violates."""
    reloaded_games = (
        schedules.groupBy("game_id")
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("first_loaded_at < last_loaded_at")
    )
    df = join_null_safe(collapse_copies(schedules), reloaded_games, ["game_id"])
    for team_column in ("home_team", "away_team"):
        df = _with_match_count(df, team_column, teams, "wins_team_abv")
    return restore_copies(df).select(*schedules.columns, _broken_rule_names(GAME_RULES))


def check_picks(
    picks: DataFrame, chart: DataFrame, teams: DataFrame, positions: DataFrame
) -> DataFrame:
    """Add ``broken_rules``, the names of the ``PICK_RULES`` that a row violates."""
    draft_slot = "struct(season, pick)"
    redrafted_players = (
        filter_not_null(picks, "gsis_id")
        .groupBy("gsis_id")
        .agg(
            F.expr(f"min({draft_slot}) AS first_slot"),
            F.expr(f"max({draft_slot}) AS last_slot"),
        )
        .filter(PICK_RULES["drafted_twice"])
    )
    df = join_on_non_null_key(collapse_copies(picks), redrafted_players, "gsis_id")
    df = _with_match_count(df, "pick", chart, "pick")
    df = _with_match_count(df, "team", teams, "draft_team_abv")
    df = _with_match_count(df, "position", positions, "draft_data_position")
    return restore_copies(df).select(*picks.columns, _broken_rule_names(PICK_RULES))


def export_validation_results(
    validated: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    """Write validated rows to the clean and quarantine partitions, and return the written table."""
    verdict = F.expr(
        "CASE WHEN size(broken_rules) = 0 THEN 'clean' ELSE 'quarantine' END"
    )
    return export_table(
        validated.withColumn("verdict", verdict),
        output_dir,
        table_name,
        partition_by="verdict",
    )


def _with_match_count(
    df: DataFrame, column: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Add ``<column>_matches``, the number of lookup rows that match the column's value."""
    joined = join_null_safe(
        df, lookup.groupBy(lookup_key).count(), {column: lookup_key}
    )
    return joined.withColumn(f"{column}_matches", F.expr("coalesce(count, 0)")).drop(
        "count"
    )


def _broken_rule_names(rules: Mapping[str, str]) -> Column:
    rule_arrays = ", ".join(
        f"CASE WHEN {predicate} THEN array('{rule}') ELSE array() END"
        for rule, predicate in rules.items()
    )
    return F.expr(f"concat({rule_arrays}) AS broken_rules")


def contract_feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine contracts that would break or silently distort the ledger, and return their rule violations."""
    results = export_validation_results(
        check_contracts(read_table(spark, data_dir, "contracts")),
        output_dir,
        "checked_contracts",
    )
    return results.filter("verdict = 'quarantine'").selectExpr(
        "feed_row", "inline(broken_rules)"
    )


def game_feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine schedule rows that would distort the standings, and count them by game and rule."""
    validated = check_games(
        read_table(spark, data_dir, "schedules"),
        read_table(spark, data_dir, "team_mapping_wins"),
    )
    quarantined = export_validation_results(
        validated, output_dir, "checked_schedules"
    ).filter("verdict = 'quarantine'")
    violations = quarantined.selectExpr("game_id", "explode(broken_rules) AS rule")
    return violations.groupBy("game_id", "rule").agg(F.expr("count(*) AS row_count"))


def draft_feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine picks that are incomplete, duplicated, default-priced or fan out in joins; count them by season."""
    picks = read_table(spark, data_dir, "draft_picks")
    validated = check_picks(
        picks, pick_value_chart(spark, data_dir), *read_draft_lookups(spark, data_dir)
    )
    count_exprs = [
        "count(*) AS row_count",
        *(f"count_if(array_contains(broken_rules, '{r}')) AS {r}" for r in PICK_RULES),
    ]
    return (
        export_validation_results(validated, output_dir, "checked_draft_picks")
        .groupBy("season")
        .agg(*map(F.expr, count_exprs))
    )
