"""Check the manually maintained lookup tables for duplicate keys and unmapped labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null, union_all
from capshare.plans.cap.ledger import cap_charges
from capshare.rules import STANDARD, Rules
from capshare.sources.schemas import LOOKUP_SCHEMAS
from capshare.sources.tables import InputError, read_contracts, read_lookups, read_table

# Label source -> (lookup table, join key column, target column that must be non-null).
LABEL_LOOKUPS = {
    "contract_position": (
        "contracts_position_mapping",
        "contracts_data_position",
        "position_mapping",
    ),
    "draft_position": (
        "draft_position_mapping",
        "draft_data_position",
        "position_mapping",
    ),
    "draft_team": ("draft_team_mapping", "draft_team_abv", "team_id"),
    "game_team": ("team_mapping_wins", "wins_team_abv", "team"),
    "cap_team": ("draft_team_mapping", "cap_team", "team_id"),
}
MAX_KEYS_IN_MESSAGE = 10


def build_key_report(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Report the row count, distinct target count and status (ambiguous, repeated, blank or ok) of each lookup key."""

    def select_entries(name: str) -> DataFrame:
        key, target, *_ = LOOKUP_SCHEMAS[name]
        return lookups[name].selectExpr(
            f"'{name}' AS lookup", f"{key} AS lookup_key", f"string({target}) AS target"
        )

    grouped = union_all(map(select_entries, lookups)).groupBy("lookup", "lookup_key")
    status = """CASE WHEN targets > 1 THEN 'ambiguous' WHEN row_count > 1 THEN 'repeated'
                     WHEN targets = 0 THEN 'blank' ELSE 'ok' END"""
    key_counts = grouped.agg(
        F.expr("count(*) AS row_count"), F.expr("count(DISTINCT target) AS targets")
    )
    return key_counts.withColumn("status", F.expr(status))


def require_unique_keys(lookups: Mapping[str, DataFrame]) -> None:
    """Raise an ``InputError``, with examples, if any lookup has duplicate keys."""
    duplicates = (
        build_key_report(lookups)
        .filter("row_count > 1")
        .orderBy("lookup", "lookup_key")
        .take(MAX_KEYS_IN_MESSAGE)
    )
    if duplicates:
        examples = ", ".join(
            f"{row.lookup_key!r} in {row.lookup}" for row in duplicates
        )
        raise InputError(f"lookup keys are listed more than once, such as {examples}")


def find_unmapped_labels(
    labels: Mapping[str, DataFrame], lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return unmapped labels with occurrence counts. ``labels`` maps each source to a single-column DataFrame."""

    def find_unmapped(source: str) -> DataFrame:
        unmapped = join_null_safe(
            filter_not_null(labels[source].toDF("label"), "label"),
            _get_label_mappings(source, lookups),
            ["label"],
            "anti",
        )
        return unmapped.selectExpr(f"'{source}' AS source", "label")

    return (
        union_all(map(find_unmapped, labels))
        .groupBy("source", "label")
        .agg(F.expr("count(*) AS occurrences"))
    )


def suggest_labels(unmapped: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Suggest lookup rows for unmapped labels that match a mapped label when case and whitespace are ignored.

    ``suggestion`` is the matching label and ``target`` is the value to map to. A label that matches keys with
    different targets gets one row per target, flagged as ``ambiguous`` for manual resolution.
    """
    normalize_expr = r"lower(regexp_replace(label, r'\s+', '')) AS bare"
    mappings = union_all(
        _get_label_mappings(source, lookups).selectExpr(
            f"'{source}' AS source", "*", normalize_expr
        )
        for source in LABEL_LOOKUPS
    )
    candidates = mappings.groupBy("source", "bare", "target").agg(
        F.min("label").alias("suggestion")
    )
    is_ambiguous = "count(*) OVER (PARTITION BY source, bare) > 1 AS ambiguous"
    suggestions = candidates.selectExpr(
        "source", "bare", "suggestion", "target", is_ambiguous
    )
    return join_null_safe(
        unmapped.selectExpr("*", normalize_expr),
        suggestions,
        ["source", "bare"],
        "inner",
    ).drop("bare")


def _get_label_mappings(source: str, lookups: Mapping[str, DataFrame]) -> DataFrame:
    lookup, key, target = LABEL_LOOKUPS[source]
    return filter_not_null(lookups[lookup], key, target).selectExpr(
        f"{key} AS label", f"string({target}) AS target"
    )


def lookup_set_load(
    spark: SparkSession,
    data_dir: str,
    *,
    names: tuple[str, ...] = tuple(LOOKUP_SCHEMAS),
) -> DataFrame:
    """Load the named lookups and report which keys are duplicated, ambiguous or missing a target."""
    return build_key_report(read_lookups(spark, data_dir, names))


def unmapped_labels(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """List the positions and teams in the feeds that have no lookup mapping, with occurrence counts."""
    picks = read_table(spark, data_dir, "draft_picks")
    labels = {
        "contract_position": read_contracts(spark, data_dir).select("position"),
        "draft_position": picks.select("position"),
        "draft_team": picks.select("team"),
        "game_team": read_table(spark, data_dir, "schedules").selectExpr(
            "stack(2, home_team, away_team)"
        ),
        "cap_team": cap_charges(spark, data_dir, rules=rules).select("team"),
    }
    return find_unmapped_labels(labels, read_lookups(spark, data_dir))


def label_suggestions(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Suggest lookup rows for unmapped labels that differ from a mapped label only in case or whitespace."""
    return suggest_labels(
        unmapped_labels(spark, data_dir, rules=rules), read_lookups(spark, data_dir)
    )
