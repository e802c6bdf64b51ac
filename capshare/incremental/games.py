"""Incrementally maintained table of the latest record for each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capshare.incremental.deliveries import split_by_arrival_time
from capshare.incremental.store import Commit, StoredTable, TableStore
from capshare.operators.joins import join_null_safe
from capshare.plans.games.franchises import deduplicate_games
from capshare.sources.schemas import get_schema_ddl
from capshare.sources.scratch import output_path
from capshare.sources.tables import read_table

GAMES = StoredTable("games", get_schema_ddl("schedules"), keys=["game_id"])


def games_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return TableStore(spark, output_path(spark, output_dir, "stored_games"), GAMES)


def merge_games(commit: Commit, schedules: DataFrame) -> DataFrame:
    """Upsert game records that are new or more recent than the stored ones, and return the rows written."""
    existing = commit.store.read(GAMES.name, matching=schedules).selectExpr(
        "game_id", "loaded_at AS held_since"
    )
    candidates = join_null_safe(deduplicate_games(schedules), existing, GAMES.keys)
    return commit.write(
        GAMES.name, candidates.filter("held_since IS NULL OR loaded_at > held_since")
    )


def games_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Upsert the schedule feed in batches into a stored table of the latest record for each game."""
    store = games_store(spark, output_dir)
    for batch in split_by_arrival_time(
        read_table(spark, data_dir, "schedules"), "loaded_at", batches
    ):
        with store.commit() as commit:
            merge_games(commit, batch)
    return store.read(GAMES.name)
