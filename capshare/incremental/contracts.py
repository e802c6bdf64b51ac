"""Incrementally maintained table of each player's current contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import nan_to_null
from capshare.incremental.deliveries import split_by_arrival_time
from capshare.incremental.store import Commit, StoredTable, TableStore
from capshare.operators.joins import join_null_safe
from capshare.operators.ordering import latest_per_key
from capshare.operators.reshape import filter_not_null
from capshare.session import run_concurrently
from capshare.sources.scratch import output_path
from capshare.sources.tables import read_contracts

_CONTRACT_TERMS_SCHEMA = "feed_row bigint, player string, position string, team string, year_signed int, guaranteed double"

PLAYERS = StoredTable(
    "players",
    f"otc_id bigint, {_CONTRACT_TERMS_SCHEMA}, scraped_at timestamp_ntz, rows_seen bigint",
    ["otc_id"],
)
UNIDENTIFIED = StoredTable(
    "unidentified", f"{_CONTRACT_TERMS_SCHEMA}, scraped_at timestamp_ntz"
)
# All rows merged so far, used to deduplicate replayed rows across batches by ``feed_row``.
SEEN = StoredTable(
    "seen",
    f"otc_id bigint, {_CONTRACT_TERMS_SCHEMA}, scraped_at timestamp_ntz",
    found_by="feed_row",
)


def contracts_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return TableStore(
        spark,
        output_path(spark, output_dir, "stored_contracts"),
        PLAYERS,
        UNIDENTIFIED,
        SEEN,
    )


def merge_current_contracts(commit: Commit, contracts: DataFrame) -> None:
    """Upsert players with new rows in the batch, and append new rows without a player ID to ``UNIDENTIFIED``.

    A player's current contract is the latest by ``year_signed``, with ties broken by ``scraped_at``, then ``feed_row``.
    """
    replayed = commit.store.read(SEEN.name, matching=contracts.select("feed_row"))
    unseen = join_null_safe(
        contracts, replayed.select("feed_row"), ["feed_row"], "anti"
    )
    new_rows = commit.write(
        SEEN.name, unseen.withColumn("guaranteed", nan_to_null("guaranteed"))
    )
    identified = filter_not_null(new_rows, "otc_id").selectExpr("*", "1L AS rows_seen")
    candidates = commit.store.read(PLAYERS.name, matching=identified).unionByName(
        identified
    )
    rows_seen = F.sum("rows_seen").alias("rows_seen")
    current = latest_per_key(
        candidates, "otc_id", ["year_signed", "scraped_at", "feed_row"], rows_seen
    )
    run_concurrently(
        commit.store.spark,
        lambda: commit.write(PLAYERS.name, current),
        lambda: commit.write(UNIDENTIFIED.name, new_rows.filter("otc_id IS NULL")),
    )


def current_contract_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Upsert the contract feed in batches into a stored table of each player's current contract."""
    store = contracts_store(spark, output_dir)
    for batch in split_by_arrival_time(
        read_contracts(spark, data_dir), "scraped_at", batches
    ):
        with store.commit() as commit:
            merge_current_contracts(commit, batch)
    return store.read(PLAYERS.name).drop("scraped_at")
