"""Streaming jobs for the contract feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.incremental.ledger import TEAMS, ledger_store, merge_into_ledger
from capshare.incremental.store import StoredTable, TableStore
from capshare.plans.cap.ledger import CHARGE_FIELDS, CHARGE_SCHEMA, standardise_charges
from capshare.plans.contracts.audit import filter_missing_history
from capshare.rules import SHARE_TOLERANCE, STANDARD, Rules
from capshare.sources.scratch import output_path, create_scratch_folder
from capshare.sources.tables import read_table, stream_table
from capshare.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    deduplicate_stream,
    start_merge_stream,
    await_queries,
)

CHARGES = StoredTable("charges", CHARGE_SCHEMA)


def stream_cap_charges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Append deduplicated cap charges as contracts arrive, and write contracts with no history to a review folder."""
    output_dir = output_dir or create_scratch_folder(spark)
    store = TableStore(spark, f"{output_dir}/live_cap_charges", CHARGES, rules=rules)
    contracts = stream_table(
        spark, data_dir, "contracts", pace.files_per_batch, CHARGE_FIELDS
    )
    charges = standardise_charges(
        contracts, read_table(spark, data_dir, "contracts_position_mapping"), rules
    )
    review_df = filter_missing_history(
        stream_table(spark, data_dir, "contracts", pace.files_per_batch, ["year"])
    )
    review_writer = pace.applied_to(
        review_df.writeStream.option(
            "checkpointLocation", f"{store.path}/_review_stream"
        )
    )
    await_queries(
        start_merge_stream(
            deduplicate_stream(charges),
            store,
            lambda commit, batch_df: commit.write(CHARGES.name, batch_df),
            pace,
        ),
        review_writer.start(f"{output_dir}/contracts_for_review", format="parquet"),
    )
    return store.read(CHARGES.name)


def stream_team_cap_use(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Track each team's used and unaccounted cap as contracts arrive, and flag the teams that are over the cap."""
    store = ledger_store(spark, output_path(spark, output_dir, "live_ledger"), rules)
    positions = read_table(spark, data_dir, "contracts_position_mapping")
    contracts = stream_table(
        spark, data_dir, "contracts", pace.files_per_batch, CHARGE_FIELDS
    )
    ledger_input = contracts.select("player", "otc_id", "position", "cols")
    await_queries(
        start_merge_stream(
            ledger_input,
            store,
            partial(merge_into_ledger, positions=positions, rules=rules),
            pace,
        )
    )
    teams = store.read(TEAMS.name).selectExpr("*", "1 - used AS vdu")
    return teams.withColumn("over_cap", F.col("vdu") < -SHARE_TOLERANCE)
