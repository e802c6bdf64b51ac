"""Streaming jobs for the draft feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import nan_to_null
from capshare.incremental.store import Commit, StoredTable, TableStore
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null, union_all
from capshare.plans.draft.capital import read_draft_lookups, select_studied_picks
from capshare.plans.draft.charts import pick_value_chart
from capshare.plans.draft.returns import PICK_KEY, select_identified_picks
from capshare.rules import STANDARD, Rules
from capshare.session import run_concurrently
from capshare.sources.scratch import output_path, temporary_table
from capshare.sources.tables import stream_table
from capshare.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    start_merge_stream,
    await_queries,
)

BOARD = StoredTable(
    "board",
    "year int, team_id bigint, position string, picks bigint, draft_value double, best_pick int",
    keys=["year", "team_id", "position"],
)

_CONTRACT_TERMS = "feed_row bigint, otc_id bigint, guaranteed double"
DRAFT_PICKS = StoredTable(
    "picks", "season int, pick int, gsis_id string", found_by="gsis_id"
)
CONTRACTS = StoredTable(
    "contracts", f"season int, gsis_id string, {_CONTRACT_TERMS}", found_by="gsis_id"
)
SIGNINGS = StoredTable("signings", f"{DRAFT_PICKS.schema}, {_CONTRACT_TERMS}")


def aggregate_board_entries(
    picks: DataFrame,
    chart: DataFrame,
    teams: DataFrame,
    positions: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Aggregate picks into draft board deltas. Aggregating before the team lookup join avoids skew on the team key."""
    pick_counts = picks.groupBy("season", "team", "position", "pick").count()
    valued_picks = join_null_safe(
        select_studied_picks(pick_counts, positions, rules), chart, ["pick"]
    )
    value_expr = f"sum(count * coalesce(fs_val, {float(rules.default_pick_value)}D)) AS draft_value"
    agg_exprs = map(
        F.expr, ["sum(count) AS picks", value_expr, "min(pick) AS best_pick"]
    )
    entries = join_null_safe(
        valued_picks.groupBy("year", "team", "position").agg(*agg_exprs),
        teams,
        {"team": "draft_team_abv"},
    )
    return filter_not_null(entries, *BOARD.keys).select(
        *BOARD.keys, "picks", "draft_value", "best_pick"
    )


def merge_into_board(commit: Commit, entries: DataFrame) -> None:
    agg_exprs = [
        "sum(picks) AS picks",
        "sum(draft_value) AS draft_value",
        "min(best_pick) AS best_pick",
    ]
    with temporary_table(entries) as new_entries:
        combined_entries = commit.store.read(BOARD.name, matching=new_entries).union(
            new_entries
        )
        commit.write(
            BOARD.name,
            combined_entries.groupBy(*BOARD.keys).agg(*map(F.expr, agg_exprs)),
        )


def merge_signings(commit: Commit, arrivals: DataFrame) -> None:
    """Store a batch of picks and contracts, and append the joined rows in which at least one side is new.

    A match can arrive arbitrarily late, so both sides are persisted as tables. A native stream-stream join would keep
    them in the state store, with all contracts for an id in one task, which a placeholder id would overload.
    """
    picks = select_identified_picks(arrivals)
    unseen_picks = join_null_safe(
        picks, commit.store.read(DRAFT_PICKS.name, matching=picks), PICK_KEY, "anti"
    )
    new_picks, new_contracts = run_concurrently(
        commit.store.spark,
        lambda: commit.write(DRAFT_PICKS.name, unseen_picks),
        lambda: commit.write(CONTRACTS.name, filter_not_null(arrivals, "feed_row")),
    )
    existing_picks = commit.store.read(
        DRAFT_PICKS.name, matching=new_contracts.select("season", "gsis_id")
    )
    existing_contracts = commit.store.read(
        CONTRACTS.name, matching=new_picks.select("season", "gsis_id")
    )
    join_pairs = [
        (new_picks, existing_contracts.union(new_contracts)),
        (existing_picks, new_contracts),
    ]
    commit.write(
        SIGNINGS.name,
        union_all(
            join_null_safe(*pair, ["season", "gsis_id"], "inner") for pair in join_pairs
        ),
    )


def stream_draft_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Maintain a live draft board of pick counts and draft capital by year, team and position."""
    store = TableStore(
        spark, output_path(spark, output_dir, "live_draft_board"), BOARD, rules=rules
    )
    picks = stream_table(spark, data_dir, "draft_picks", pace.files_per_batch)
    lookups = pick_value_chart(spark, data_dir), *read_draft_lookups(spark, data_dir)

    def merge_batch(commit: Commit, batch_df: DataFrame) -> None:
        merge_into_board(commit, aggregate_board_entries(batch_df, *lookups, rules))

    await_queries(
        start_merge_stream(
            picks.select("season", "team", "position", "pick"), store, merge_batch, pace
        )
    )
    return store.read(BOARD.name)


def stream_pick_signings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally join picks to contracts signed in their draft year, regardless of which arrives first."""
    store = TableStore(
        spark,
        output_path(spark, output_dir, "live_signings"),
        DRAFT_PICKS,
        CONTRACTS,
        SIGNINGS,
    )
    picks = stream_table(spark, data_dir, "draft_picks", pace.files_per_batch).select(
        *PICK_KEY
    )
    contracts = stream_table(spark, data_dir, "contracts", pace.files_per_batch).select(
        F.col("year_signed").alias("season"),
        "gsis_id",
        "feed_row",
        "otc_id",
        nan_to_null("guaranteed"),
    )
    await_queries(
        start_merge_stream(
            filter_not_null(union_all([picks, contracts]), "season", "gsis_id"),
            store,
            merge_signings,
            pace,
        )
    )
    return store.read(SIGNINGS.name)
