"""Incrementally maintained cap ledger that merges new contracts without a full rebuild.

A new charge changes how all of that player's charges for the year are split, including those at other teams. A merge
therefore rewrites only the player-years with a new charge, and applies the delta to each team's used cap.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.incremental.deliveries import split_off_latest_batch
from capshare.incremental.store import Commit, StoredTable, TableStore
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null, union_all, unpivot_groups
from capshare.operators.shares import sum_by
from capshare.plans.cap.ledger import (
    CELL_KEY,
    CHARGE_COLUMNS,
    CHARGE_SCHEMA,
    assemble_ledger,
    divide_charges,
    read_cap_inputs,
    split_charges,
    get_split_keys,
    standardise_charges,
)
from capshare.rules import SHARE_TOLERANCE, STANDARD, VDU, Rules
from capshare.session import run_concurrently
from capshare.sources.scratch import output_path, temporary_table

# ``is_new`` and ``old_share`` record a row's state before the commit that last wrote it.
_SHARES_SCHEMA = f"{CHARGE_SCHEMA}, num_positions bigint, cap_pct_team double, is_new boolean, old_share double"
TEAMS = StoredTable(
    "teams",
    "year int, team string, charges bigint, used double",
    ["year", "team"],
    found_by="team",
)
# A cell is a team's cap share at a position. The VDU cell stores the negated player total, excluding the full cap of 1.
CELLS = StoredTable(
    "cells",
    "year int, team string, position string, booked double",
    CELL_KEY,
    found_by="team",
)


def ledger_store(spark: SparkSession, path: str, rules: Rules = STANDARD) -> TableStore:
    """Open the store containing player ``shares`` and the ``teams`` and ``cells`` aggregates."""
    shares = StoredTable(
        "shares", _SHARES_SCHEMA, get_split_keys(rules), found_by="otc_id"
    )
    return TableStore(spark, path, shares, TEAMS, CELLS, rules=rules)


def read_ledger(store: TableStore, rules: Rules = STANDARD) -> DataFrame:
    """Read the stored ledger with its balancing rows, equivalent to ``cap_ledger`` over all contracts merged so far."""
    unused_cap = store.read(TEAMS.name).selectExpr(
        "year", "team", "1 - used AS cap_pct_team"
    )
    return assemble_ledger(store.read("shares"), unused_cap, rules)


def merge_into_ledger(
    commit: Commit, contracts: DataFrame, positions: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Merge the contracts' charges into the ledger and return the rewritten cells. Replayed charges are ignored."""
    if commit.store.is_empty():
        shares = split_charges(contracts, positions, rules)
        initial_shares = shares.selectExpr(
            "*", "true AS is_new", "double(NULL) AS old_share"
        )
        upserted = commit.write("shares", initial_shares)
    else:
        upserted = _recompute_shares(
            commit,
            standardise_charges(contracts, positions, rules),
            get_split_keys(rules),
        )
    deltas = filter_not_null(upserted, "team").selectExpr(
        "*", "coalesce(cap_pct_team, 0D) - coalesce(old_share, 0D) AS gain"
    )
    team_deltas = deltas.groupBy(*TEAMS.keys).agg(
        F.expr("count_if(is_new) AS charges"), F.expr("sum(gain) AS used")
    )
    cell_exprs = [("position", "gain"), (f"'{VDU}'", "-gain")]
    cell_deltas = unpivot_groups(deltas, cell_exprs, ["position", "booked"], TEAMS.keys)
    _, cells = run_concurrently(
        commit.store.spark,
        lambda: commit.add(TEAMS.name, team_deltas),
        lambda: commit.add(CELLS.name, sum_by(cell_deltas, CELL_KEY, "booked")),
    )
    return cells


def find_changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the shares by year, team and position that were added or updated between two snapshots of the cells."""
    old, new = (
        cells.selectExpr(*CELL_KEY, f"booked + int(position = '{VDU}')")
        for cells in (before, after)
    )
    joined = new.toDF(*CELL_KEY, "new_share").join(
        old.toDF(*CELL_KEY, "old_share"), list(CELL_KEY), "left"
    )
    changed = joined.filter(
        f"old_share IS NULL OR abs(new_share - old_share) > {SHARE_TOLERANCE}"
    )
    return changed.selectExpr(
        *CELL_KEY,
        "if(old_share IS NULL, 'added', 'updated') AS change",
        "old_share",
        "new_share",
    )


def _recompute_shares(
    commit: Commit, incoming: DataFrame, keys: list[str]
) -> DataFrame:
    existing = commit.store.read("shares", matching=incoming)
    combined = union_all(
        [existing.selectExpr(*CHARGE_COLUMNS, "true AS held", "cap_pct_team"), incoming]
    )
    prior_state_aggs = [
        F.expr("count(held) = 0 AS is_new"),
        F.expr("max(cap_pct_team) AS old_share"),
    ]
    with temporary_table(
        combined.groupBy(*CHARGE_COLUMNS).agg(*prior_state_aggs)
    ) as charges:
        agg_exprs = [
            "if(otc_id IS NULL, NULL, count(cap_percent)) AS num_positions",
            "bool_or(is_new) AS gained",
        ]
        changed = charges.groupBy(*keys).agg(*map(F.expr, agg_exprs)).filter("gained")
        return commit.write(
            "shares", divide_charges(join_null_safe(charges, changed, keys, "inner"))
        )


def ledger_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: int = 168,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Build the ledger from older contracts, merge the latest batch (a week by default), and return changed shares."""
    contracts, positions = read_cap_inputs(spark, data_dir)
    store = ledger_store(spark, output_path(spark, output_dir, "stored_ledger"), rules)
    for batch in split_off_latest_batch(
        contracts, "scraped_at", timedelta(hours=hours)
    ):
        with store.commit() as commit:
            updated_cells = merge_into_ledger(commit, batch, positions, rules)
            previous_cells = store.read(CELLS.name, matching=updated_cells)
    return find_changed_cells(previous_cells, updated_cells)
