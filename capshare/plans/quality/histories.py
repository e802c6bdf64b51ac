"""Consistency checks within and across contract cap histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.reshape import filter_not_null
from capshare.plans.cap.ledger import CHARGE_FIELDS
from capshare.plans.contracts.history import explode_yearly_entries
from capshare.rules import TOTAL
from capshare.sources.tables import read_contracts

# In millions. Smaller differences between the summed entries and the stated total are due to rounding in the source.
TOTAL_TOLERANCE = 0.0005


def find_total_mismatches(contracts: DataFrame) -> DataFrame:
    """Return contracts whose entries do not sum to their last summary entry. Runs per row, without a shuffle."""
    amount = "nanvl(entry.cap_number, CAST(NULL AS DOUBLE))"
    is_total = f"entry.team <=> '{TOTAL}'"
    stated_total = f"aggregate(cols, CAST(NULL AS DOUBLE), (seen, entry) -> if({is_total}, {amount}, seen))"
    computed_total = f"aggregate(cols, 0D, (so_far, entry) -> so_far + if({is_total}, 0D, coalesce({amount}, 0D)))"
    totals = contracts.selectExpr(
        "feed_row", "otc_id", f"{stated_total} AS stated", f"{computed_total} AS summed"
    )
    return totals.selectExpr("*", "stated - summed AS difference").filter(
        f"abs(difference) > {TOTAL_TOLERANCE}D"
    )


def find_conflicting_shares(contracts: DataFrame) -> DataFrame:
    """Return player-years with multiple distinct cap shares for one team, with their count, range and latest value."""
    keys = ["otc_id", "year", "team"]
    entries = filter_not_null(
        explode_yearly_entries(contracts, ["feed_row", "otc_id"], place="entry_no"),
        *keys,
        "cap_percent",
    )
    # Pack the feed row and entry index into one numeric sort key. Unlike a struct, it allows hash aggregation.
    sort_key = "CAST(feed_row AS DECIMAL(19, 0)) * 2147483648 + entry_no"
    versions = entries.groupBy(*keys, "cap_percent").agg(
        F.expr(f"max({sort_key}) AS arrival")
    )
    agg_exprs = [
        "count(*) AS versions",
        "min(cap_percent) AS low",
        "max(cap_percent) AS high",
        "max_by(cap_percent, arrival) AS latest",
    ]
    return versions.groupBy(*keys).agg(*map(F.expr, agg_exprs)).filter("versions > 1")


def history_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose yearly charges do not sum to the total stated in their history."""
    return find_total_mismatches(
        read_contracts(spark, data_dir, ["team", "cap_number"])
    )


def history_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player-years with conflicting cap shares for the same team. The ledger averages these shares."""
    return find_conflicting_shares(read_contracts(spark, data_dir, CHARGE_FIELDS))
