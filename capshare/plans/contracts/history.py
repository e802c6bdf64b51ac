"""Transformations that flatten the cap history nested in each contract."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.labels import is_distinct_from
from capshare.functions.numeric import nan_to_null
from capshare.operators.ordering import number_rows
from capshare.operators.reshape import flatten_records, filter_not_null
from capshare.rules import TOTAL
from capshare.sources.schemas import ENTRY_FIELDS
from capshare.sources.tables import read_contracts


def is_year(expr: str) -> str:
    """Return a SQL predicate checking that ``expr`` is four ASCII digits, optionally surrounded by spaces."""
    return rf"{expr} RLIKE r'\A *[0-9]{{4}} *\z'"


def explode_yearly_entries(
    contracts_df: DataFrame,
    keep: Sequence[str],
    years: Iterable[int] | None = None,
    place: str | None = None,
) -> DataFrame:
    """Explode each history into one row per yearly entry, optionally filtered to ``years``.

    Each row has the contract's ``keep`` columns, the entry's array index in a column named by ``place`` if given, and
    the entry's fields, with the year cast to an integer and NaN replaced by null. Summary entries and entries with
    unparseable years are dropped.
    """
    entries_df = flatten_records(contracts_df, "cols", keep, place)
    year_filter = (
        is_year("year")
        if years is None
        else "trim(year) IN ('" + "', '".join(map(str, years)) + "')"
    )
    amount_cols = {
        name: nan_to_null(name)
        for name in ("cap_number", "cap_percent")
        if name in entries_df.columns
    }
    # The default of 0 is never used. It makes the year non-nullable, so Spark eliminates downstream null checks instead
    # of pushing them down to here, where they would prevent two branches of a plan from reusing one scan.
    year = F.expr("coalesce(try_cast(year AS INT), 0)")
    return entries_df.filter(
        is_distinct_from("team", TOTAL) & F.expr(year_filter)
    ).withColumns({"year": year, **amount_cols})


def number_histories(contracts_df: DataFrame) -> DataFrame:
    """Return the contracts that have a history, numbered in feed order, with their history entry counts."""
    columns = [
        "feed_row",
        "player",
        "gsis_id",
        "otc_id",
        "position",
        "size(cols) AS entries",
    ]
    return number_rows(
        filter_not_null(contracts_df, "cols").selectExpr(*columns), "feed_row", "index"
    )


def contracts_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contracts that the ledger is built from, numbered in feed order."""
    return number_histories(read_contracts(spark, data_dir))


def contract_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each history into one row per yearly entry, linked to its contract, without deduplicating or recoding."""
    keep = ["feed_row", "player", "otc_id", "position"]
    entries_df = explode_yearly_entries(
        read_contracts(spark, data_dir, ENTRY_FIELDS), keep, place="entry_no"
    )
    return entries_df.select("feed_row", "entry_no", *keep[1:], *ENTRY_FIELDS)
