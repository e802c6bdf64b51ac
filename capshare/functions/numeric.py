"""Numeric helpers for treating NaN as missing and skipping missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, keeping the column name. Spark otherwise counts NaN and propagates it through sums."""
    return F.expr(f"nanvl(`{name}`, CAST(NULL AS DOUBLE)) AS `{name}`")


def sum_or_zero(
    name: str, alias: str | None = None, where: str | None = None
) -> Column:
    """Sum the named column over rows matching the SQL predicate ``where``, returning 0 instead of null."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"coalesce(sum(`{name}`){filter_clause}, 0D) AS `{alias or name}`")


def win_percentage(
    wins: Column, losses: Column, ties: Column, tie_weight: float
) -> Column:
    """Return the fraction of games won, weighting ties by ``tie_weight``, or null if no games were played."""
    return F.try_divide(wins + ties * float(tie_weight), wins + losses + ties)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
