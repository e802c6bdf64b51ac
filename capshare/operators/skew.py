"""Helpers for detecting data skew and balancing load across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capshare.operators.reshape import filter_not_null

HOT_KEY_ROWS = 1_000
HOT_KEYS = 10_000


def find_hot_keys(
    df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate matching the integer ``key`` values with at least ``min_rows`` rows, or None if there are none.

    Only the key column is read. The predicate lists at most the ``HOT_KEYS`` most frequent values, so any other value
    has fewer than ``min_rows`` rows or at most ``1 / HOT_KEYS`` of all rows. It never evaluates to null. Use it only to
    choose how rows are processed, never to filter them out of the result.
    """
    counts_df = (
        filter_not_null(df, key).groupBy(key).count().filter(f"count >= {min_rows}")
    )
    hot_keys_sql = ", ".join(
        f"{row[key]:d}L" for row in counts_df.orderBy(F.desc("count")).take(HOT_KEYS)
    )
    return (
        F.expr(f"`{key}` IS NOT NULL AND `{key}` IN ({hot_keys_sql})")
        if hot_keys_sql
        else None
    )


def repartition_to_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelise expensive per-row work.

    A large table already has enough partitions regardless of its file count, and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
