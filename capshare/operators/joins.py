"""Join helpers for lookup tables and per-group aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join with null-safe equality, keeping only the left side's copy of the join keys.

    ``on`` lists shared column names, or maps ``left`` columns to ``right`` columns. Duplicate keys in ``right`` fan
    out the matching rows.

    No broadcast is forced: Spark broadcasts ``right`` if it measures it as small, and shuffles otherwise. In a shuffle
    join, the null-safe condition matters even without nulls. It makes Spark reshuffle an aggregated side rather than
    reuse its partitioning, and adaptive query execution can only split a skewed key between two fresh shuffles.
    """
    keys = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {name: f"_other_{name}" for name in keys.values()}
    condition = " AND ".join(
        f"`{left_key}` <=> `{aliases[right_key]}`"
        for left_key, right_key in keys.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_on_non_null_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a frequently null key. Rows with a null key bypass the join and are kept unmatched."""
    joined_df = join_null_safe(left.filter(F.isnotnull(key)), right, [key])
    return joined_df.unionByName(left.filter(F.isnull(key)), allowMissingColumns=True)


def estimate_row_bytes() -> Column:
    """Estimate a row's broadcast size in bytes, erring on the high side."""
    return F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is at most ``max_bytes``.

    Sizing runs a Spark job, so use this when the other side of the join is wide enough to make shuffling it costly.
    """
    size_bytes = df.agg(F.sum(estimate_row_bytes())).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in the materialized table ``right``, using null-safe equality."""
    return _filter_by_keys(left, right, key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in the materialized table ``right``, using null-safe equality."""
    return _filter_by_keys(left, right, key, "left_anti")


def _filter_by_keys(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    keys_df = broadcast_if_small(right.select(key)).alias("listed")
    return left.alias("given").join(
        keys_df, F.expr(f"given.`{key}` <=> listed.`{key}`"), how
    )
