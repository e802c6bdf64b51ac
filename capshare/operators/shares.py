"""Budget allocation operators: even splits, remainders, group sums and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null


def sum_by(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum the measures per group. Rows with a null key are dropped, and an all-null measure sums to 0."""
    return filter_not_null(df, *keys).groupBy(*keys).agg(*map(sum_or_zero, measures))


def remainder_by(df: DataFrame, keys: Sequence[str], share_col: str) -> DataFrame:
    """Compute each group's unallocated share, 1 minus the sum of ``share_col``. It is negative when over budget."""
    return sum_by(df, keys, share_col).selectExpr(
        *keys, f"1 - {share_col} AS {share_col}"
    )


def with_group_count(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    is_hot_key: Column | None,
) -> DataFrame:
    """Add each group's count of non-null ``value_col`` values. The count is null if the first key, an id, is null.

    Most groups are tiny and are counted with a window in one shuffle. Rows with a null id are salted to avoid skew.
    Groups matching ``is_hot_key`` bypass the window: their counts are aggregated separately and joined back.
    """
    has_id = F.col(keys[0]).isNotNull()
    salted_window = Window.partitionBy(*keys, F.when(~has_id, F.xxhash64(*df.columns)))
    non_hot_df = df if is_hot_key is None else df.filter(~is_hot_key)
    counted_df = non_hot_df.withColumn(
        output_col, F.when(has_id, F.count(value_col).over(salted_window))
    )
    if is_hot_key is None:
        return counted_df
    hot_df = df.filter(is_hot_key)
    return counted_df.unionByName(
        join_null_safe(
            hot_df,
            hot_df.groupBy(*keys).agg(F.count(value_col).alias(output_col)),
            keys,
        )
    )
