"""Row numbers, ranks and quantiles within groups of any size.

A window function processes a whole group in one task. These operators instead range-partition the rows into roughly
equal parts, apply the window within each range, and add the offset from the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.sources.scratch import materialize

BLOCK_BITS = 12


def number_rows(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add consecutive 0-based row numbers, ordered by a unique, non-null integer column.

    Because keys are unique, each block of consecutive key values has a bounded size regardless of gaps. Only the block
    counts are sorted globally; the rows themselves are shuffled once, by block.
    """
    blocked_df = df.withColumn("_block", F.shiftright(key, BLOCK_BITS))
    counts_df = blocked_df.groupBy("_block").count().withColumn("_all", F.lit(0))
    offsets_df = with_running_total(
        counts_df, ["_all"], ["_block"], "count"
    ).selectExpr("_block", "before AS _start")
    row_number_expr = f"_start + row_number() OVER (PARTITION BY _block ORDER BY `{key}`) - 1 AS `{output_col}`"
    return blocked_df.join(offsets_df, "_block").selectExpr(
        row_number_expr, *df.columns
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    """Add ``before``, the sum of ``weight_col`` over the group's preceding rows, and ``overall``, the group total.

    ``order_by`` must be unique within each group.
    """
    return _cumulative_sum_by_range(
        _assign_ranges(df, [*keys, *order_by]), keys, order_by, weight_col
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value: Column, id_col: str, output_col: str
) -> DataFrame:
    """Rank the rows of each group by descending ``value``. As with SQL ``RANK``, ties share a rank and leave gaps.

    ``id_col`` must be unique within each group, so that a large set of ties can span several ranges. The result reads
    the rows from a scratch table, so it is cheap to reuse.
    """
    order_by = [F.desc("_value")]
    partitioned_df = _assign_ranges(
        df.withColumn("_value", value), [*keys, *order_by, id_col]
    )
    ties_df = partitioned_df.groupBy(*keys, "_value").agg(
        F.expr("count(*) AS _ties"), F.expr("min(_range) AS _range")
    )
    ranks_df = _cumulative_sum_by_range(ties_df, keys, order_by, "_ties").selectExpr(
        *keys, "_value", f"before + 1 AS {output_col}"
    )
    return join_null_safe(partitioned_df, ranks_df, [*keys, "_value"]).drop(
        "_value", "_range"
    )


def describe_exactly(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``count``, ``mean``, ``low``, exact named quantiles and ``high`` of a non-null column per group.

    Quantiles are linearly interpolated between the two closest ranks.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(F.expr("count(*) AS _ties"))
    cumulative_df = with_running_total(histogram_df, keys, [value_col], "_ties")

    def build_quantile_expr(name: str, fraction: float) -> str:
        rank = f"({fraction}D * (overall - 1))"
        lower, upper = (
            f"max({value_col}) FILTER (WHERE before <= {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank})) AS {name}"

    agg_exprs = [
        "sum(_ties) AS count",
        f"sum({value_col} * _ties) / sum(_ties) AS mean",
        f"min({value_col}) AS low",
        *(build_quantile_expr(name, fraction) for name, fraction in quantiles.items()),
        f"max({value_col}) AS high",
    ]
    return cumulative_df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    return df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(f"{output_col} <= {k}")


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort lowest), plus ``extra_aggs`` over the key's rows."""
    value_cols = [name for name in df.columns if name != key]
    struct_fields = ", ".join(
        [*order_by, *(name for name in value_cols if name not in order_by)]
    )
    latest_df = df.groupBy(key).agg(
        F.expr(f"max(struct({struct_fields})) AS _row"), *extra_aggs
    )
    agg_cols = latest_df.columns[2:]
    return latest_df.selectExpr(
        key, *(f"_row.{name}" for name in value_cols if name not in agg_cols), *agg_cols
    )


def _assign_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's range partition id. Range bounds are sampled, so the result is materialized to keep ids stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def _cumulative_sum_by_range(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.expr(f"sum({weight_col}) AS _weight"))
        .selectExpr(
            *keys,
            "_range",
            f"sum(_weight) OVER ({partition_clause} ORDER BY _range) - _weight AS _offset",
            f"sum(_weight) OVER ({partition_clause}) AS overall",
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(
            partitioned_df.withColumn(
                "_so_far", F.sum(weight_col).over(running_window)
            ),
            offsets_df,
            [*keys, "_range"],
        )
        .selectExpr("*", f"_offset + _so_far - {weight_col} AS before")
        .drop("_range", "_offset", "_so_far")
    )
