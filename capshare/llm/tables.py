"""Corpus table readers and DataFrame helpers shared by the operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.in_place import only_listed, without_listed
from capshare.operators.skew import repartition_to_cores
from capshare.sources.scratch import materialize

_LEVELS_PER_DOUBLING = 4


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_corpus(spark, data_dir, "documents"), "doc_id")


def spread_and_materialize(df: DataFrame, key_col: str) -> DataFrame:
    """Apply ``repartition_to_cores`` to a table that is scanned repeatedly, materializing it if it was repartitioned."""
    repartitioned = repartition_to_cores(df, key_col)
    return df if repartitioned is df else materialize(repartitioned)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-empty and has only finite, non-null elements. May return null instead of false."""
    bounds_check = f"array_min({vector_col}) > double('-inf') AND array_max({vector_col}) < double('inf')"
    # array_contains returns null instead of false when the array has a null element.
    return F.expr(f"{bounds_check} AND NOT array_contains({vector_col}, float('nan'))")


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Keep one row per id, choosing the greatest ``order_col``. Rows with a null id are all kept.

    Only the id column is read to find duplicates, and only duplicate rows are shuffled. If there are any, the result
    is materialized so that it can be joined in place, like the input.
    """
    duplicate_ids = materialize(
        df.groupBy(id_col).count().filter(f"count > 1 AND {id_col} IS NOT NULL")
    )
    if duplicate_ids.isEmpty():
        return df
    deduplicated = (
        only_listed(df, duplicate_ids, [id_col])
        .groupBy(id_col)
        .agg(F.max_by(F.struct("*"), F.struct(order_col)).alias("row"))
    )
    return materialize(
        without_listed(df, duplicate_ids, [id_col]).union(deduplicated.select("row.*"))
    )


def collect_most_frequent(
    df: DataFrame, limit: int, size_expr: str = "count(*)"
) -> pa.Table:
    """Collect the rows of a materialized table whose ``frequency`` is above a cutoff chosen to fit ``limit`` rows.

    The cutoff comes from a histogram, because ``orderBy().limit()`` would send ``limit`` rows from every task to a
    single one. If ``size_expr`` is another additive aggregate, the limit applies to it instead of the row count.
    """
    frequency_bin = F.floor(_LEVELS_PER_DOUBLING * F.log2("frequency"))
    histogram = sorted(
        df.groupBy(frequency_bin).agg(F.expr(size_expr)).collect(), reverse=True
    )
    for cutoff_bin, bin_size in histogram:
        limit -= bin_size
        if limit < 0:
            return df.filter(frequency_bin > cutoff_bin).toArrow()
    return df.toArrow()
