"""Column profiling for inspecting the feeds before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.reshape import union_all, unpivot_groups
from capshare.sources.schemas import FEED_SCHEMAS
from capshare.sources.tables import read_table


def profile_columns(df: DataFrame, table_name: str, prefix: str = "") -> DataFrame:
    """Compute each column's total count, missing (null or NaN) count and exact distinct count of non-missing values.

    All columns are unpivoted and aggregated together, with one value column per data type. Partial aggregation
    combines equal values before the shuffle, and distinct values are distributed across all tasks.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes})
    value_columns = [f"slot_{index}" for index in range(len(dtypes))]

    def build_value_exprs(name: str, dtype: str) -> list[str]:
        value = (
            f"nanvl(`{name}`, CAST(NULL AS DOUBLE))"
            if dtype == "double"
            else f"`{name}`"
        )
        return [
            value if target_type == dtype else f"CAST(NULL AS {target_type})"
            for target_type in dtypes
        ]

    unpivot_exprs = [
        (str(index), *build_value_exprs(*column))
        for index, column in enumerate(df.dtypes)
    ]
    value_counts = (
        unpivot_groups(df, unpivot_exprs, ["column_no", *value_columns])
        .groupBy("column_no", *value_columns)
        .count()
    )
    flagged_counts = value_counts.selectExpr(
        "column_no",
        "count",
        " AND ".join(f"{name} IS NULL" for name in value_columns) + " AS absent",
    )
    # Add a zero-count row per column so that every column is reported even when the table is empty.
    zero_counts = df.sparkSession.range(len(unpivot_exprs), numPartitions=1).selectExpr(
        "int(id) AS column_no", "0L AS count", "true AS absent"
    )
    agg_exprs = {
        "value_count": "sum(count)",
        "missing": "sum(count) FILTER (WHERE absent)",
        "distinct_values": "count_if(NOT absent)",
    }
    totals = (
        flagged_counts.union(zero_counts)
        .groupBy("column_no")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
    )
    column_name = F.lit([prefix + name for name in df.columns])[F.col("column_no")]
    return totals.select(
        F.lit(table_name).alias("table_name"),
        column_name.alias("column_name"),
        *agg_exprs,
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values, missing values and distinct values in every column of the three feeds."""
    feeds = {name: read_table(spark, data_dir, name) for name in FEED_SCHEMAS}
    profiles = [
        profile_columns(feed.drop("cols"), name) for name, feed in feeds.items()
    ]
    return union_all(
        [
            *profiles,
            profile_columns(
                feeds["contracts"].selectExpr("inline(cols)"), "contracts", "cols."
            ),
        ]
    )
