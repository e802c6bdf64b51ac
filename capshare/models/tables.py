"""Convert small driver-side model results to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}


def create_result_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with a DDL schema of simple types. None and NaN become null. No Python worker is started."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype], from_pandas=True)
        for i, (name, dtype) in enumerate(field.split() for field in schema.split(","))
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)
