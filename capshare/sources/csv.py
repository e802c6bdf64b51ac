"""Read and write CSV with a header, using options that round-trip strings unchanged."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Escape quotes by doubling them (RFC 4180), use no other escape character, and preserve whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, overwriting the directory ``path``, and return a DataFrame over the written files.

    Sort order is preserved when the files are read in filename order. Nulls are written as empty fields and empty
    strings as ``""``; the returned DataFrame distinguishes the two.
    """
    df.write.options(**_DIALECT).csv(path, mode="overwrite")
    return (
        df.sparkSession.read.options(**_DIALECT, multiLine=True, nullValue=None)
        .schema(df.schema)
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or directory, with string columns unless a schema is given. Empty strings are read as null."""
    return spark.read.options(**_DIALECT, multiLine=True).csv(path, schema=schema)


def read_csv_infer_schema(
    spark: SparkSession, path: str, text_columns: Collection[str] = ()
) -> DataFrame:
    """Read a CSV file or directory, inferring the schema with an extra pass over all the data.

    ``text_columns`` are always read as strings, so a team code such as ``049`` keeps its leading zero.
    """
    schema = (
        spark.read.options(**_DIALECT, multiLine=True, inferSchema=True)
        .csv(path)
        .schema
    )
    fields = [
        StructField(field.name, StringType()) if field.name in text_columns else field
        for field in schema
    ]
    return read_csv(spark, path, StructType(fields))
