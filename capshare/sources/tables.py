"""Readers for input tables. Each table is a file or directory named ``<table>.parquet`` in the input directory."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from capshare.session import run_concurrently
from capshare.sources.csv import read_csv
from capshare.sources.files import Location
from capshare.sources.schemas import (
    ENTRY_FIELDS,
    LOOKUP_SCHEMAS,
    SHEET_SCHEMAS,
    TABLE_SCHEMAS,
    get_schema_ddl,
)


class InputError(ValueError):
    """Raised when a required input table or column is missing, or a lookup name is unknown."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Lookups and the value chart may be supplied as ``<table>.csv``."""
    if _is_csv(spark, data_dir, name):
        return _read_sheet(spark, f"{data_dir}/{name}.csv", name)
    return spark.read.schema(get_schema_ddl(name)).parquet(
        _parquet_path(spark, data_dir, name)
    )


def read_contracts(
    spark: SparkSession, data_dir: str, entry_fields: Iterable[str] = ("year",)
) -> DataFrame:
    """Read the contracts table with cap history structs pruned to ``entry_fields``.

    Spark does not prune nested fields through a generator, so callers must list the fields they need. The default is
    the cheapest field to read, and is enough to check whether a history exists and get its length.
    """
    return spark.read.schema(get_schema_ddl("contracts", entry_fields)).parquet(
        _parquet_path(spark, data_dir, "contracts")
    )


def read_lookups(
    spark: SparkSession, data_dir: str, names: Iterable[str] = LOOKUP_SCHEMAS
) -> dict[str, DataFrame]:
    """Read the given lookup tables (all by default) without transforming them."""
    names = list(names)
    if unknown_names := [name for name in names if name not in LOOKUP_SCHEMAS]:
        raise InputError(
            f"no lookup is called {', '.join(unknown_names)}; there are {', '.join(LOOKUP_SCHEMAS)}"
        )
    return {name: read_table(spark, data_dir, name) for name in names}


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read saved HTML pages into the ``chart_pages`` schema, one row per file."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS page_id",
        "_metadata.file_path AS url",
        "convert_timezone('UTC', CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)) AS fetched_at",
        "value AS html",
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    entry_fields: Iterable[str] = ENTRY_FIELDS,
) -> DataFrame:
    """Read a feed as a file stream, including both existing and newly arriving files."""
    reader = spark.readStream.schema(get_schema_ddl(name, entry_fields))
    # By default, Spark skips files last modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal streaming source path must be a directory, but a glob can also match a single file.
    parent_dir, _, basename = _parquet_path(spark, data_dir, name).rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, f"{data_dir}/{name}.parquet").exists() or _is_csv(
        spark, data_dir, name
    )


def check_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Validate inputs from file metadata alone, raising one ``InputError`` that lists all missing tables and columns.

    Reading with a declared schema would silently fill a missing column with nulls.
    """
    errors = run_concurrently(
        spark, *(partial(_find_table_error, spark, data_dir, name) for name in names)
    )
    if any(errors):
        raise InputError(f"cannot use {data_dir}: " + "; ".join(filter(None, errors)))


def _parquet_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not Location(spark, path).exists():
        raise InputError(f"cannot use {data_dir}: table {name} is missing")
    return path


def _find_table_error(spark: SparkSession, data_dir: str, name: str) -> str | None:
    if not has_table(spark, data_dir, name):
        return f"table {name} is missing"
    if _is_csv(spark, data_dir, name):
        return _describe_missing_columns(
            name, _headers_by_column(read_csv(spark, f"{data_dir}/{name}.csv"), name)
        )
    try:
        return _describe_missing_columns(
            name, _field_paths(spark.read.parquet(f"{data_dir}/{name}.parquet").schema)
        )
    except AnalysisException as error:
        # Treat a directory with no files yet as an empty table.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _describe_missing_columns(name: str, actual_columns: Iterable[str]) -> str | None:
    required_columns = list(TABLE_SCHEMAS[name])
    if "cols" in required_columns:
        required_columns += [f"cols.{field}" for field in ENTRY_FIELDS]
    missing_columns = [
        column for column in required_columns if column not in actual_columns
    ]
    return (
        f"table {name} lacks {', '.join(missing_columns)}" if missing_columns else None
    )


def _field_paths(schema: StructType) -> list[str]:
    paths = schema.fieldNames()
    for field in schema:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        ):
            paths += [
                f"{field.name}.{nested_name}"
                for nested_name in field.dataType.elementType.fieldNames()
            ]
    return [path.lower() for path in paths]


def _is_csv(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        name in SHEET_SCHEMAS
        and Location(spark, f"{data_dir}/{name}.csv").exists()
        and not Location(spark, f"{data_dir}/{name}.parquet").exists()
    )


def _headers_by_column(csv_df: DataFrame, name: str) -> dict[str, str]:
    """Map schema columns to CSV headers, ignoring case and punctuation: ``team_id`` matches ``Team ID``."""
    columns_by_key = {column.replace("_", ""): column for column in TABLE_SCHEMAS[name]}
    headers_by_key = {
        re.sub("[^a-z0-9]", "", header.lower()): header for header in csv_df.columns
    }
    return {
        column: headers_by_key[key]
        for key, column in columns_by_key.items()
        if key in headers_by_key
    }


def _read_sheet(spark: SparkSession, path: str, name: str) -> DataFrame:
    csv_df = read_csv(spark, path)
    headers = _headers_by_column(csv_df, name)
    if error := _describe_missing_columns(name, headers):
        raise InputError(f"cannot use {path}: {error}")
    casts = (
        F.col(f"`{headers[column]}`").cast(dtype).alias(column)
        for column, dtype in SHEET_SCHEMAS[name].items()
    )
    return csv_df.select(*casts)
