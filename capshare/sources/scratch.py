"""Scratch storage that is accessible to all executors and survives executor loss.

It is located under ``spark.checkpoint.dir``, falling back to the SparkContext checkpoint directory and then the
warehouse directory. On a cluster, these are all on shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from capshare.sources.files import TemporaryFolder

_FOLDER_BY_DATAFRAME: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory that is deleted on application exit, and return its path."""
    return _create_temp_folder(spark).path


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``output_dir``, or under a new scratch directory if none is given."""
    return f"{output_dir or create_scratch_folder(spark)}/{name}"


def materialize(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage, gives all downstream readers identical floating-point sums, and lets the planner choose
    join strategies from the table's actual size. The table is kept until it is released or the application exits.
    Parquet buffers a hundred or more rows at a time, so set ``rows_per_file`` when rows are a megabyte or larger.
    """
    folder = _create_temp_folder(rows.sparkSession)
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(f"{folder.path}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/rows"
    )
    _FOLDER_BY_DATAFRAME[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables from ``materialize``; do not read them again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _FOLDER_BY_DATAFRAME.pop(table, None):
            folder.remove()


@contextmanager
def temporary_table(rows: DataFrame, rows_per_file: int = 0) -> Iterator[DataFrame]:
    """Materialize ``rows`` and release the table on exit, so long-running jobs do not accumulate scratch tables."""
    materialized_df = materialize(rows, rows_per_file)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return TemporaryFolder(
        spark, checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")
    )
