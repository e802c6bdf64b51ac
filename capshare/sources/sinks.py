"""Writers for job outputs. Each output has its own directory, which is overwritten on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from capshare.sources.csv import write_csv
from capshare.sources.scratch import output_path


def export_csv(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as CSV with a header, and return a DataFrame over the written files."""
    return write_csv(df, output_path(df.sparkSession, output_dir, name))


def export_table(
    df: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a Parquet table, and return a DataFrame over the written files."""
    path = output_path(df.sparkSession, output_dir, name)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
