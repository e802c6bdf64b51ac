"""CSV export of the cap ledger for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capshare.plans.cap.ledger import cap_ledger
from capshare.rules import STANDARD, Rules
from capshare.sources.csv import read_csv_infer_schema, write_csv
from capshare.sources.scratch import output_path


def ledger_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Export the cap ledger as CSV and read it back with schema inference."""
    ledger_df = cap_ledger(spark, data_dir, rules=rules)
    path = output_path(spark, output_dir, "cap_ledger_csv")
    write_csv(ledger_df, path)
    inferred_df = read_csv_infer_schema(
        spark, path, text_columns=["player", "team", "position"]
    )
    # Restore the ledger's types: inference picks the narrowest type that fits, and string for an all-null column.
    return inferred_df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in ledger_df.dtypes)
    )
