"""Contract values as shares of the salary cap, which is inferred from contract histories as no feed provides it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import nan_to_null
from capshare.operators.joins import join_null_safe
from capshare.plans.contracts.history import explode_yearly_entries
from capshare.sources.schemas import ENTRY_FIELDS
from capshare.sources.sinks import export_table
from capshare.sources.tables import read_contracts


def estimate_salary_caps(contracts: DataFrame) -> DataFrame:
    """Estimate each year's ``salary_cap`` in millions.

    Divides the sum of distinct, positive cap charges by the sum of their cap shares, across all teams.
    """
    is_valid = " AND ".join(
        f"{name} > 0 AND {name} < double('inf')"
        for name in ("cap_number", "cap_percent")
    )
    charges = explode_yearly_entries(contracts, ["otc_id"]).filter(is_valid).distinct()
    return charges.groupBy("year").agg(
        F.expr("sum(cap_number) / sum(cap_percent) AS salary_cap")
    )


def convert_to_cap_shares(contracts: DataFrame, caps: DataFrame) -> DataFrame:
    """Express each contract's average annual value and guarantee as shares of the cap in its signing year."""
    terms = contracts.select(
        "feed_row",
        "otc_id",
        "year_signed",
        "years",
        *map(nan_to_null, ["value", "guaranteed"]),
    )
    # Safe to broadcast: there is at most one row per four-digit year.
    return join_null_safe(terms, F.broadcast(caps), {"year_signed": "year"}).selectExpr(
        "feed_row",
        "otc_id",
        "year_signed",
        "salary_cap",
        "CASE WHEN years >= 1 THEN try_divide(value / years, salary_cap) END AS yearly_share",
        "try_divide(guaranteed, salary_cap) AS guaranteed_share",
    )


def contract_cap_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the estimated salary cap per year and return contract values as shares of it."""
    caps = export_table(
        estimate_salary_caps(read_contracts(spark, data_dir, ENTRY_FIELDS)),
        output_dir,
        "salary_caps",
    )
    return convert_to_cap_shares(read_contracts(spark, data_dir), caps)
