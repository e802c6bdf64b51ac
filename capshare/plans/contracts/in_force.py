"""Resolve the active contract for each player and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.reshape import filter_not_null, union_all
from capshare.plans.contracts.history import explode_yearly_entries
from capshare.rules import STANDARD, Rules
from capshare.sources.tables import read_contracts


def find_contracts_in_force(contracts: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Match each player-year that has a cap charge to the latest contract signed as of that year.

    Ties are broken by the highest ``feed_row``. Charges and signings are aggregated to one timeline row per player and
    year, and the latest signing is forward-filled. This avoids joining each charge to all of the player's contracts.
    """
    identified = filter_not_null(contracts, "otc_id")
    charges = explode_yearly_entries(identified, ["otc_id"], rules.years).selectExpr(
        "otc_id", "year", "true AS charged"
    )
    signings = identified.filter(
        F.col("year_signed").between(1, rules.last_year)
    ).selectExpr("otc_id", "year_signed AS year", "feed_row", "years")
    agg_exprs = [
        "bool_or(charged) AS charged",
        "max(feed_row) AS feed_row",
        "max_by(years, feed_row) AS years",
    ]
    timeline = (
        union_all([charges, signings])
        .groupBy("otc_id", "year")
        .agg(*map(F.expr, agg_exprs))
    )
    signing_expr = (
        "CASE WHEN feed_row IS NOT NULL THEN struct(feed_row, year, years) END"
    )
    return (
        timeline.withColumn(
            "signed",
            F.expr(
                f"last({signing_expr}, true) OVER (PARTITION BY otc_id ORDER BY year)"
            ),
        )
        .filter("charged")
        .selectExpr(
            "otc_id",
            "year",
            "signed.feed_row",
            "signed.year AS year_signed",
            "year - signed.year + 1 AS contract_year",
            "year - signed.year + 1 > signed.years AS expired",
        )
    )


def charge_contract_in_force(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return the contract in force for each player-year with a cap charge, flagging expired contracts."""
    return find_contracts_in_force(
        read_contracts(spark, data_dir, ["year", "team"]), rules
    )
