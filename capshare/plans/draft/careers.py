"""Kaplan-Meier survival curves for the careers of drafted players.

A career that reaches the last year of the study period is right-censored. Treating it as ended would understate
survival for recent drafts, and dropping it would understate survival for all drafts. It therefore stays in the risk
set only for as long as it was observed to continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null
from capshare.plans.contracts.history import explode_yearly_entries
from capshare.plans.contracts.identity import extract_id_links
from capshare.plans.draft.capital import select_studied_picks
from capshare.rules import STANDARD, Rules
from capshare.sources.tables import read_contracts, read_table

CAREER_KEY = ("year", "round", "gsis_id", "position")


def compute_career_lengths(
    picks: DataFrame,
    positions: DataFrame,
    contracts: DataFrame,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Compute each drafted player's career ``length`` and ``has_ended`` flag.

    Length is the number of seasons through the last paid one, including gaps. Pay from any team counts, under any
    ``otc_id`` that shares a contract with the pick's ``gsis_id``. It is aggregated to the last paid year before and
    after the ID mapping to avoid join fan-out.
    """
    charges = explode_yearly_entries(
        filter_not_null(contracts, "otc_id"), ["otc_id"], rules.years
    ).filter("cap_percent > 0")
    by_player = charges.groupBy("otc_id").agg(F.max("year").alias("last_year"))
    linked = join_null_safe(extract_id_links(contracts), by_player, ["otc_id"], "inner")
    last_paid_years = linked.groupBy("gsis_id").agg(
        F.max("last_year").alias("last_year")
    )
    careers = (
        filter_not_null(select_studied_picks(picks, positions, rules), *CAREER_KEY)
        .select(*CAREER_KEY)
        .distinct()
    )
    return join_null_safe(careers, last_paid_years, ["gsis_id"]).selectExpr(
        *CAREER_KEY,
        "greatest(last_year - year + 1, 0) AS length",
        f"NOT last_year <=> {rules.last_year} AS has_ended",
    )


def compute_survival_curves(careers: DataFrame) -> DataFrame:
    """Compute ``at_risk``, ``ended`` and ``survival`` per position, round and number of ``seasons``.

    Careers are pre-aggregated by length, so each window partition has one row per season.
    """
    length_counts = careers.groupBy("position", "round", "length", "has_ended").count()
    exposures = length_counts.withColumn(
        "seasons", F.expr("explode(sequence(0, length - int(NOT has_ended)))")
    )
    risk_table = exposures.groupBy("position", "round", "seasons").agg(
        F.expr("sum(count) AS at_risk"),
        F.expr("sum(if(seasons = length, count, 0)) AS ended"),
    )
    survival_factors = "collect_list(1 - ended / at_risk) OVER (PARTITION BY position, round ORDER BY seasons)"
    return risk_table.withColumn(
        "survival",
        F.expr(f"aggregate({survival_factors}, 1D, (left, kept) -> left * kept)"),
    )


def career_survival(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Estimate the share of drafted players still being paid after each season, by position and round."""
    picks, positions = (
        read_table(spark, data_dir, name)
        for name in ("draft_picks", "draft_position_mapping")
    )
    contracts = read_contracts(spark, data_dir, ["year", "team", "cap_percent"])
    return compute_survival_curves(
        compute_career_lengths(picks, positions, contracts, rules)
    )
