"""Player reports from the ledger: distinct counts, team tenure and roster continuity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.operators.reshape import filter_not_null
from capshare.operators.shares import sum_by
from capshare.plans.cap.ledger import (
    load_player_shares,
    read_cap_inputs,
    standardise_charges,
)
from capshare.rules import STANDARD, Rules
from capshare.sources.sinks import export_table

# 2**14 registers give a standard error of 0.8% in 8 KB.
SKETCH_PRECISION = 14


def find_team_spells(shares_df: DataFrame) -> DataFrame:
    """Return one row per player, team and run of consecutive years.

    Uses gaps and islands: within a run, the year minus its row number is constant. Each window partition has at most
    one row per study year.
    """
    yearly_df = sum_by(shares_df, ["otc_id", "team", "year"], "cap_pct_team")
    spell_id = F.expr(
        "year - row_number() OVER (PARTITION BY otc_id, team ORDER BY year)"
    )
    agg_exprs = [
        "min(year) AS first_year",
        "max(year) AS last_year",
        "sum(cap_pct_team) AS cap_total",
    ]
    return (
        yearly_df.withColumn("run", spell_id)
        .groupBy("otc_id", "team", "run")
        .agg(*map(F.expr, agg_exprs))
        .drop("run")
    )


def compute_roster_continuity(
    shares_df: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the player count and cap share per team-year, for all players and for returning players.

    A returning player is one the team also paid the previous year. The first study year has no previous year and is
    excluded.
    """
    yearly_df = sum_by(shares_df, ["otc_id", "team", "year"], "cap_pct_team")
    is_returning = F.expr(
        "lag(year) OVER (PARTITION BY otc_id, team ORDER BY year) = year - 1"
    )
    return (
        yearly_df.withColumn("returned", is_returning)
        .filter(F.col("year") > rules.first_year)
        .groupBy("year", "team")
        .agg(
            F.expr("count(*) AS players"),
            F.expr("count_if(returned) AS returning_players"),
            sum_or_zero("cap_pct_team", "player_cap"),
            sum_or_zero("cap_pct_team", "returning_cap", "returned"),
        )
    )


def player_sketches(charges_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the player ids per year and position. Duplicate charges do not affect a sketch."""
    sketch = F.hll_sketch_agg("otc_id", SKETCH_PRECISION).alias("sketch")
    return (
        filter_not_null(charges_df, "otc_id", "position")
        .groupBy("year", "position")
        .agg(sketch)
    )


def count_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct players over the cube of year and position. A null marks a rolled-up dimension.

    An unmerged sketch's estimate depends on insertion order. Merging it with itself makes the estimate depend only on
    the set of ids.
    """
    merged_df = sketches_df.cube("year", "position").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return merged_df.selectExpr(
        "year", "position", "hll_sketch_estimate(hll_union(sketch, sketch)) AS players"
    )


def player_team_spells(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Aggregate the ledger into each player's continuous spells with a team, and each spell's total cap share."""
    return find_team_spells(load_player_shares(spark, data_dir, rules))


def roster_continuity(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Report how much of each team's roster and cap was carried over from the previous year."""
    return compute_roster_continuity(load_player_shares(spark, data_dir, rules), rules)


def approx_player_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Estimate the number of distinct players paid, from persisted sketches that merge across years and positions."""
    sketches_df = player_sketches(
        standardise_charges(*read_cap_inputs(spark, data_dir), rules)
    )
    return count_from_sketches(export_table(sketches_df, output_dir, "player_sketches"))
