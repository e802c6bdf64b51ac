"""Reports on how teams allocate their cap across players and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.operators.ordering import (
    describe_exactly,
    rank_descending,
    with_running_total,
    top_per_group,
)
from capshare.operators.reshape import filter_not_null
from capshare.operators.shares import sum_by
from capshare.plans.cap.ledger import CELL_KEY, aggregate_cap_cells, load_player_shares
from capshare.rules import SHARE_TOLERANCE, STANDARD, Rules

TEAM_YEAR_KEY = ("year", "team")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def most_expensive_players(shares_df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` players by total cap share in each team-year, breaking ties by lowest id."""
    players_df = (
        filter_not_null(shares_df, "otc_id", "team", "cap_pct_team")
        .groupBy(*TEAM_YEAR_KEY, "otc_id")
        .agg(F.expr("min(player) AS player"), F.expr("sum(cap_pct_team) AS cap_share"))
    )
    top_df = top_per_group(
        players_df,
        TEAM_YEAR_KEY,
        [F.round("cap_share", 9).desc(), "otc_id"],
        count,
        "place",
    )
    return top_df.select(*TEAM_YEAR_KEY, "place", "otc_id", "player", "cap_share")


def compute_concentration(shares_df: DataFrame) -> DataFrame:
    """Compute the top-five concentration ratio, Herfindahl index and Gini coefficient of player shares per team-year.

    The Gini coefficient is defined over all pairs of players, but is computed from ranks here: each share is added once
    per smaller share and subtracted once per larger share. Players with equal shares are aggregated together.
    """
    players_df = sum_by(
        shares_df.filter("cap_pct_team >= 0"),
        [*TEAM_YEAR_KEY, "otc_id"],
        "cap_pct_team",
    )
    histogram_exprs = [
        "count(*) AS players",
        "sum(cap_pct_team) AS paid",
        "sum(cap_pct_team * cap_pct_team) AS squares",
    ]
    histogram_df = players_df.groupBy(
        *TEAM_YEAR_KEY, F.expr("rint(cap_pct_team * 1e15) AS level")
    ).agg(*map(F.expr, histogram_exprs))
    agg_exprs = [
        "sum(players) AS players",
        "sum(paid) AS total",
        "try_divide(sum(paid / players * greatest(least(5 - before, players), 0)), sum(paid)) AS top5_share",
        "try_divide(sum(squares), sum(paid) * sum(paid)) AS hhi",
        "try_divide(sum(paid * (overall - 2 * before - players)), sum(players) * sum(paid)) AS gini",
    ]
    return (
        with_running_total(histogram_df, TEAM_YEAR_KEY, [F.desc("level")], "players")
        .groupBy(*TEAM_YEAR_KEY)
        .agg(*map(F.expr, agg_exprs))
    )


def describe_charges(shares_df: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics of player shares per year and position."""
    charges_df = filter_not_null(shares_df, "otc_id", "position", "cap_pct_team")
    stats_df = describe_exactly(
        charges_df, ["year", "position"], "cap_pct_team", QUARTILES
    )
    return stats_df.withColumnRenamed("count", "charges")


def compare_spend_with_peers(cells_df: DataFrame) -> DataFrame:
    """Compare each ``aggregate_cap_cells`` row with its team's other spending and with all teams at that position."""
    peer_keys = ["year", "position"]
    other_spend = F.expr(
        "sum(cap_pct_team) OVER (PARTITION BY year, team) - cap_pct_team"
    )
    spend_df = filter_not_null(cells_df, *CELL_KEY).withColumn("cap_other", other_spend)
    ranked_df = rank_descending(
        spend_df, peer_keys, F.round("cap_pct_team", 9), "team", "spend_rank"
    )
    peer_stats_df = ranked_df.groupBy(*peer_keys).agg(
        F.avg("cap_pct_team").alias("peer_mean"), F.stddev("cap_pct_team").alias("sd")
    )
    z_score = f"CASE WHEN sd >= {SHARE_TOLERANCE} THEN (cap_pct_team - peer_mean) / sd END AS z_score"
    columns = [
        *CELL_KEY,
        "cap_pct_team",
        "cap_other",
        "peer_mean",
        z_score,
        "spend_rank",
    ]
    return join_null_safe(ranked_df, peer_stats_df, peer_keys).selectExpr(*columns)


def top_cap_charges(
    spark: SparkSession, data_dir: str, *, count: int = 5, rules: Rules = STANDARD
) -> DataFrame:
    """List the most expensive players for each team and year."""
    return most_expensive_players(load_player_shares(spark, data_dir, rules), count)


def cap_concentration(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Measure how concentrated each team's cap is among its players in each year."""
    return compute_concentration(load_player_shares(spark, data_dir, rules))


def position_charge_distribution(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the exact quartiles, mean and range of player cap charges per position and year."""
    return describe_charges(load_player_shares(spark, data_dir, rules))


def position_spend_standing(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Rank teams by spending on each position, and report each team's spending on other positions alongside."""
    return compare_spend_with_peers(
        aggregate_cap_cells(load_player_shares(spark, data_dir, rules))
    )
