"""Results by franchise, computed from the latest version of each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import win_percentage
from capshare.operators.joins import join_null_safe
from capshare.operators.ordering import latest_per_key
from capshare.operators.reshape import filter_not_null, unpivot_groups
from capshare.plans.games.standings import is_studied_game
from capshare.rules import STANDARD, Rules
from capshare.sources.tables import read_table

# Aggregate expressions for a franchise's win-loss record. All are additive across games.
RECORD_AGGREGATES = {
    "games": "count(*)",
    "wins": "count_if(margin > 0)",
    "losses": "count_if(margin < 0)",
    "ties": "count_if(margin = 0)",
    "margin": "sum(margin)",
}


def deduplicate_games(schedules: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each game."""
    return latest_per_key(schedules, "game_id", ["loaded_at"])


def build_franchise_name_lookup(teams: DataFrame) -> DataFrame:
    """Map each abbreviation to one ``name``, keeping the first in code point order if there are several."""
    return (
        filter_not_null(teams, "wins_team_abv", "team")
        .groupBy("wins_team_abv")
        .agg(F.min("team").alias("name"))
    )


def select_franchise_games(
    games: DataFrame, teams: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Select played, in-scope games between two different mapped franchises. Expects one row per game."""
    franchises = build_franchise_name_lookup(teams)
    franchise_games = filter_not_null(games, "result").filter(is_studied_game(rules))
    for side in ("home", "away"):
        franchise_games = join_null_safe(
            franchise_games, franchises, {f"{side}_team": "wins_team_abv"}, "inner"
        ).withColumnRenamed("name", side)
    return franchise_games.filter("home != away").selectExpr(
        "game_id", "season AS year", "week", "home", "away", "result"
    )


def unpivot_game_sides(games: DataFrame) -> DataFrame:
    """Unpivot each game to one row per ``team`` with its ``opponent``, ``margin`` and ``venue`` (1 home, -1 away)."""
    sides = [
        ("home", "away", "bigint(result)", "1"),
        ("away", "home", "-bigint(result)", "-1"),
    ]
    return unpivot_groups(
        games, sides, ["team", "opponent", "margin", "venue"], keep=["year", "week"]
    )


def aggregate_records(games: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``RECORD_AGGREGATES`` of played games by year, team and ``extra_keys`` from ``unpivot_game_sides``."""
    agg_exprs = (
        F.expr(f"{expr} AS {name}") for name, expr in RECORD_AGGREGATES.items()
    )
    return (
        unpivot_game_sides(games).groupBy("year", "team", *extra_keys).agg(*agg_exprs)
    )


def with_win_pct(records: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    win_pct = win_percentage(
        F.col("wins"), F.col("losses"), F.col("ties"), rules.tie_weight
    )
    return records.withColumn("win_pct", win_pct)


def compute_opponent_strength(games: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Average opponent win percentage over each team-year's games, excluding head-to-head results."""
    tie_weight = f"{float(rules.tie_weight)}D"
    totals = aggregate_records(games).selectExpr(
        "year",
        "team",
        "games AS all_games",
        f"wins + {tie_weight} * ties AS all_points",
    )
    matchups = join_null_safe(
        aggregate_records(games, "opponent"),
        totals,
        {"year": "year", "opponent": "team"},
    )
    # The opponent's head-to-head points come from this team's losses and ties.
    opponent_win_pct = F.expr(
        f"try_divide(all_points - (losses + {tie_weight} * ties), all_games - games)"
    )
    rated_games = "sum(CASE WHEN elsewhere IS NULL THEN 0 ELSE games END)"
    agg_exprs = [
        f"(sum(wins) + {tie_weight} * sum(ties)) / sum(games) AS win_pct",
        f"{rated_games} AS rated_games",
        f"try_divide(sum(games * elsewhere), {rated_games}) AS opponent_win_pct",
    ]
    return (
        matchups.withColumn("elsewhere", opponent_win_pct)
        .groupBy("year", "team")
        .agg(*map(F.expr, agg_exprs))
    )


def played_games(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return the latest version of each regular-season game played between mapped franchises."""
    games = deduplicate_games(read_table(spark, data_dir, "schedules"))
    return select_franchise_games(
        games, read_table(spark, data_dir, "team_mapping_wins"), rules
    )


def franchise_standings(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return each franchise's yearly record across all of its abbreviations, counting each played game once."""
    return with_win_pct(
        aggregate_records(played_games(spark, data_dir, rules=rules)), rules
    )


def strength_of_schedule(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return each team's win percentage and its opponents' win percentage against other teams."""
    return compute_opponent_strength(played_games(spark, data_dir, rules=rules), rules)
