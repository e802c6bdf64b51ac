"""Standings by team abbreviation, computed from the raw schedule feed.

The feed is not deduplicated, so every row counts, including duplicates and stale rows for games that were later
played. See ``franchises`` for standings based on each game's final result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import win_percentage
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null, unpivot_groups
from capshare.rules import STANDARD, TIE, Rules
from capshare.sources.sinks import export_csv
from capshare.sources.tables import read_table

# Maps each count in a team's record to the outcome column that identifies the team to credit.
RECORD_COUNTS = {
    "wins": "winning_team",
    "losses": "losing_team",
    "home_ties": "tie_team_1",
    "away_ties": "tie_team_2",
}


def is_studied_game(rules: Rules) -> Column:
    return (F.col("game_type") == rules.game_type) & F.col("season").between(
        rules.first_year, rules.last_year
    )


def label_outcomes(schedules: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Label each in-scope row with its winner and loser, or with the two teams that tied.

    A null result counts as a tie unless ``rules.drop_unplayed`` is set.
    """
    games = schedules.filter(is_studied_game(rules))
    return (
        filter_not_null(games, "result") if rules.drop_unplayed else games
    ).selectExpr(
        "game_id",
        "season",
        "week",
        f"CASE WHEN result > 0 THEN home_team WHEN result < 0 THEN away_team ELSE '{TIE}' END AS winning_team",
        f"CASE WHEN result > 0 THEN away_team WHEN result < 0 THEN home_team ELSE '{TIE}' END AS losing_team",
        "CASE WHEN coalesce(result, 0) = 0 THEN home_team END AS tie_team_1",
        "CASE WHEN coalesce(result, 0) = 0 THEN away_team END AS tie_team_2",
    )


def compute_season_records(outcomes: DataFrame) -> DataFrame:
    """Count wins, losses and ties per season and abbreviation, for teams with at least one win or loss.

    Rows with a null week can add their teams to the output but do not contribute to the counts.
    """
    roles = [
        (team_col, f"'{count_col}'") for count_col, team_col in RECORD_COUNTS.items()
    ]
    team_outcomes = unpivot_groups(
        outcomes, roles, ["team", "role"], keep=["season", "week"]
    ).filter(f"team != '{TIE}'")
    count_exprs = [
        f"count(week) FILTER (WHERE role = '{count_col}') AS {count_col}"
        for count_col in RECORD_COUNTS
    ]
    decided_expr = "bool_or(role IN ('wins', 'losses')) AS decided"
    return (
        team_outcomes.groupBy("season", "team")
        .agg(*map(F.expr, [*count_exprs, decided_expr]))
        .filter("decided")
        .drop("decided")
    )


def build_standings(
    records: DataFrame, teams: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute each record's win percentage, with one row per team name mapped to its ``abbreviation``.

    Records that map to the same name are not merged.
    """
    win_pct = win_percentage(
        F.col("wins"),
        F.col("losses"),
        F.expr("home_ties + away_ties"),
        rules.tie_weight,
    )
    standings = records.select(
        F.expr("season AS year"),
        win_pct.alias("win_pct"),
        F.expr("team AS abbreviation"),
    )
    return join_null_safe(standings, teams, {"abbreviation": "wins_team_abv"})


def game_outcomes(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return the winner and loser, or the tied teams, for every regular-season row of the schedule feed."""
    return label_outcomes(read_table(spark, data_dir, "schedules"), rules)


def team_season_record(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Count wins, losses and ties per abbreviation and season, including winless and unbeaten teams."""
    return compute_season_records(game_outcomes(spark, data_dir, rules=rules))


def win_pct_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Export each team's regular-season win percentage per year, ordered by abbreviation and year."""
    records = team_season_record(spark, data_dir, rules=rules)
    standings = build_standings(
        records, read_table(spark, data_dir, "team_mapping_wins"), rules
    )
    ordered = standings.orderBy("abbreviation", "year", "team").drop("abbreviation")
    return export_csv(ordered, output_dir, "win_pct_season")
