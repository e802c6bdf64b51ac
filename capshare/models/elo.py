"""Elo ratings, updated weekly and carried across seasons.

Weeks must be processed in order, but leagues are independent, as are the games within a week. The calendar is therefore
split into *week ranges*, each as long as possible while any one league's games still fit in a task. Tasks process a
range starting from the prior ratings, and the rating gains are accumulated for the next range. A week too large for one
task forms its own range and is hash-partitioned into buckets. Neither ranges nor buckets affect the ratings, and their
number grows gradually with the size of the largest league.
"""

from __future__ import annotations

import math
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.models.leagues import GAMES_PER_TASK, with_leagues
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null, union_all
from capshare.plans.games.franchises import played_games
from capshare.rules import STANDARD, Rules
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize, release

pickle_module_by_value(__name__)

# The starting rating, the maximum change per game, and the rating difference that gives 10:1 odds of winning.
INITIAL_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0

_GAINS_SCHEMA = "year int, team string, games bigint, gained double"


class WeekRange(NamedTuple):
    """An inclusive (year, week) range from ``first`` to ``last``. ``games`` is an upper bound on games per league."""

    first: tuple[int, int]
    last: tuple[int, int]
    games: int


def elo_ratings(games: DataFrame, games_per_task: int = GAMES_PER_TASK) -> DataFrame:
    """Return each team-year's game count and start and end ratings. Games use the ratings at the start of their week."""
    # The ids are nondeterministic across task retries, which is safe because they are only used after materialization.
    games_with_ids = filter_not_null(games, "week").selectExpr(
        "year",
        "week",
        "home",
        "away",
        "result",
        "monotonically_increasing_id() AS number",
    )
    games = with_leagues(games_with_ids)
    *earlier_ranges, last_range = split_into_week_ranges(games, games_per_task)
    gains = None
    for week_range in earlier_ranges:
        previous_gains = gains
        gains = materialize(_update_gains(gains, games, week_range, games_per_task))
        if previous_gains is not None:
            release(previous_gains)
    prior_years_window = "PARTITION BY team ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    start_rating = f"{INITIAL_RATING}D + coalesce(sum(gained) OVER ({prior_years_window}), 0D) AS start_rating"
    ratings = _update_gains(gains, games, last_range, games_per_task).selectExpr(
        "*", start_rating
    )
    return ratings.selectExpr(
        "year", "team", "games", "start_rating", "start_rating + gained AS end_rating"
    )


def split_into_week_ranges(games: DataFrame, games_per_task: int) -> list[WeekRange]:
    """Return consecutive week ranges covering all games, or a single empty range if there are no games.

    Collects one row per week to the driver.
    """
    weekly_counts = (
        games.groupBy("year", "week", "league")
        .count()
        .groupBy("year", "week")
        .max("count")
    )
    ranges: list[WeekRange] = []
    for year, week, max_games in sorted(weekly_counts.collect()):
        if ranges and ranges[-1].games + max_games <= games_per_task:
            ranges[-1] = WeekRange(
                ranges[-1].first, (year, week), ranges[-1].games + max_games
            )
        else:
            ranges.append(WeekRange((year, week), (year, week), max_games))
    return ranges or [WeekRange((0, 0), (0, 0), 0)]


def _update_gains(
    gains: DataFrame | None,
    games: DataFrame,
    week_range: WeekRange,
    games_per_task: int,
) -> DataFrame:
    """Return each team-year's cumulative ``games`` and rating points ``gained`` up to the end of ``week_range``."""
    first, last = (
        f"struct({year} AS year, {week} AS week)"
        for year, week in (week_range.first, week_range.last)
    )
    range_games = games.where(
        F.col("year").between(week_range.first[0], week_range.last[0])
    )
    range_games = range_games.where(
        f"struct(year, week) BETWEEN {first} AND {last}"
    ).withColumn("lead", F.lit(0.0))
    if gains is not None:
        totals = gains.groupBy("team").agg(F.sum("gained").alias("total"))
        for side, sign in (("home", 1), ("away", -1)):
            rating_diff = F.col("lead") + sign * F.zeroifnull("total")
            range_games = (
                join_null_safe(range_games, totals, {side: "team"})
                .withColumn("lead", rating_diff)
                .drop("total")
            )
    bucket = F.pmod(
        F.xxhash64("number"),
        F.lit(max(math.ceil(week_range.games / games_per_task), 1)),
    )
    new_gains = (
        range_games.withColumn("lot", bucket)
        .drop("number")
        .groupBy("league", "lot")
        .applyInPandas(_compute_rating_gains, _GAINS_SCHEMA)
    )
    all_gains = union_all(df for df in (new_gains, gains) if df is not None)
    return all_gains.groupBy("year", "team").agg(
        F.sum("games").alias("games"), F.sum("gained").alias("gained")
    )


def _compute_rating_gains(games: pd.DataFrame) -> pd.DataFrame:
    """Compute each team's rating gain per year. ``lead`` is the home minus away rating before any of these games."""
    team_codes, teams = pd.factorize(pd.concat([games["home"], games["away"]]))
    home, away = team_codes.reshape(2, -1)
    score = (np.sign(games["result"].to_numpy()) + 1) / 2
    initial_diff = games["lead"].to_numpy()
    weeks = sorted(games.groupby(["year", "week"]).indices.items())
    total_gains = np.zeros(len(teams))
    season_results = []
    for year, season_weeks in groupby(weeks, key=lambda week: week[0][0]):
        start_gains = total_gains.copy()
        game_counts = np.zeros(len(teams), dtype=np.int64)
        for _, rows in season_weeks:
            rating_diff = (
                initial_diff[rows] + total_gains[home[rows]] - total_gains[away[rows]]
            )
            gain = K_FACTOR * (score[rows] - 1 / (1 + 10.0 ** (-rating_diff / SCALE)))
            participants = np.concatenate([home[rows], away[rows]])
            np.add.at(total_gains, participants, np.concatenate([gain, -gain]))
            np.add.at(game_counts, participants, 1)
        columns = {
            "year": year,
            "team": teams,
            "games": game_counts,
            "gained": total_gains - start_gains,
        }
        season_results.append(pd.DataFrame(columns)[game_counts > 0])
    return pd.concat(season_results)


def team_elo_ratings(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Compute each franchise's Elo rating across seasons."""
    return elo_ratings(played_games(spark, data_dir, rules=rules))
