"""Test that ratings match the reference implementations regardless of how the games are partitioned."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from capshare.models.elo import split_into_week_ranges, elo_ratings, team_elo_ratings
from capshare.models.margins import margin_ratings, team_margin_ratings
from tests.support import as_tuples, assert_same_rows, run_reference_sql

SCHEMA = "game_id string, year int, week int, home string, away string, result int"


def generate_games() -> list[tuple]:
    """Generate a skewed league (one team has a third of the games) and two small ones. Teams may play twice a week."""
    rng, games = random.Random(0), []
    for year in (2013, 2014, 2016):
        for _ in range(20):
            home, away = rng.sample("ABCDEFG" if year != 2014 else "ABCD", 2)
            home = "hub" if rng.random() < 0.33 else home
            games.append(
                (
                    "",
                    year,
                    rng.choice([1, 2, 10, None]),
                    home,
                    away,
                    rng.choice([-21, -3, 0, 7, 14]),
                )
            )
    return games + [
        ("", 2014, 1, "x", "y", 3),
        ("", 2014, 1, "x", "y", 3),
        ("", 2015, -1, "", "É", 0),
    ]


def reference_elo(games: list[tuple]) -> list[tuple]:
    ratings, rows = defaultdict(lambda: 1500.0), []
    sorted_games = sorted(game[1:] for game in games if game[2] is not None)
    for year, season_games in groupby(sorted_games, key=lambda game: game[0]):
        season_start_ratings, games_played = ratings.copy(), Counter()
        for _, week_games in groupby(season_games, key=lambda game: game[1]):
            week_start_ratings = ratings.copy()
            for _, _, home, away, result in week_games:
                for team, opponent, margin in [
                    (home, away, result),
                    (away, home, -result),
                ]:
                    score = 1 if margin > 0 else 0.5 if margin == 0 else 0
                    ratings[team] += 20 * (
                        score
                        - 1
                        / (
                            1
                            + 10
                            ** (
                                (
                                    week_start_ratings[opponent]
                                    - week_start_ratings[team]
                                )
                                / 400
                            )
                        )
                    )
                    games_played[team] += 1
        rows += [
            (year, team, count, season_start_ratings[team], ratings[team])
            for team, count in games_played.items()
        ]
    return rows


def reference_margins(games: list[tuple]) -> list[tuple]:
    rows = []
    for year in {game[1] for game in games}:
        season_games = [game[3:] for game in games if game[1] == year]
        games_played = Counter(team for game in season_games for team in game[:2])
        x = np.array(
            [
                [1] + [(team == home) - (team == away) for team in games_played]
                for home, away, _ in season_games
            ],
            float,
        )
        home_advantage, *ratings = np.linalg.solve(
            x.T @ x + np.diag([0] + [1] * len(games_played)),
            x.T @ [game[2] for game in season_games],
        )
        rows += [
            (year, team, games_played[team], rating, home_advantage)
            for team, rating in zip(games_played, ratings)
        ]
    return rows


@pytest.mark.parametrize(
    "games_per_task",
    [1000, 20, 2],
    ids=["one stretch", "a few stretches", "weeks in lots"],
)
def test_elo_ratings_match_reference(spark, games_per_task):
    assert_same_rows(
        elo_ratings(spark.createDataFrame(generate_games(), SCHEMA), games_per_task),
        reference_elo(generate_games()),
    )


def test_week_ranges_fill_up_to_per_league_task_limit(spark):
    weekly_counts = [
        (2013, 9, "a", 2),
        (2013, 9, "b", 3),
        (2014, 1, "a", 2),
        (2014, 2, "a", 9),
        (2014, 3, "b", 1),
    ]
    rows = [week[:3] for week in weekly_counts for _ in range(week[3])]
    games_df = spark.createDataFrame(rows, "year int, week int, league string")
    assert split_into_week_ranges(games_df, 15) == [((2013, 9), (2014, 3), 15)]
    assert split_into_week_ranges(games_df, 5) == [
        ((2013, 9), (2014, 1), 5),
        ((2014, 2), (2014, 2), 9),
        ((2014, 3), (2014, 3), 1),
    ]


@pytest.mark.parametrize(
    "games_per_task", [1000, 20], ids=["in tasks", "one league as tables"]
)
def test_margin_ratings_match_reference(spark, games_per_task):
    ratings_df = margin_ratings(
        spark.createDataFrame(generate_games(), SCHEMA), games_per_task
    )
    assert_same_rows(ratings_df, reference_margins(generate_games()), tolerance=1e-7)


def test_ratings_match_reference_on_sample_data(spark, samples):
    games = as_tuples(run_reference_sql("played_games", f"{samples}/sf0.01"))
    assert_same_rows(team_elo_ratings(spark, f"{samples}/sf0.01"), reference_elo(games))
    assert_same_rows(
        team_margin_ratings(spark, f"{samples}/sf0.01"),
        reference_margins(games),
        tolerance=1e-7,
    )
