"""Point-margin ratings: a game's margin is modelled as home advantage plus the home rating minus the away rating.

With an L2 penalty, each year's ratings solve (I + L) r = margins - home_edge * venues. L is the Laplacian of the game
graph, and the vectors hold each team's total margin and its home minus away game count. The system is solved separately
for each vector, per year and league. The home advantage, shared by all leagues, is then derived by aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from capshare.models.leagues import GAMES_PER_TASK, split_by_size, with_leagues
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import unpivot_groups
from capshare.plans.games.franchises import unpivot_game_sides, played_games
from capshare.rules import STANDARD, Rules
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize, release

pickle_module_by_value(__name__)

# Convergence threshold on the maximum absolute residual across teams, in points per game.
TOLERANCE = 1e-10

_SOLUTION_SCHEMA = "year int, team string, games bigint, venue bigint, home_margin bigint, for_margin double, for_venue double"
_STEP_SUMS = (
    "sum(residual * residual / diagonal) AS size",
    "sum((residual - pull) * residual / diagonal) AS curvature",
    "max(abs(residual / diagonal)) AS worst",
)


def margin_ratings(games: DataFrame, games_per_task: int = GAMES_PER_TASK) -> DataFrame:
    """Return the game count and rating for each team-year, with that year's home advantage."""
    games = with_leagues(
        games.select("year", "week", "home", "away", "result"), yearly=True
    )
    small_leagues, large_leagues = split_by_size(games, games_per_task)
    solutions = small_leagues.groupBy("league").applyInPandas(
        _solve_league, _SOLUTION_SCHEMA
    )
    solutions = materialize(
        solutions
        if large_leagues is None
        else solutions.unionByName(_solve_distributed(large_leagues))
    )
    # Halve the totals because each game is counted once per team.
    home_edge_expr = "sum(home_margin / 2 - venue * for_margin) / sum(games / 2 - venue * for_venue) AS home_edge"
    with_home_edge = join_null_safe(
        solutions,
        F.broadcast(solutions.groupBy("year").agg(F.expr(home_edge_expr))),
        ["year"],
    )
    return with_home_edge.selectExpr(
        "year",
        "team",
        "games",
        "for_margin - home_edge * for_venue AS rating",
        "home_edge",
    )


def _solve_league(games: pd.DataFrame) -> pd.DataFrame:
    sides = pd.concat(
        [
            games.assign(team=games["home"], venue=1),
            games.assign(team=games["away"], venue=-1),
        ]
    )
    team_years = sides.astype({"result": np.int64}).groupby(["year", "team"])
    totals = team_years.agg(
        games=("venue", "size"), venue=("venue", "sum"), home_margin=("result", "sum")
    )
    team_idx = team_years.ngroup().to_numpy()
    opponent_idx = np.roll(team_idx, len(games))
    diagonal = 1.0 + totals["games"].to_numpy()

    def solve(side_values: pd.Series) -> np.ndarray:
        """Solve by the conjugate gradient method with a Jacobi (diagonal) preconditioner."""
        residual = np.bincount(team_idx, side_values)
        solution = np.zeros_like(residual)
        direction = np.zeros_like(residual)
        prev_sq_norm = 1.0
        while np.abs(residual / diagonal).max() > TOLERANCE:
            sq_norm = residual @ (residual / diagonal)
            direction = residual / diagonal + sq_norm / prev_sq_norm * direction
            matvec = diagonal * direction - np.bincount(
                team_idx, direction[opponent_idx]
            )
            step_size = sq_norm / (direction @ matvec)
            prev_sq_norm = sq_norm
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
        return solution

    venue = sides["venue"]
    return totals.assign(
        for_margin=solve(venue * sides["result"]), for_venue=solve(venue)
    ).reset_index()


def _solve_distributed(games: DataFrame) -> DataFrame:
    """Run conjugate gradient for leagues too large for one task, with vectors as columns and matrix products as joins.

    The Chronopoulos and Gear (1989) variant needs one reduction per iteration, which is observed during the write.
    """
    sides = unpivot_game_sides(games)
    matchup_counts = materialize(sides.groupBy("year", "team", "opponent").count())
    agg_exprs = [
        "count(*) AS games",
        "sum(venue) AS venue",
        "sum(margin * venue) AS home_margin",
        "sum(margin) AS margin",
    ]
    totals = materialize(sides.groupBy("year", "team").agg(*map(F.expr, agg_exprs)))

    key_cols = ["year", "team", "target"]
    initial_exprs = [
        (f"'{name}'", "1D + games", f"double({name})", "0D", "0D", "0D")
        for name in ("margin", "venue")
    ]
    state_cols = ["target", "diagonal", "residual", "solution", "direction", "image"]
    state = unpivot_groups(totals, initial_exprs, state_cols, keep=key_cols[:2])
    checkpoint = totals.limit(0)
    prev_sq_norm, step_size = np.inf, 1.0
    while True:
        preconditioned = state.selectExpr(*key_cols, "residual / diagonal AS scaled")
        opponent_residuals = join_null_safe(
            matchup_counts, preconditioned, {"year": "year", "opponent": "team"}
        )
        with_opponent_sums = state.join(
            opponent_residuals.groupBy(*key_cols).agg(
                F.expr("sum(count * scaled) AS pull")
            ),
            key_cols,
        )
        observation, prev_checkpoint = Observation(), checkpoint
        checkpoint = materialize(
            with_opponent_sums.observe(observation, *map(F.expr, _STEP_SUMS))
        )
        release(prev_checkpoint)
        sq_norm, curvature, max_residual = (
            observation.get[name] for name in ("size", "curvature", "worst")
        )
        if max_residual <= TOLERANCE:
            break
        beta = sq_norm / prev_sq_norm
        prev_sq_norm = sq_norm
        step_size = sq_norm / (curvature - beta * sq_norm / step_size)
        direction_expr = f"residual / diagonal + {beta!r}D * direction AS direction"
        matvec_expr = f"residual - pull + {beta!r}D * image AS image"
        update_exprs = (
            f"solution + {step_size!r}D * direction AS solution",
            f"residual - {step_size!r}D * image AS residual",
        )
        state = checkpoint.selectExpr(
            *key_cols, "diagonal", "residual", "solution", direction_expr, matvec_expr
        )
        state = state.selectExpr(
            *key_cols, "diagonal", "direction", "image", *update_exprs
        )
    release(matchup_counts)

    solution_exprs = (
        f"sum(solution) FILTER (WHERE target = '{name}') AS for_{name}"
        for name in ("margin", "venue")
    )
    return totals.drop("margin").join(
        checkpoint.groupBy("year", "team").agg(*map(F.expr, solution_exprs)),
        ["year", "team"],
    )


def team_margin_ratings(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Rate every team-season in points, adjusted for strength of schedule and home advantage."""
    return margin_ratings(played_games(spark, data_dir, rules=rules))
