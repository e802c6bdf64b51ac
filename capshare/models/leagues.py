"""Partition games into leagues: sets of teams that only play each other and can be rated independently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from capshare.operators.components import connected_components
from capshare.operators.joins import join_null_safe
from capshare.sources.scratch import materialize

GAMES_PER_TASK = 1_000_000


def with_leagues(games: DataFrame, yearly: bool = False) -> DataFrame:
    """Materialize the games and add a ``league`` column.

    The source has no league identifier, so leagues are the connected components of the game graph, computed per year
    if ``yearly`` is set. One mislabelled team can merge many leagues, so their sizes must be counted, not assumed.
    """
    node_template = (
        "concat(year, ' ', {0}) AS {0}_node" if yearly else "{0} AS {0}_node"
    )
    games = materialize(
        games.selectExpr("*", *map(node_template.format, ["home", "away"]))
    )
    leagues = connected_components(games, "home_node", "away_node").withColumnRenamed(
        "component", "league"
    )
    return join_null_safe(games, leagues, {"home_node": "node"}).drop(
        "home_node", "away_node"
    )


def split_by_size(
    games: DataFrame, games_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split games into those whose ``league`` fits in one task and the rest (None if no league is oversized)."""
    oversized = games.groupBy("league").count().filter(f"count > {games_per_task}")
    if oversized.isEmpty():
        return games, None
    small_leagues, large_leagues = (
        join_null_safe(games, oversized, ["league"], how) for how in ("anti", "semi")
    )
    return small_leagues, large_leagues.drop("league")
