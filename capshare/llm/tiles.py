"""Partition shingle sets into tiles and select the tile pairs to compare.

A tile is a bounded block of sets from one size band, with likely duplicates co-located. Planning uses only the prefix
filter's rows and the ids; it does not need the sets themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe

# Approximate limits on the number of sets and the total number of shingles per tile.
TILE_SETS, TILE_SHINGLES = 256, 250_000

# Number of buckets (rings) for a set's distance from the content its group has in common.
_RINGS = 64


def assign_groups(
    prefixes: DataFrame, percent: int, component: Column | None = None
) -> DataFrame:
    """Add each set's tile ``group``, a hash of its anchor, its size band and its optional component (``side``).

    Similar sets fall in the same or adjacent bands, and sets with the same ``side`` are known to be connected. A lower
    ``ring`` means that a set is more central in its group.
    """
    size_band = F.floor(F.log("size") / math.log(101 / percent))
    ring = F.expr(f"fringe * {_RINGS} DIV size")
    with_component = prefixes.withColumn("side", F.lit(component).cast("long"))
    return with_component.withColumns(
        {"group": F.xxhash64("anchor", size_band, "side"), "ring": ring}
    )


def assign_tiles(
    prefixes: DataFrame, sets_per_tile: int, *extra_cols: str
) -> DataFrame:
    """Return each ``doc_id`` with its ``group``, ``ring`` and ``tile``. A group's tiles fill in ascending ring order."""
    sets = prefixes.select("doc_id", "group", "size", "ring", *extra_cols).distinct()
    tiles_needed = F.greatest(
        F.count("*") / sets_per_tile, F.sum("size") / TILE_SHINGLES
    ).alias("room")
    rings = sets.groupBy("group", "ring").agg(tiles_needed)
    rings = rings.withColumn(
        "filled", F.sum("room").over(Window.partitionBy("group").orderBy("ring"))
    )
    tile_index = F.floor(
        F.col("filled") - F.col("room") * (0.5 - F.xxhash64("doc_id") / 2.0**64)
    )
    joined = join_null_safe(sets, rings, ["group", "ring"])
    return joined.select(
        "doc_id",
        "group",
        "ring",
        F.xxhash64("group", tile_index).alias("tile"),
        *extra_cols,
    )


def meetings_with_hubs(prefixes: DataFrame, placed: DataFrame) -> DataFrame:
    """Pair each ``tile`` with up to two ``other`` tiles that are most likely to contain matches for its sets.

    One is the most central tile of its own group, and one is the most central among all groups sharing a key with it.
    """
    hub_rank = F.expr(
        "struct(min(ring) AS ring, -count(*) AS smallness, group) AS merit"
    )
    key_groups = prefixes.groupBy("key", "group").agg(hub_rank)
    # Most keys occur in only one group, so they do not help in choosing hubs.
    best_per_key = (
        key_groups.groupBy("key")
        .agg(F.min("merit").alias("best"), F.count("*").alias("groups"))
        .filter("groups > 1")
    )
    hubs = (
        join_null_safe(key_groups, best_per_key, ["key"], "inner")
        .groupBy("group")
        .agg(F.expr("min(best).group AS hub"))
    )
    tiles = join_null_safe(placed.select("group", "tile").distinct(), hubs, ["group"])
    central_tiles = placed.groupBy("group").agg(
        F.expr("min_by(tile, struct(ring, tile)) AS other")
    )
    target_groups = tiles.selectExpr(
        "tile", "explode(array_distinct(array(group, nvl(hub, group)))) AS group"
    )
    return (
        join_null_safe(target_groups, central_tiles, ["group"])
        .filter("tile != other")
        .select("tile", "other")
    )


def meetings_on_keys(prefixes: DataFrame, placed: DataFrame) -> DataFrame:
    """Return the distinct tile pairs that share a key, have compatible sizes, and are not in the same component.

    Tiles in a key's largest component (``side``) are not joined with each other, so the cost per key is its tile count
    times the number of its tiles outside that component.
    """
    key_tiles = prefixes.join(placed.select("doc_id", "tile"), "doc_id").groupBy(
        "key", "tile", "side"
    )
    key_tiles = key_tiles.agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    component_sizes = (
        key_tiles.filter("side IS NOT NULL").groupBy("key", "side").count()
    )
    largest_components = component_sizes.groupBy("key").agg(
        F.expr("max_by(side, struct(count, side)) AS side")
    )
    remaining_tiles = join_null_safe(
        key_tiles, largest_components, ["key", "side"], "anti"
    ).selectExpr("key", "struct(*) AS its")
    pair_condition = "tile != its.tile AND (side = its.side) IS NOT TRUE AND size <= its.reach AND its.size <= reach"
    pairs = join_null_safe(key_tiles, remaining_tiles, ["key"], "inner").filter(
        pair_condition
    )
    return pairs.selectExpr(
        "least(tile, its.tile) AS tile", "greatest(tile, its.tile) AS other"
    ).distinct()
