"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets into an equivalence *class*, represented by its minimum id.
2. Apply the prefix filter to drop classes that cannot be similar to any other.
3. Partition the rest into *tiles*: bounded blocks of sets from one size band, with likely duplicates co-located.
4. Compare each tile with itself and with at most two *hubs*, the nearby tiles with the most central sets.
   Bitmaps give an upper bound on each overlap, and the sorted arrays are intersected where that is inconclusive.
5. Contract the edges found so far into components. A prefix key is resolved if all its sets are in one component.
   Re-tile the sets of the unresolved keys, giving each large component its own tiles, and compare every pair of tiles
   that share a key and do not belong to the same component.

Each tile comparison (a row of ``meetings``) emits a spanning forest rather than all matching pairs. Only candidates
that are already connected are skipped, so the components are exact, and a near-duplicate cluster needs a linear number
of tile comparisons. Many sets just below the threshold still take quadratic time, since every pair must be ruled out.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.arrays import prefix_sums, run_bounds, text_slices, to_bytes, to_lists
from capshare.llm.budget import Batches, map_batches, map_slices, slice_bytes
from capshare.llm.in_place import map_joined, only_listed, without_listed
from capshare.llm.prefixes import find_prefixes
from capshare.llm.shingles import EXPANSION, shingle_sets, similar_pairs
from capshare.llm.tables import (
    collect_most_frequent,
    deduplicate_by_id,
    read_corpus,
    spread_and_materialize,
)
from capshare.llm.tiles import (
    TILE_SETS,
    assign_groups,
    meetings_on_keys,
    meetings_with_hubs,
    assign_tiles,
)
from capshare.operators.components import (
    connected_components,
    local_connected_components,
)
from capshare.operators.joins import join_null_safe
from capshare.session import pickle_module_by_value, run_concurrently
from capshare.sources.scratch import materialize, release, temporary_table

pickle_module_by_value(__name__)

WORDS_PER_SHINGLE, PERCENT = 5, 75

# A shingle is common if it occurs in at least this many distinct sets of a batch. The most common ones are broadcast.
_COMMON_IN_BATCH, _MOST_COMMON = 4, 100_000


def jaccard_components(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    percent: int = PERCENT,
    tile_sets: int = TILE_SETS,
    count_links: bool = False,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents are linked if their Jaccard similarity is at least ``percent`` (inclusive). Words are split on ASCII
    whitespace, and ASCII letters are lowercased. A text that is null or has no words is never linked. Texts are never
    truncated, and shingling one takes about 15 times its size in memory. Duplicate ids are resolved by keeping the
    maximum text, and rows with a null id are dropped. Other columns are ignored, and empty input returns an empty
    result.

    ``count_links`` adds each document's ``n_links``. No pair can then be skipped, so runtime is quadratic in the size
    of a near-duplicate cluster.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    return _compute_components(
        deduplicate_by_id(texts, "doc_id", "text"),
        words_per_shingle,
        percent,
        tile_sets,
        count_links,
    )


def remove_near_duplicates(
    docs: DataFrame, words_per_shingle: int = WORDS_PER_SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Return the row with the minimum id in each component, unchanged. All rows with a null id are kept."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    duplicates = _compute_components(
        texts, words_per_shingle, percent, TILE_SETS, False
    ).filter("doc_id != component_id")
    return without_listed(docs, duplicates, ["doc_id"])


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    *,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    percent: int = PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Group all documents into connected components of exact and near duplicates."""
    docs = spread_and_materialize(read_corpus(spark, data_dir, "documents"), "doc_id")
    return jaccard_components(docs, words_per_shingle, percent, count_links=count_links)


def _compute_components(
    texts: DataFrame,
    words_per_shingle: int,
    percent: int,
    tile_sets: int,
    count_links: bool,
) -> DataFrame:
    if not 0 < percent <= 100 or words_per_shingle < 1:
        raise ValueError("percent has to be from 1 to 100, and a shingle needs a word")
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(df))

        fingerprint_fn = partial(
            _compute_fingerprints, words_per_shingle=words_per_shingle
        )
        fingerprints = materialize_temp(
            map_slices(texts, fingerprint_fn, _FINGERPRINT_SCHEMA, EXPANSION)
        )
        shingle_counts = (
            fingerprints.select(F.inline("common"))
            .groupBy("shingle")
            .agg(F.sum("frequency").alias("frequency"))
        )
        members, common_shingles = run_concurrently(
            texts.sparkSession,
            lambda: materialize_temp(_group_exact_duplicates(fingerprints)),
            lambda: collect_most_frequent(shingle_counts, _MOST_COMMON),
        )
        total_shingles = (
            members.filter("doc_id = class_id").agg(F.sum("n_shingles")).first()[0] or 0
        )
        duplicates = members.filter("doc_id != class_id").select("doc_id")
        prefixes = materialize_temp(
            find_prefixes(
                texts,
                duplicates,
                total_shingles,
                common_shingles,
                words_per_shingle,
                percent,
            )
        )

        grouped = assign_groups(prefixes, percent)
        assignments = materialize_temp(assign_tiles(grouped, tile_sets))
        weighted = (
            assignments.join(members, "doc_id")
            if count_links
            else assignments.withColumn("copies", F.expr("1L"))
        )
        tiles, tile_pairs = run_concurrently(
            texts.sparkSession,
            lambda: materialize_temp(_fill_tiles(texts, weighted, words_per_shingle)),
            lambda: materialize_temp(
                (meetings_on_keys if count_links else meetings_with_hubs)(
                    grouped, assignments
                )
            ),
        )
        edges = materialize_temp(
            _compare(tiles, tile_pairs, percent, spanning=not count_links)
        )
        components = connected_components(edges, "class_id", "joins")
        stack.callback(release, components)

        output_exprs = ["coalesce(component, class_id) AS component_id"]
        if count_links:
            components = components.join(
                edges.groupBy(F.col("class_id").alias("node")).sum("n"), "node"
            )
            output_exprs.append("copies - 1 + coalesce(`sum(n)`, 0) AS n_links")
        else:
            components = _merge_remaining_components(
                prefixes, tiles, components, percent, tile_sets, materialize_temp
            )
        joined = join_null_safe(members, components, {"class_id": "node"})
        return materialize(joined.selectExpr("doc_id", "n_shingles", *output_exprs))


def _merge_remaining_components(
    prefixes: DataFrame,
    tiles: DataFrame,
    components: DataFrame,
    percent: int,
    tile_sets: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compare sets that share a prefix key but are not yet connected, and return the final components."""
    large_components = (
        components.groupBy("component").count().filter(F.col("count") >= tile_sets)
    )
    sides = materialize_temp(
        join_null_safe(
            components,
            large_components.selectExpr("component", "component AS side"),
            ["component"],
        )
    )
    labelled = join_null_safe(prefixes, sides, {"doc_id": "node"}).withColumn(
        "component", F.nvl("component", "doc_id")
    )
    unresolved_keys = (
        labelled.groupBy("key")
        .agg(F.expr("min(component) < max(component) AS open"))
        .filter("open")
    )
    unresolved_prefixes = materialize_temp(
        join_null_safe(labelled, unresolved_keys, ["key"], "semi")
    )
    if unresolved_prefixes.isEmpty():
        return components

    grouped = assign_groups(unresolved_prefixes, percent, F.col("side"))
    assignments = materialize_temp(assign_tiles(grouped, tile_sets, "component"))

    def rebuild_tiles() -> DataFrame:
        old_assignments = tiles.selectExpr(
            "tile", "explode(sets.doc_id) AS doc_id"
        ).join(assignments, "doc_id", "semi")
        sets = only_listed(
            tiles, materialize_temp(old_assignments.select("tile").distinct()), ["tile"]
        ).select(F.inline("sets"))
        # Replace each set's id with its component id, so that the resulting edges connect components.
        return materialize_temp(
            _collect_sets_by_tile(
                sets.join(assignments, "doc_id").withColumn(
                    "doc_id", F.col("component")
                )
            )
        )

    new_tiles, tile_pairs = run_concurrently(
        tiles.sparkSession,
        rebuild_tiles,
        lambda: materialize_temp(meetings_on_keys(grouped, assignments)),
    )
    edges = materialize_temp(
        _compare(new_tiles, tile_pairs, percent, spanning=True).filter(
            "class_id != joins"
        )
    )
    if edges.isEmpty():
        return components
    merged = connected_components(edges, "class_id", "joins")
    remapped = join_null_safe(
        components,
        merged.selectExpr("node", "component AS root"),
        {"component": "node"},
    )
    return remapped.selectExpr("node", "nvl(root, component) AS component").union(
        merged.join(components, "node", "anti")
    )


_FINGERPRINT_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, common array<struct<shingle: long, frequency: long>>"


def _compute_fingerprints(
    batch: pa.RecordBatch, words_per_shingle: int
) -> pa.RecordBatch:
    """Compute a 128-bit hash of each shingle set. The last row also lists the batch's common shingles."""
    sets = shingle_sets(batch["text"], words_per_shingle)
    fingerprints = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
    shingles = np.sort(np.concatenate(list(dict(zip(fingerprints, sets)).values())))
    bounds = run_bounds(shingles)
    common_idx = np.flatnonzero(np.diff(bounds) >= _COMMON_IN_BATCH)
    common = pa.StructArray.from_arrays(
        [shingles[bounds[common_idx]], np.diff(bounds)[common_idx]],
        ["shingle", "frequency"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingle_set) for shingle_set in sets],
            "fingerprint": fingerprints,
            "common": to_lists(common, [0] * len(batch) + [len(common)]),
        }
    )


def _group_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return each document's ``class_id`` and class size (``copies``). Each empty set forms its own class."""
    classes = fingerprints.filter("n_shingles > 0").groupBy("fingerprint")
    classes = classes.agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies")
    )
    return join_null_safe(fingerprints, classes, ["fingerprint"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(copies, 1) AS copies",
    )


def _fill_tiles(
    texts: DataFrame, assignments: DataFrame, words_per_shingle: int
) -> DataFrame:
    def compute_shingles(batches: Batches) -> Batches:
        for batch in text_slices(batches, slice_bytes(EXPANSION)):
            sets = shingle_sets(batch["text"], words_per_shingle)
            packed = to_bytes(
                np.concatenate(sets),
                prefix_sums([len(shingle_set) for shingle_set in sets]),
            )
            yield batch.select(["tile", "doc_id", "copies"]).append_column(
                "shingles", packed
            )

    doc_tiles = assignments.select("doc_id", "tile", "copies")
    schema = "tile long, doc_id long, copies long, shingles binary"
    return _collect_sets_by_tile(
        map_joined(texts, doc_tiles, ["doc_id"], "inner", compute_shingles, schema)
    )


def _collect_sets_by_tile(sets: DataFrame) -> DataFrame:
    return sets.groupBy("tile").agg(
        F.collect_list(F.struct("doc_id", "copies", "shingles")).alias("sets")
    )


def _compare(
    tiles: DataFrame, meetings: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Compare the sets within each tile and across each tile pair in ``meetings``."""
    paired_tiles = only_listed(
        tiles,
        meetings.selectExpr("explode(array(tile, other)) AS tile").distinct(),
        ["tile"],
    )
    pairs = meetings.join(paired_tiles, "tile").join(
        paired_tiles.toDF("other", "other_sets"), "other"
    )
    comparisons = pairs.select("sets", "other_sets").unionByName(
        tiles.select("sets"), allowMissingColumns=True
    )
    compare_fn = partial(_compare_tiles, percent=percent, spanning=spanning)
    return map_batches(comparisons, compare_fn, "class_id long, joins long, n long")


def _compare_tiles(batches: Batches, percent: int, spanning: bool) -> Batches:
    """For each matched set in a comparison, emit the minimum id in its spanning tree and its linked document count."""
    for batch in batches:
        results = []
        for left_tile, right_tile in zip(batch["sets"], batch["other_sets"]):
            members = left_tile.as_py() + (right_tile.as_py() or [])
            ids, class_sizes = np.array(
                [(member["doc_id"], member["copies"]) for member in members]
            ).T
            sets = [np.frombuffer(member["shingles"], np.int64) for member in members]
            unique_ids, nodes = np.unique(ids, return_inverse=True)
            initial_components = nodes if spanning else None
            left, right = similar_pairs(
                sets[: len(left_tile)],
                sets[len(left_tile) :] or None,
                percent,
                initial_components,
            )
            right = right + len(left_tile) * right_tile.is_valid
            link_counts = np.bincount(left, class_sizes[right], len(ids)) + np.bincount(
                right, class_sizes[left], len(ids)
            )
            root_ids = unique_ids[
                local_connected_components(nodes[left], nodes[right], len(unique_ids))[
                    nodes
                ]
            ]
            results.append(
                np.stack([ids, root_ids, link_counts.astype(np.int64)])[
                    :, link_counts > 0
                ]
            )
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["class_id", "joins", "n"]
        )
