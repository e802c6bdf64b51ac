"""Approximate maximum inner product search over a sharded index, with one pruned graph per shard.

Each row is assigned to the *cell* of its nearest centroid. A cell maps to one shard, or several if it is oversized.
Centroids are fitted on bounded samples. A query runs a beam search only in cells whose centroids are within a margin of
its nearest centroid. The margin depends on the data, so it is calibrated: sample queries are scored against every row,
and the margin is set to cover nearly all their true neighbours. The more clustered the vectors, the fewer probes.

Queries are deduplicated and sent to the shards in blocks. The index is shuffled at most once per search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm import cells
from capshare.llm.arrays import ragged_indices, from_bytes, prefix_sums
from capshare.llm.budget import Batches, map_batches, map_groups
from capshare.llm.cells import PLACE_IN_REGION, REGION, to_matrix, unpack_matrix
from capshare.llm.pruned_graph import GraphConfig, beam_search, build_graph, full_scan
from capshare.llm.routing import (
    RoutingConfig,
    normalize_vectors,
    count_required_cells,
    compute_cosine_gaps,
)
from capshare.llm.samples import sample_by_hash
from capshare.llm.tables import is_finite, deduplicate_by_id, read_corpus
from capshare.operators.joins import join_null_safe
from capshare.operators.ordering import top_per_group
from capshare.operators.reshape import union_all
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize

pickle_module_by_value(__name__)

SHARD_ROWS = 8_192
BEAM_WIDTH = 96
FAN_OUT = 16_384
# Target fraction of true neighbours in the probed cells, and the number of sample queries used to calibrate it.
COVERAGE, TRIAL_QUERIES = 0.98, 256

_SHARD_SCHEMA = (
    "dimension int, cell long, centre binary, heading binary, "
    "vectors binary, edges binary, ids array<long>, id_counts binary"
)
_SEARCH_RESULT_SCHEMA = "query long, vec_id long, score double"


def build_index(
    embeddings: DataFrame,
    shard_rows: int = SHARD_ROWS,
    shape: GraphConfig = GraphConfig(),
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Build a materialised index with one row per shard, which can be saved as Parquet and searched repeatedly.

    Indexes every row with a ``vec_id`` and a valid ``embedding``: not null, empty or zero, and with only finite
    components. Identical vectors in a shard share a node, and each dimension is sharded separately. Duplicate ids keep
    their maximum vector. Other columns are ignored, and empty input gives an empty index.
    At most ``fan_out`` centroids are fitted at once, so an index with more shards uses two levels of centroids.
    """
    shard_dfs = [embeddings.sparkSession.createDataFrame([], _SHARD_SCHEMA).limit(0)]
    for dimension, num_rows, vectors in _split_by_dimension(
        _filter_valid_embeddings(embeddings)
    ):
        num_tasks = -(-num_rows // shard_rows)
        max_centres = min(fan_out, cells.max_centroids(dimension))
        centres = cells.fit_regions(
            vectors, num_rows, dimension, min(num_tasks, max_centres)
        )
        two_level = num_tasks > max_centres
        routed = cells.route_to_regions(
            vectors, "vec_id", centres, np.arange(len(centres)), RoutingConfig()
        )
        if two_level:
            routed = cells.route_to_cells(
                routed, cells.divide_regions(routed, dimension, shard_rows, max_centres)
            )
        build = partial(
            _build_shard,
            centres=vectors.sparkSession.sparkContext.broadcast(centres),
            shape=shape,
        )
        # Set the partition count explicitly so Spark does not coalesce these small but compute-heavy partitions.
        task_expr = f"int(({REGION} * {num_tasks // len(centres)} + {PLACE_IN_REGION} + lot) % {num_tasks}) AS task"
        salted = cells.salt_cells(
            routed, shard_rows, few_cells=not two_level
        ).selectExpr("*", task_expr, f"{REGION} AS region")
        groups = salted.repartitionById(num_tasks, F.col("task")).groupBy(
            "task", "cell", "lot"
        )
        shard_dfs.append(map_groups(groups, build, _SHARD_SCHEMA))
    return materialize(union_all(shard_dfs))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = BEAM_WIDTH,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each valid query, or all rows if there are fewer.

    Outputs ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, which is exact in double precision. Ties go to
    the smaller id. A query never matches its own id or vectors of another dimension. With a ``coverage`` of 1, every
    query probes every shard. The result is empty if the index or the queries are empty.
    """
    valid_queries = materialize(
        _filter_valid_embeddings(queries).withColumnRenamed("vec_id", "query_id")
    )
    distinct_queries = materialize(
        valid_queries.groupBy("embedding").agg(F.min("query_id").alias("query"))
    )
    # Fetch one extra neighbour per vector, since the results may include the query's own row.
    search = partial(_search_shards, k=k + 1, width=max(beam_width, 2 * k))
    candidate_dfs = [
        index.sparkSession.createDataFrame([], _SEARCH_RESULT_SCHEMA).limit(0)
    ]
    for dimension, num_rows, vectors in _split_by_dimension(distinct_queries):
        shards = index.filter(F.col("dimension") == dimension)
        if probes := plan_visits(shards, vectors, num_rows, k, coverage):
            blocks = cells.group_into_blocks(probes)
            candidate_dfs.append(
                map_batches(
                    join_null_safe(shards, blocks, ["cell"], "inner"),
                    search,
                    _SEARCH_RESULT_SCHEMA,
                )
            )

    ranked = top_per_group(
        union_all(candidate_dfs), ["query"], [F.desc("score"), "vec_id"], k + 1, "rank"
    )
    neighbours = ranked.groupBy("query").agg(
        F.expr("sort_array(collect_list(struct(rank, vec_id, score))) AS found")
    )
    top_k_expr = f"posexplode(slice(filter(found, it -> it.vec_id != query_id), 1, {k})) AS (place, it)"
    results = join_null_safe(
        join_null_safe(valid_queries, distinct_queries, ["embedding"]),
        neighbours,
        ["query"],
        "inner",
    )
    return results.selectExpr("query_id", top_k_expr).selectExpr(
        "query_id", "place + 1 AS rank", "it.vec_id", "it.score"
    )


def plan_visits(
    shards: DataFrame, queries: DataFrame, rows: int, k: int, coverage: float
) -> DataFrame | None:
    """Return a materialised table of the (``query``, ``cell``) pairs to probe, or None if there are no shards."""
    shard_stats = shards.selectExpr(
        "cell", f"{REGION} AS region", "centre", "heading", "bigint(size(ids)) AS rows"
    )
    aggregates = F.sum("rows").alias("rows"), F.expr("min(cell) < max(cell) AS divided")
    sizes = (
        shard_stats.groupBy("region", "centre")
        .agg(*aggregates)
        .toArrow()
        .sort_by("region")
    )
    if not len(sizes):
        return None
    regions = sizes["region"].to_numpy()
    centres = from_bytes(sizes["centre"], np.float32)[0].reshape(len(sizes), -1)
    divisions = (
        cells.compute_shard_divisions(shard_stats, k + 1)
        if sizes["divided"].to_numpy().any()
        else None
    )

    margins = [math.inf, math.inf]
    if coverage < 1 and (divisions or len(regions) > 1):
        sample = sample_by_hash(queries, "query", TRIAL_QUERIES, rows).toArrow()
        vectors = to_matrix(sample["embedding"].combine_chunks())
        query_idx, cell, region = _find_exact_neighbours(
            shards, sample["query"].to_numpy(), vectors, k
        )
        level_gaps = [
            compute_cosine_gaps(vectors, centres)[
                query_idx, np.searchsorted(regions, region)
            ]
        ]
        if divisions:
            level_gaps.append(
                cells.compute_cell_margins(divisions, vectors, query_idx, cell)
            )
        # Split the allowed miss rate evenly across the routing levels.
        margins = [
            np.quantile(gaps, 1 - (1 - coverage) / len(level_gaps), method="higher")
            for gaps in level_gaps
        ]
    routing_config = RoutingConfig(
        count_required_cells(sizes["rows"].to_numpy(), k + 1), margins[0]
    )
    probes = cells.route_to_regions(queries, "query", centres, regions, routing_config)
    return cells.route_to_cells(probes, divisions, margins[1]) if divisions else probes


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of each row whose id is a multiple of ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return search_index(build_index(embeddings), queries, k, coverage=coverage)


class _Shard(NamedTuple):
    """A graph over distinct ``vectors``. ``ids`` is ordered by node, and ``id_counts`` is the id count per node."""

    vectors: np.ndarray
    edges: np.ndarray
    ids: np.ndarray
    id_counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, row: int) -> _Shard:
        dtypes = {"edges": np.int32, "id_counts": np.int64}
        edges, counts = (
            np.frombuffer(batch[name][row].as_py(), dtype)
            for name, dtype in dtypes.items()
        )
        vectors = unpack_matrix(
            batch["vectors"][row : row + 1],
            len(counts),
            batch["dimension"][row].as_py(),
        )
        return cls(
            vectors,
            edges.reshape(len(counts), -1),
            batch["ids"][row].values.to_numpy(),
            counts,
        )

    def best_rows(
        self, queries: np.ndarray, nodes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, id, exact score) arrays for a superset of each query's top ``k`` among its nodes."""
        # Sum the products in a fixed order so that identical vectors get identical scores in every shard.
        components = (
            np.ascontiguousarray(matrix.T, np.float64)
            for matrix in (queries, self.vectors)
        )
        scores = sum(
            query_col[:, None] * vector_col.take(nodes)
            for query_col, vector_col in zip(*components)
        )
        query_idx, slot = np.nonzero(
            ~(scores < np.sort(scores, axis=1)[:, -min(k, nodes.shape[1]), None])
        )
        # A node's ids are sorted and share one score, so only its first k can be in the top k.
        hit_idx, id_offset = ragged_indices(
            np.minimum(self.id_counts[nodes[query_idx, slot]], k)
        )
        positions = (
            prefix_sums(self.id_counts)[nodes[query_idx, slot]][hit_idx] + id_offset
        )
        return query_idx[hit_idx], self.ids[positions], scores[query_idx, slot][hit_idx]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL"
    )
    valid = vectors.filter(is_finite("embedding")).filter(
        "array_min(embedding) < 0 OR array_max(embedding) > 0"
    )
    # Duplicate ids are rare, and checking for them does not require reading the vectors.
    has_unique_ids = vectors.groupBy("vec_id").count().filter("count > 1").isEmpty()
    return valid if has_unique_ids else deduplicate_by_id(valid, "vec_id", "embedding")


def _split_by_dimension(vectors: DataFrame) -> Iterator[tuple[int, int, DataFrame]]:
    """Yield (dimension, row count, rows) for each vector dimension. There is normally only one."""
    for dimension, num_rows in vectors.groupBy(F.size("embedding")).count().collect():
        yield dimension, num_rows, vectors.filter(F.size("embedding") == dimension)


def _build_shard(
    rows: pa.Table, centres: Broadcast[np.ndarray], shape: GraphConfig
) -> pa.Table:
    rows = rows.sort_by("vec_id")
    nodes = rows["vector"].combine_chunks().dictionary_encode()
    vectors = unpack_matrix(
        nodes.dictionary, len(nodes.dictionary), centres.value.shape[1]
    )
    return pa.table(
        {
            "dimension": pa.array([vectors.shape[1]], pa.int32()),
            "cell": rows["cell"][:1],
            "centre": [centres.value[rows["region"][0].as_py()].tobytes()],
            "heading": [normalize_vectors(vectors).sum(axis=0).tobytes()],
            "vectors": [vectors.tobytes()],
            "edges": [build_graph(vectors, shape).tobytes()],
            "ids": [
                rows["vec_id"].to_numpy()[np.argsort(nodes.indices, kind="stable")]
            ],
            "id_counts": [np.bincount(nodes.indices).tobytes()],
        }
    )


def _find_exact_neighbours(
    shards: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return (query index, cell, region) arrays for each query's top ``k`` rows, found by brute-force search."""

    def scan_shards(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                shard = _Shard.of(batch, row)
                query_idx, vec_ids, scores = shard.best_rows(
                    queries, full_scan(shard.vectors, queries, k + 1), k + 1
                )
                cell = pa.repeat(batch["cell"][row], len(query_idx))
                hits = pa.record_batch(
                    {
                        "query": query_idx,
                        "vec_id": vec_ids,
                        "score": scores,
                        "cell": cell,
                    }
                )
                yield hits.filter(ids[query_idx] != vec_ids)

    candidates = map_batches(shards, scan_shards, f"{_SEARCH_RESULT_SCHEMA}, cell long")
    top_k = top_per_group(candidates, ["query"], [F.desc("score"), "vec_id"], k, "rank")
    return [
        column.to_numpy()
        for column in top_k.selectExpr("query", "cell", REGION).toArrow().columns
    ]


def _search_shards(batches: Batches, k: int, width: int) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            shard = _Shard.of(batch, row)
            block = batch["block"][row].values
            queries = unpack_matrix(
                block.field("vector"), len(block), shard.vectors.shape[1]
            )
            nodes = beam_search(shard.vectors, shard.edges, queries, width)
            query_idx, vec_ids, scores = shard.best_rows(queries, nodes, k)
            yield pa.record_batch(
                {
                    "query": block.field("query").take(query_idx),
                    "vec_id": vec_ids,
                    "score": scores,
                }
            )
