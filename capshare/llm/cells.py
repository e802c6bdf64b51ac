"""Route rows and queries to the cells of a vector index, using one or two levels of centroids.

The first level has few enough centroids to fit on one sample and broadcast. Each defines a *region*. As long as there
can be one region per shard, each region is a single cell. Beyond that, every region is subdivided by its own centroids.
These are fitted in tasks, stored in a table, and joined to blocks of the vectors routed to the region, so no process
ever holds them all. A cell ID stores the region in its lower 32 bits and the index within the region in its upper bits.

Routed rows have a key, a packed ``vector`` and a ``cell``. A *division* row holds a region's ID in ``cell``, the
``cells`` within it, their centroids in ``centres``, and the minimum number of cells to route a vector to in ``fewest``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.llm.arrays import (
    from_bytes,
    from_lists,
    run_bounds,
    slices_by_size,
    to_bytes,
)
from capshare.llm.budget import BATCH_BYTES, Batches, map_batches, map_groups
from capshare.llm.routing import (
    RoutingConfig,
    count_required_cells,
    fit_centroids,
    compute_cosine_gaps,
    route,
)
from capshare.llm.samples import sample_by_hash
from capshare.operators.joins import join_null_safe
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize

pickle_module_by_value(__name__)

# Limits for centroid fitting: sampled rows per centroid, total vector components, and minimum rows per centroid.
SAMPLE_ROWS_PER_CELL = 512
SAMPLE_VALUES = 1 << 24
FEWEST_ROWS_PER_CELL = 16
REGION = f"(cell & {2**32 - 1})"
PLACE_IN_REGION = "shiftright(cell, 32)"

_BLOCK_ROWS = 4_096
_DIVISION_SCHEMA = "cell long, cells array<long>, centres binary, fewest long"


def to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix. Float32 input stays float32, which halves the index size."""
    values = from_lists(embeddings)[0]
    return values.astype(
        np.float32 if values.dtype == np.float32 else np.float64
    ).reshape(len(embeddings), -1)


def unpack_matrix(packed: pa.Array, rows: int, dimension: int) -> np.ndarray:
    """Decode a binary column into a matrix, inferring the float precision from its size."""
    data = from_bytes(packed, np.uint8)[0]
    return np.require(
        data.view(f"f{len(data) // (rows * dimension)}"), requirements="A"
    ).reshape(rows, dimension)


def max_centroids(dimension: int) -> int:
    """Return the maximum number of centroids that can be fitted on one sample."""
    return max(SAMPLE_VALUES // (dimension * FEWEST_ROWS_PER_CELL), 1)


def fit_regions(
    vectors: DataFrame, rows: int, dimension: int, count: int
) -> np.ndarray:
    """Fit the centroids of up to ``count`` regions on a sample of the vectors."""
    sample_df = sample_by_hash(
        vectors,
        "vec_id",
        min(count * SAMPLE_ROWS_PER_CELL, -(-SAMPLE_VALUES // dimension)),
        rows,
    )
    return fit_centroids(
        to_matrix(sample_df.toArrow()["embedding"].combine_chunks()), count
    )


def route_to_regions(
    rows: DataFrame,
    key: str,
    centres: np.ndarray,
    regions: np.ndarray,
    reach: RoutingConfig,
) -> DataFrame:
    """Route each row to every region selected by the routing config ``reach``, and materialize the result."""
    centres_bc = rows.sparkSession.sparkContext.broadcast(centres)

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from _iter_routed_batches(
                key,
                batch[key],
                to_matrix(batch["embedding"]),
                regions,
                centres_bc.value,
                reach,
            )

    return materialize(
        map_batches(
            rows.select(key, "embedding"),
            route_batches,
            f"{key} long, vector binary, cell long",
        )
    )


def divide_regions(
    routed_df: DataFrame, dimension: int, cell_rows: int, fan_out: int
) -> DataFrame:
    """Split each region into at most ``fan_out`` cells of about ``cell_rows`` rows. Tasks load only a region's sample."""
    sizes_df = routed_df.groupBy("cell").agg(
        F.count("*").alias("rows"), F.min("vec_id").alias("first")
    )
    sizes_df = sizes_df.withColumn(
        "wanted",
        F.expr(f"bigint(least(greatest(round(rows / {cell_rows}), 1), {fan_out}))"),
    )
    fraction = f"least(wanted * {SAMPLE_ROWS_PER_CELL}, {-(-SAMPLE_VALUES // dimension)}) / rows"
    is_sampled = (
        f"vec_id = first OR xxhash64(vec_id, cell) <= (2 * {fraction} - 1) * pow(2, 63)"
    )

    def fit_division(rows: pa.Table) -> pa.Table:
        centres = fit_centroids(
            unpack_matrix(rows["vector"], len(rows), dimension),
            rows["wanted"][0].as_py(),
        )
        return _build_division_table(
            np.arange(len(centres)) << 32 | rows["cell"][0].as_py(), centres, 1
        )

    # Safe to broadcast: there is one row per region, and ``max_centroids`` bounds the number of regions.
    sample_df = (
        routed_df.join(F.broadcast(sizes_df), "cell")
        .filter(is_sampled)
        .select("cell", "wanted", "vector")
    )
    return materialize(
        map_groups(sample_df.groupBy("cell"), fit_division, _DIVISION_SCHEMA)
    )


def compute_shard_divisions(shards_df: DataFrame, min_rows: int) -> DataFrame:
    """Compute an index's divisions from each shard's row count (``rows``) and sum of unit vectors (``heading``)."""

    def aggregate_shards(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by([("cell", "ascending"), ("heading", "ascending")])
        cells = shards["cell"].to_numpy()
        shard_sums = from_bytes(shards["heading"], np.float32)[0].reshape(
            len(shards), -1
        )
        starts = run_bounds(cells)[:-1]
        sums, sizes = (
            np.add.reduceat(values, starts)
            for values in (shard_sums, shards["rows"].to_numpy())
        )
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
        return _build_division_table(
            cells[starts], centres, count_required_cells(sizes, min_rows)
        )

    by_region = shards_df.selectExpr(
        "cell", "rows", "heading", f"{REGION} AS region"
    ).groupBy("region")
    return materialize(map_groups(by_region, aggregate_shards, _DIVISION_SCHEMA))


def compute_cell_margins(
    divisions_df: DataFrame,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
    cell: np.ndarray,
) -> np.ndarray:
    """Return the margin needed to route each given vector to its paired cell within that region. Results are unordered."""

    def compute_margins(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                cells, centres = _unpack_division(batch, row)
                if (in_region := np.isin(cell, cells)).any():
                    gaps = compute_cosine_gaps(vectors, centres)[
                        vector_idx[in_region], np.searchsorted(cells, cell[in_region])
                    ]
                    yield pa.record_batch({"gap": gaps})

    return (
        map_batches(divisions_df, compute_margins, "gap float")
        .toArrow()["gap"]
        .to_numpy()
    )


def route_to_cells(
    routed_df: DataFrame,
    divisions_df: DataFrame,
    margin: float = RoutingConfig().margin,
) -> DataFrame:
    """Route each row to every cell in its region that is within ``margin``, and materialize the result."""
    key = routed_df.columns[0]

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                block, (cells, centres) = batch["block"][row].values, _unpack_division(
                    batch, row
                )
                vectors = unpack_matrix(
                    block.field("vector"), len(block), centres.shape[1]
                )
                config = RoutingConfig(batch["fewest"][row].as_py(), margin)
                yield from _iter_routed_batches(
                    key, block.field(key), vectors, cells, centres, config
                )

    # Replicate each division across its salt buckets, so a skewed region is spread over multiple tasks.
    with_counts_df = divisions_df.join(
        F.broadcast(_count_salt_buckets(routed_df, _BLOCK_ROWS)), "cell"
    )
    replicated_df = with_counts_df.selectExpr(
        *divisions_df.columns, "explode(sequence(0L, lots - 1)) AS lot"
    )
    blocks_df = group_into_blocks(routed_df, few_cells=True).join(
        replicated_df, ["cell", "lot"]
    )
    return materialize(map_batches(blocks_df, route_batches, routed_df.schema))


def salt_cells(routed_df: DataFrame, size: int, few_cells: bool = False) -> DataFrame:
    """Hash each cell's rows by key into salt buckets (``lot``) of up to about 1.5 times ``size`` rows.

    Set ``few_cells`` when cells are whole regions: ``max_centroids`` bounds their number, so the bucket counts can be
    broadcast without a size check.
    """
    counts_df = (
        F.broadcast(_count_salt_buckets(routed_df, size))
        if few_cells
        else _count_salt_buckets(routed_df, size)
    )
    return join_null_safe(routed_df, counts_df, ["cell"], "inner").withColumn(
        "lot", F.pmod(F.hash(routed_df.columns[0]), "lots")
    )


def group_into_blocks(routed_df: DataFrame, few_cells: bool = False) -> DataFrame:
    """Collect keys and vectors into one bounded-size ``block`` per ``cell`` and salt bucket (``lot``)."""
    block_col = F.collect_list(F.struct(routed_df.columns[0], "vector"))
    return (
        salt_cells(routed_df, _BLOCK_ROWS, few_cells)
        .groupBy("cell", "lot")
        .agg(block_col.alias("block"))
    )


def _count_salt_buckets(routed_df: DataFrame, size: int) -> DataFrame:
    return routed_df.groupBy("cell").agg(
        F.expr(f"bigint(greatest(round(count(*) / {size}), 1)) AS lots")
    )


def _build_division_table(
    cells: np.ndarray, centres: np.ndarray, fewest: int
) -> pa.Table:
    return pa.table(
        {
            "cell": cells[:1] % 2**32,
            "cells": [cells],
            "centres": [centres.tobytes()],
            "fewest": [fewest],
        }
    )


def _unpack_division(
    divisions: pa.RecordBatch, row: int
) -> tuple[np.ndarray, np.ndarray]:
    cells = divisions["cells"][row].values.to_numpy()
    return cells, np.frombuffer(divisions["centres"][row].as_py(), np.float32).reshape(
        len(cells), -1
    )


def _iter_routed_batches(
    key: str,
    keys: pa.Array,
    vectors: np.ndarray,
    cells: np.ndarray,
    centres: np.ndarray,
    reach: RoutingConfig,
) -> Batches:
    packed = to_bytes(vectors, np.arange(len(vectors) + 1) * vectors.shape[1])
    for row_idx, centre_idx in route(vectors, centres, reach):
        for chunk in slices_by_size(
            np.full(len(row_idx), vectors[0].nbytes), BATCH_BYTES
        ):
            columns = [
                keys.take(row_idx[chunk]),
                packed.take(row_idx[chunk]),
                cells[centre_idx[chunk]],
            ]
            yield pa.record_batch(columns, [key, "vector", "cell"])
