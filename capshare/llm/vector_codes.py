"""Product quantisation in exact integer arithmetic, compressing each vector to a few bytes.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
subspace's codebook. Codebooks are trained by k-means over all rows. Each task groups its rows into bounded blocks and
builds one ball tree per block and subspace, and the trees are materialised once. Each iteration traverses them to sum
the subvectors assigned to each centroid, so vectors are never shuffled and only codebooks leave the executors. Integer
sums are order-independent, so the codes do not depend on partitioning.
"""

from __future__ import annotations

import hashlib
import json
import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.anchors import BallTree, build_tree, entry_totals, nearest_entries
from capshare.llm.arrays import from_lists, to_bytes, to_lists
from capshare.llm.budget import map_batches
from capshare.llm.saved_models import load_model, save_model
from capshare.llm.tables import is_finite, read_corpus
from capshare.operators.joins import join_null_safe
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize, temporary_table

pickle_module_by_value(__name__)

# Total number of vector components per block. A block's trees take about 2 MB.
BLOCK_VALUES, _BLOCKS_PER_FILE = 1 << 18, 16


@dataclass(frozen=True)
class QuantizationConfig:
    """Product quantisation parameters.

    Attributes:
        parts: number of equal-length subvectors per vector, which is also the code size in bytes.
        entries: number of centroids per codebook, at most 256.
        rounds: number of k-means iterations.
        scale: fixed-point scale factor. Components are multiplied by it and rounded down.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if min(self.parts, self.entries, self.scale) < 1 or self.entries > 256:
            raise ValueError(
                "parts, entries and scale have to be positive, and a codebook has at most 256 entries"
            )


class Codebooks(NamedTuple):
    """Integer centroids (``entries``) indexed by subspace, centroid and component, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return the digest of the comma-separated decimal components, used to match codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def compress_vectors(
    embeddings: DataFrame,
    shape: QuantizationConfig = QuantizationConfig(),
    keep: Sequence[str] = ("vec_id",),
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on every valid ``embedding``, and compute each valid row's ``code`` and squared ``error``.

    Columns in ``keep`` are passed through, and others are ignored. Vectors that are null, empty, or have a null or
    non-finite component are dropped. Only the most common dimension divisible by ``shape.parts`` is encoded; other
    dimensions are dropped with a warning.

    Codebooks are initialised from the rows with the smallest ``vec_id``, and are smaller if there are too few rows.
    Rows with duplicate ids are all encoded and are ordered by vector, and null ids sort last. Ties between centroids
    go to the lowest index. Empty input gives no codes and empty codebooks. Raises ``ValueError`` if the scaled
    components are large enough for their errors to overflow 64 bits.
    """
    vectors = embeddings.filter(is_finite("embedding"))
    vectors = _filter_by_dimension(vectors, _most_common_dimension(vectors, shape))
    seeds = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .select("embedding")
        .limit(shape.entries)
        .toArrow()
    )
    entries = _split_into_subvectors(
        seeds["embedding"].combine_chunks(), shape.parts, shape.scale
    )
    with temporary_table(
        _build_block_trees(vectors, keep, shape.parts, shape.scale), _BLOCKS_PER_FILE
    ) as blocks:
        for _ in range(shape.rounds if len(seeds) else 0):
            entries = _update_centroids(blocks, entries)
        return materialize(_assign_codes(blocks, entries)), Codebooks(
            entries, shape.scale
        )


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Encode vectors with existing codebooks, as in ``compress_vectors``. Vectors of other dimensions are dropped."""
    vectors = _filter_by_dimension(
        embeddings.filter(is_finite("embedding")), codebooks.dimension
    )
    blocks = _build_block_trees(vectors, keep, len(codebooks.entries), codebooks.scale)
    return _assign_codes(blocks, codebooks.entries)


def decode_vectors(code: str, codebooks: Codebooks) -> Column:
    """Reconstruct approximate vectors from the codes in the named column."""
    codebooks_json = json.dumps(((codebooks.entries + 0.5) / codebooks.scale).tolist())
    codebooks_col = F.from_json(F.lit(codebooks_json), "array<array<array<double>>>")

    def lookup_centroid(codebook: Column, subspace: Column) -> Column:
        return codebook[
            F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast("int")
        ]

    return F.flatten(F.transform(codebooks_col, lookup_centroid))


def embedding_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    shape: QuantizationConfig = QuantizationConfig(),
) -> DataFrame:
    """Compress all embeddings and return each row's hex code, its error, and the total error for its label."""
    codes, codebooks = compress_vectors(
        read_corpus(spark, data_dir, "embeddings"), shape, ["vec_id", "label"]
    )
    label_errors = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = F.lit(codebooks.sha256()).alias("codebooks_sha256")
    hex_code = F.lower(F.hex("code")).alias("code")
    return join_null_safe(codes, label_errors, ["label"]).select(
        "vec_id", hex_code, "error", "label_error", digest
    )


def compressed_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    shape: QuantizationConfig = QuantizationConfig(),
) -> DataFrame:
    """Encode all embeddings with persisted codebooks, so that codes stay consistent across runs.

    Args:
        model_dir: codebook directory. If it has no codebooks, they are trained on these embeddings and saved there.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    if codebooks := load_model(spark, Codebooks, model_dir):
        return encode_vectors(embeddings, codebooks)
    codes, codebooks = compress_vectors(embeddings, shape)
    # Saving empty codebooks would make later runs drop every row.
    if codebooks.entries.size:
        save_model(spark, codebooks, model_dir)
    return codes


def _most_common_dimension(vectors: DataFrame, shape: QuantizationConfig) -> int:
    """Return the most common dimension divisible by ``shape.parts`` (the smallest on ties), or 0 if there is none."""
    counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    counts = counts.withColumn(
        "even", F.expr(f"length > 0 AND length % {shape.parts} = 0")
    )
    candidates = counts.orderBy(F.desc("even"), F.desc("count"), "length").take(2)
    dimension = candidates[0]["length"] if candidates and candidates[0]["even"] else 0
    if len(candidates) > bool(dimension):
        warnings.warn(
            f"only vectors of one length that cuts into {shape.parts} parts are coded",
            stacklevel=3,
        )
    return dimension


def _filter_by_dimension(vectors: DataFrame, length: int) -> DataFrame:
    return vectors.filter(f"size(embedding) = {length} AND {length} > 0")


def _split_into_subvectors(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Convert equal-length vectors to fixed-point integers, indexed by subspace, row and component."""
    if not len(vectors):
        return np.empty((parts, 0, 0), np.int64)
    values = from_lists(vectors)[0].astype(float).reshape(len(vectors), parts, -1)
    max_abs = float(np.abs(values).max())
    if max_abs * scale + 1 >= 2**30 / math.sqrt(values[0].size):
        raise ValueError(
            f"a component of {max_abs:g} is too large for the scale {scale}"
        )
    return np.floor(values * scale).astype(np.int64).transpose(1, 0, 2)


def _build_block_trees(
    vectors: DataFrame, keep: Sequence[str], parts: int, scale: int
) -> DataFrame:
    """Return one row per block, with its pass-through columns (``kept``) and a ball tree per subspace (``trees``)."""
    rows = vectors.select(F.struct(*keep).alias("kept"), "embedding")

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_rows = max(BLOCK_VALUES // len(batch["embedding"][0]), 1)
            for block in (
                batch.slice(start, block_rows)
                for start in range(0, len(batch), block_rows)
            ):
                trees = [
                    build_tree(part).to_bytes()
                    for part in _split_into_subvectors(block["embedding"], parts, scale)
                ]
                yield pa.record_batch(
                    {"kept": to_lists(block["kept"], [0, len(block)]), "trees": [trees]}
                )

    return map_batches(
        rows,
        build_blocks,
        rows.selectExpr("array(kept) AS kept", "array(binary(NULL)) AS trees").schema,
    )


def _deserialize_trees(block: pa.ListScalar) -> Iterator[BallTree]:
    return (BallTree.from_bytes(tree.as_buffer()) for tree in block)


def _update_centroids(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, setting each centroid to its cluster's floored mean. Empty clusters are unchanged."""
    parts, num_centroids, subvector_dim = entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, num_centroids, subvector_dim + 1), np.int64)
        for batch in batches:
            for block in batch["trees"]:
                totals += list(map(entry_totals, _deserialize_trees(block), entries))
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partial_sums = map_batches(
        blocks.select("trees"), compute_partial_sums, "cell long, total long"
    )
    summed = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    sums, counts = np.split(
        summed["total"].to_numpy().reshape(parts, num_centroids, subvector_dim + 1),
        [subvector_dim],
        axis=2,
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), entries)


def _assign_codes(blocks: DataFrame, entries: np.ndarray) -> DataFrame:
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for passthrough, block in zip(batch["kept"], batch["trees"]):
                nearest, errors = zip(
                    *map(nearest_entries, _deserialize_trees(block), entries)
                )
                codes = to_bytes(
                    np.column_stack(nearest).astype(np.uint8),
                    np.arange(len(passthrough) + 1) * len(entries),
                )
                yield pa.record_batch(
                    {"kept": passthrough.values, "code": codes, "error": sum(errors)}
                )

    schema = blocks.selectExpr(
        "kept[0] AS kept", "binary(NULL) AS code", "bigint(NULL) AS error"
    ).schema
    return map_batches(blocks, encode_blocks, schema).select("kept.*", "code", "error")
