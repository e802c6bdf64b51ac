"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length, into full-length pieces and a remainder. The pieces are
randomly partitioned into groups of bounded size, and each group is packed independently: longest piece first, each
into the first sequence with enough capacity. A tournament tree finds that sequence in logarithmic time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.arrays import (
    ragged_indices,
    from_bytes,
    text_slices,
    to_bytes,
    to_lists,
)
from capshare.llm.budget import map_batches, map_groups, slice_bytes
from capshare.llm.tables import read_documents
from capshare.llm.tokenizer import BYTE_BPE, get_encoder, load_tokenizer
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

SEQUENCE_LENGTH = 1024
# Bytes of input text per group. This gives a few thousand pieces, enough to fill nearly every sequence.
GROUP_BYTES = 8 << 20

# Bytes of array memory per byte of tokenised text.
_EXPANSION = 32


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum over its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._first_leaf)

    def put(self, size: int) -> tuple[int, int]:
        """Insert an item into the first bin it fits in. Return the bin index and the item's offset in that bin."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset in that bin. Items of equal size are packed in input order."""
    order = np.argsort(-sizes, kind="stable")
    tree = TournamentTree(len(sizes), capacity)
    placements = np.array(
        [tree.put(size) for size in sizes[order].tolist()], np.int64
    ).reshape(-1, 2)
    return tuple(placements[np.argsort(order)].T)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str = BYTE_BPE,
    length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and pack the tokens into sequences, returning one row per piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, stored in ``ids`` as
    little-endian 32-bit integers. It is placed at ``offset`` in sequence ``sequence_id``, whose pieces are contiguous.
    A null text is treated as empty and yields only the EOS token. Rows with null or duplicate ids are all packed, other
    columns are ignored, and empty input returns an empty result. Pieces of equal length are packed in a seeded random
    order. Texts are never truncated, and tokenising one takes about 20 times its size in memory.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_file)
    token_dtype = np.min_scalar_type(max(get_encoder(tokenizer).size - 1, eos_id))
    # Include a fixed overhead per row, however short its text is.
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 64)).first()[0] or 1
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_counts = Counter()
        for batch in text_slices(batches, slice_bytes(_EXPANSION)):
            ids, bounds = get_encoder(tokenizer).encode(batch["text"])
            ids = np.insert(ids.astype(token_dtype), bounds[1:], eos_id)
            bounds = bounds + np.arange(len(bounds))
            yield _split_into_pieces(batch["doc_id"], ids, bounds, length, seen_counts)

    def pack_group(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("luck")
        ids, bounds = from_bytes(pieces["ids"], token_dtype)
        bins, offsets = first_fit_decreasing(np.diff(bounds), length)
        return pa.table(
            {
                **{name: pieces[name] for name in ("doc_id", "start", "doc_tokens")},
                "length": np.diff(bounds),
                "sequence_id": pieces["group"][0].as_py() << 32 | bins,
                "offset": offsets,
                "ids": to_bytes(ids.astype("<u4"), bounds),
            }
        )

    base_schema = "doc_id long, start long, doc_tokens long"
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    num_groups = math.ceil(total_bytes / group_bytes)
    pieces = map_batches(
        texts, tokenize_and_split, f"{base_schema}, identity long, ids binary"
    )
    hashed = pieces.withColumn("luck", F.xxhash64(F.lit(seed), "identity", "start"))
    # Use one partition per group, so that the data per task does not grow with the corpus.
    partitioned = hashed.withColumn(
        "group", F.pmod("luck", F.lit(num_groups)).cast("int")
    ).repartitionById(num_groups, F.col("group"))
    return map_groups(
        partitioned.groupBy("group"),
        pack_group,
        f"{base_schema}, length long, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``input_ids`` and the ``piece_lengths`` for per-document attention masks.

    A sequence is padded to ``length`` unless its size is a power of two, in which case it can be batched as is.
    """

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = from_bytes(batch["ids"], "<u4")
            sizes = np.diff(bounds)
            pad_lengths = np.where(np.bitwise_count(sizes) == 1, 0, length - sizes)
            padded = np.insert(
                ids.astype(np.int32), np.repeat(bounds[1:], pad_lengths), pad_id
            )
            yield batch.set_column(
                2,
                "input_ids",
                to_lists(padded, np.append(0, np.cumsum(sizes + pad_lengths))),
            )

    sorted_pieces = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, length, ids))) AS all")
    )
    concat_expr = (
        "aggregate(all.ids, X'', (earlier, ids) -> concat(earlier, ids)) AS ids"
    )
    return sorted_pieces.selectExpr(
        "sequence_id", "all.length AS piece_lengths", concat_expr
    ).mapInArrow(
        pad_sequences,
        "sequence_id long, piece_lengths array<long>, input_ids array<int>",
    )


def with_crc32(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's token ids, so that readers can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str = BYTE_BPE,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position, with a checksum instead of its token ids."""
    return with_crc32(
        pack_documents(read_documents(spark, data_dir), tokenizer_file, length)
    ).drop("ids")


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    bounds: np.ndarray,
    length: int,
    seen_counts: Counter,
) -> pa.RecordBatch:
    """Split documents into pieces. Duplicate rows are salted by occurrence number to spread them across groups."""
    salted_hashes = []
    for doc_id, (start, stop) in zip(doc_ids.to_pylist(), pairwise(bounds)):
        row_hash = xxhash.xxh3_64_intdigest(ids[start:stop], (doc_id or 0) % 2**64) >> 2
        seen_counts[row_hash] += 1
        salted_hashes.append(row_hash + seen_counts[row_hash])
    sizes = np.diff(bounds)
    doc_idx, piece_idx = ragged_indices(-(-sizes // length))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": piece_idx * length,
            "doc_tokens": sizes[doc_idx],
            "identity": np.array(salted_hashes)[doc_idx],
            "ids": to_bytes(
                ids, np.append(bounds[doc_idx] + piece_idx * length, len(ids))
            ),
        }
    )
