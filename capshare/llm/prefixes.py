"""Prefix filtering: find the few shingles of each set that serve as join keys for candidate pairs.

Sort every set's shingles in one global order, rarest in the corpus first. Two sets with 75% similarity must share a
shingle in the first quarter of each. Shingles unique to one set cannot match, so a typical text, in which more than a
quarter are unique, has an empty prefix. Boilerplate sorts last, so it generates no candidate pairs.

Counting frequencies requires shuffling all shingles. They are sent as 32-bit tokens, packed into shuffle blocks
(``parcels``) by input batch and bucket. Token collisions add false candidates, which cost time but never lose a pair.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from capshare.llm.arrays import (
    extend_hashes,
    from_bytes,
    run_bounds,
    text_slices,
    to_bytes,
)
from capshare.llm.budget import Batches, map_groups, slice_bytes
from capshare.llm.in_place import map_joined
from capshare.llm.shingles import EXPANSION, shingle_sets
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

SHINGLES_PER_BUCKET = 1_500_000

# A shuffle block holds document ids, their set sizes, each document's value count in the block, and the values.
_SHUFFLE_BLOCK_SCHEMA = "bucket int, is_common boolean, docs binary, sizes binary, counts binary, values binary"
_PREFIX_SCHEMA = (
    "doc_id long, size long, anchor long, fringe long, key long, reach long"
)
# A shingle's sort key packs, from high bits to low: frequency level, bucket and token.
_LEVEL_SHIFT, _COMMON_LEVELS = 56, 64


def find_prefixes(
    texts: DataFrame,
    duplicates: DataFrame,
    total_shingles: int,
    common: pa.Table,
    words_per_shingle: int,
    percent: int,
) -> DataFrame:
    """Return one row per ``doc_id`` and shared prefix ``key``. The result and ``total_shingles`` omit ``duplicates``.

    ``reach`` is the maximum size of a similar set whose first shared key is this one. ``size`` is the set's own size,
    and ``anchor`` is a key that is likely to be the same for its near duplicates. ``fringe`` is the number of its
    shingles that are rarer than the anchor, and is lowest for the original of a near-duplicate cluster.

    ``common`` holds the ``frequency`` of each ``shingle`` frequent enough to skew its bucket. These are not recounted;
    they sort last and are partitioned by document instead.
    """
    spark = texts.sparkSession
    buckets = max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    common_tokens = _frequency_level(common["frequency"].to_numpy()) << 24 | np.arange(
        len(common)
    )
    common_bc = spark.sparkContext.broadcast(
        (common["shingle"].combine_chunks(), common_tokens.astype(np.uint32))
    )

    def emit_blocks(batches: Batches) -> Batches:
        for batch in text_slices(batches, slice_bytes(EXPANSION)):
            sets = shingle_sets(batch["text"], words_per_shingle)
            sizes = np.array([len(shingle_set) for shingle_set in sets], np.int32)
            hashes = np.concatenate(sets)
            doc_lists = _DocumentLists(batch["doc_id"].to_numpy(), sizes, sizes)
            common_idx = (
                pc.index_in(hashes, common_bc.value[0]).fill_null(-1).to_numpy()
            )
            is_rare = common_idx < 0
            is_common = common_idx >= 0
            yield doc_lists.pack(
                is_rare,
                hashes[is_rare].astype(np.uint32),
                (hashes[is_rare] >> 32).astype(np.uint32) % buckets,
            )
            yield doc_lists.send_home(
                is_common,
                common_bc.value[1][common_idx[is_common]],
                buckets,
                common=True,
            )

    def group_by_bucket(parcels: DataFrame) -> GroupedData:
        return parcels.repartitionById(buckets, F.col("bucket")).groupBy("bucket")

    blocks = map_joined(
        texts, duplicates, ["doc_id"], "anti", emit_blocks, _SHUFFLE_BLOCK_SCHEMA
    )
    shared_shingles = map_groups(
        group_by_bucket(blocks),
        partial(_emit_shared_shingles, buckets=buckets),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    return map_groups(
        group_by_bucket(shared_shingles),
        partial(_extract_prefixes, percent=percent),
        _PREFIX_SCHEMA,
    )


class _DocumentLists(NamedTuple):
    """Maps a flat value array to documents: ``docs[i]`` has set size ``sizes[i]`` and the next ``counts[i]`` values."""

    docs: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpack(
        cls, parcels: pa.Table, value_dtype: type
    ) -> tuple[_DocumentLists, np.ndarray]:
        dtypes = {
            "docs": np.int64,
            "sizes": np.int32,
            "counts": np.int32,
            "values": value_dtype,
        }
        *fields, values = (
            from_bytes(parcels[name], dtype)[0] for name, dtype in dtypes.items()
        )
        return cls(*fields), values

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.docs), dtype=np.int32), self.counts)

    def pack(
        self,
        mask: np.ndarray,
        values: np.ndarray,
        bucket_ids: np.ndarray,
        common: bool = False,
    ) -> pa.RecordBatch:
        """Pack ``values``, one for each position selected by ``mask``, into one shuffle block per bucket."""
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))),
            kind="stable",
        )
        bucket_ids = bucket_ids[order]
        doc_idx = self.owners()[mask][order]
        block_bounds = run_bounds(bucket_ids)
        is_run_start = np.zeros(len(doc_idx) + 1, bool)
        is_run_start[block_bounds] = is_run_start[run_bounds(doc_idx)] = True
        run_starts = np.flatnonzero(is_run_start)
        doc_bounds = np.searchsorted(run_starts, block_bounds)
        doc_idx = doc_idx[run_starts[:-1]]
        return pa.record_batch(
            {
                "bucket": bucket_ids[block_bounds[:-1]].astype(np.int32),
                "is_common": np.full(len(block_bounds) - 1, common),
                "docs": to_bytes(self.docs[doc_idx], doc_bounds),
                "sizes": to_bytes(self.sizes[doc_idx], doc_bounds),
                "counts": to_bytes(np.diff(run_starts).astype(np.int32), doc_bounds),
                "values": to_bytes(values[order], block_bounds),
            }
        )

    def send_home(
        self, mask: np.ndarray, values: np.ndarray, buckets: int, common: bool = False
    ) -> pa.RecordBatch:
        """Pack ``values`` hash-partitioned by document id, so that all of a document's values reach the same bucket."""
        doc_buckets = (
            extend_hashes(np.uint64(0), self.docs.view(np.uint64)) % buckets
        ).astype(np.int32)
        return self.pack(
            mask, values, np.repeat(doc_buckets, self.counts)[mask], common
        )


def _frequency_level(frequency: np.ndarray) -> np.ndarray:
    return np.log2(frequency).astype(np.int64)


def _emit_shared_shingles(parcels: pa.Table, buckets: int) -> pa.Table:
    doc_lists, tokens = _DocumentLists.unpack(
        parcels.filter(pc.invert(parcels["is_common"])), np.uint32
    )
    levels = _token_frequency_levels(tokens)
    is_shared = levels > 0
    keys = (
        levels[is_shared].astype(np.int64) << _LEVEL_SHIFT
        | parcels["bucket"][0].as_py() << 32
        | tokens[is_shared]
    )
    shared_blocks = doc_lists.send_home(is_shared, keys, buckets)

    doc_lists, tokens = _DocumentLists.unpack(
        parcels.filter(parcels["is_common"]), np.uint32
    )
    keys = _COMMON_LEVELS + (tokens >> 24).astype(np.int64) << _LEVEL_SHIFT | tokens
    return pa.Table.from_batches(
        [shared_blocks, doc_lists.send_home(np.ones(len(keys), bool), keys, buckets)]
    )


def _token_frequency_levels(tokens: np.ndarray) -> np.ndarray:
    """Return each token's frequency level. Sorting with the index packed into the low bits is faster than ranking."""
    packed = tokens.astype(np.int64) << 31 | np.arange(len(tokens), dtype=np.int32)
    packed.sort()
    is_repeat = np.pad(packed[1:] ^ packed[:-1] < 1 << 31, 1)[: len(tokens) + 1]
    packed = packed[is_repeat[1:] | is_repeat[:-1]]
    frequency = np.diff(run_bounds(packed >> 31))
    levels = np.zeros(len(tokens), np.int8)
    levels[packed % (1 << 31)] = np.repeat(_frequency_level(frequency), frequency)
    return levels


def _extract_prefixes(parcels: pa.Table, percent: int) -> pa.Table:
    doc_lists, keys = _DocumentLists.unpack(parcels, np.int64)
    doc_ids, first_idx, doc_idx = np.unique(
        doc_lists.docs, return_index=True, return_inverse=True
    )
    sizes = doc_lists.sizes[first_idx].astype(np.int64)
    # Most sets share too few shingles to have a prefix, so drop them before sorting.
    doc_idx, is_candidate = (
        doc_idx[doc_lists.owners()],
        100 * np.bincount(doc_idx, doc_lists.counts) >= percent * sizes,
    )
    doc_idx, keys = doc_idx[is_candidate[doc_idx]], keys[is_candidate[doc_idx]]
    order = np.lexsort((keys, doc_idx))
    doc_idx, keys = doc_idx[order], keys[order]

    bounds = np.searchsorted(doc_idx, np.arange(len(doc_ids) + 1))
    # The suffix from a key to the end of its set is an upper bound on any overlap that starts at that key.
    suffix_lengths = bounds[doc_idx + 1] - np.arange(len(keys))
    # Most shingles of a near duplicate have a frequency equal to its cluster size. The first of these is their MinHash.
    level_bounds = run_bounds(doc_idx << 8 | keys >> _LEVEL_SHIFT)
    anchor_idx = level_bounds[
        np.searchsorted(level_bounds, (bounds[:-1] + bounds[1:]) // 2, side="right") - 1
    ]
    prefix_idx = np.flatnonzero(100 * suffix_lengths >= percent * sizes[doc_idx])
    doc_idx = doc_idx[prefix_idx]
    return pa.table(
        {
            "doc_id": doc_ids[doc_idx],
            "size": sizes[doc_idx],
            "anchor": keys[anchor_idx[doc_idx]],
            "fringe": (sizes - bounds[1:] + anchor_idx)[doc_idx],
            "key": keys[prefix_idx],
            "reach": suffix_lengths[prefix_idx] * (100 + percent) // percent
            - sizes[doc_idx],
        }
    )
