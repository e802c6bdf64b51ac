"""A size-capped Bloom filter that lets tasks drop n-grams that cannot match before a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.llm.arrays import extend_hashes
from capshare.llm.terms import hash_ngrams
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A table has at most 2**22 64-bit buckets (32 MB). The high bits of a hash select its bucket.
_MAX_BUCKET_BITS = 22
# Each hash sets three bits in its bucket, indexed by the six hash bits starting at each of these offsets.
_PROBE_SHIFTS = (0, 6, 12)


def broadcast_hash_buckets(
    df: DataFrame, agg_expr: str, target_buckets: int
) -> Broadcast[np.ndarray]:
    """Aggregate rows by ``hash`` into roughly ``target_buckets`` buckets, up to the cap, and broadcast the result."""
    bucket_bits = min(target_buckets.bit_length() + 1, _MAX_BUCKET_BITS)
    grouped = df.groupBy(F.shiftrightunsigned("hash", 64 - bucket_bits).alias("cell"))
    aggregates = grouped.agg(F.expr(agg_expr).alias("value")).toArrow()
    buckets = np.zeros(1 << bucket_bits, np.int64)
    buckets[aggregates["cell"].to_numpy()] = aggregates["value"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(buckets.view(np.uint64))


def lookup_buckets(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return buckets.take((hashes >> 65 - len(buckets).bit_length()).view(np.int64))


def build_bloom_filter(hashes: DataFrame, expected_count: int) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter on ``hash``. It has occasional false positives, so hits must still be joined."""
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    return broadcast_hash_buckets(hashes, f"bit_or({bitmask_expr})", expected_count)


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    buckets = lookup_buckets(bloom_filter, hashes)
    indices = np.flatnonzero(buckets)
    for shift in _PROBE_SHIFTS:
        indices = indices[buckets[indices] >> (hashes[indices] >> shift & 63) & 1 == 1]
    return indices


def filter_ngrams(
    bloom_filter: np.ndarray,
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    lengths: range,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each length with the text indices, positions and hashes of the n-grams that pass the filter.

    All n-grams of the given ``lengths`` are probed. Longer ones are probed only while their prefixes keep passing.
    """
    length = lengths.start
    positions = np.empty(0, np.int64)
    while length in lengths or len(positions):
        if length in lengths:
            hashes = hash_ngrams(word_hashes, length)
            positions = probe_bloom_filter(bloom_filter, hashes)
            text_indices = np.searchsorted(offsets, positions, side="right") - 1
            hashes = hashes[positions]
        else:
            hashes = extend_hashes(
                hashes, word_hashes.take(positions + length - 1, mode="clip")
            )
        hits = probe_bloom_filter(bloom_filter, hashes)
        hits = hits[positions[hits] + length <= offsets[text_indices[hits] + 1]]
        text_indices = text_indices[hits]
        positions = positions[hits]
        hashes = hashes[hits]
        yield length, text_indices, positions, hashes
        length += 1
