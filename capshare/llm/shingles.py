"""Build shingle sets and compare two tiles of them by exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from capshare.llm.arrays import (
    find_sorted,
    list_sums,
    owners,
    prefix_sums,
    sorted_distinct,
)
from capshare.llm.terms import hash_ngrams, hash_terms, split_on_spaces
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Bytes of array memory per byte of shingled text.
EXPANSION = 32


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Short non-empty texts are padded to one shingle."""
    words = split_on_spaces(pc.ascii_lower(texts))
    sizes = np.diff(words.bounds)
    padding = np.maximum(words_per_shingle - sizes, 0) * (sizes > 0)
    hashes = np.insert(
        hash_terms(words.vocabulary)[words.codes],
        np.repeat(words.bounds[1:], padding),
        0,
    )
    ngrams = hash_ngrams(hashes, words_per_shingle).view(np.int64)
    counts = np.maximum(sizes + padding - words_per_shingle + 1, 0)
    return [
        sorted_distinct(ngrams[start : start + count])
        for start, count in zip(prefix_sums(sizes + padding), counts)
    ]


def similar_pairs(
    left: list[np.ndarray],
    right: list[np.ndarray] | None,
    percent: int,
    known_components: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return the index pairs whose Jaccard similarity is at least ``percent``. Self-join ``left`` if ``right`` is None.

    Each set is hashed into a bitmap. A bit set in only one of two bitmaps implies a shingle in only one of the sets,
    so the Hamming distance gives an upper bound on the overlap (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    Only the candidate pairs that pass this filter are intersected.

    ``known_components`` holds the connected component ids of the left sets, then the right sets. If given, sets already
    connected through these or through earlier pairs are skipped, which yields fewer pairs but the same components.
    """
    is_self_join, right = right is None, right or left
    left_sizes, right_sizes = (
        np.array([len(shingles) for shingles in sets]) for sets in (left, right)
    )
    size_sums = left_sizes[:, None] + right_sizes
    min_overlap = -(-percent * size_sums // (100 + percent))
    is_candidate = min_overlap <= np.minimum(left_sizes[:, None], right_sizes)
    if is_self_join:
        is_candidate = np.triu(is_candidate, 1)

    num_bits = 64 << int(max(left_sizes.max(), right_sizes.max()) // 16).bit_length()
    left_bitmaps = _bitmaps(left, num_bits)
    right_bitmaps = left_bitmaps if is_self_join else _bitmaps(right, num_bits)
    components = (
        np.arange(len(left) + len(right) * (not is_self_join))
        if known_components is None
        else known_components.copy()
    )
    is_similar = np.zeros_like(is_candidate)
    right_components = components[-len(right) :]

    def verify_candidates(row: int, candidates: np.ndarray) -> None:
        if len(
            candidates := candidates[right_components[candidates] != components[row]]
        ):
            is_shared = (
                find_sorted(
                    left[row],
                    np.concatenate([right[candidate] for candidate in candidates]),
                )
                >= 0
            )
            is_similar[row, candidates] = (
                list_sums(is_shared, prefix_sums(right_sizes[candidates]))
                >= min_overlap[row, candidates]
            )
            if known_components is not None:
                should_merge = np.zeros(len(components), bool)
                should_merge[right_components[is_similar[row]]] = True
                components[should_merge[components]] = components[row]

    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(
            is_candidate[row] & (right_components != components[row])
        )
        hamming_distances = np.bitwise_count(
            left_bitmaps[row] ^ right_bitmaps[candidates]
        ).sum(axis=1, dtype=np.int64)
        margins = (size_sums[row, candidates] - hamming_distances) // 2 - min_overlap[
            row, candidates
        ]
        candidates = candidates[np.argsort(-margins)][: np.count_nonzero(margins >= 0)]
        # Verify the most likely candidate first: if it matches, the rest of its component can be skipped.
        verify_candidates(row, candidates[:1])
        verify_candidates(row, candidates[1:])
    return np.nonzero(is_similar)


def _bitmaps(sets: list[np.ndarray], num_bits: int) -> np.ndarray:
    bits = np.zeros((len(sets), num_bits), bool)
    bits[
        owners(prefix_sums([len(shingles) for shingles in sets])),
        np.concatenate(sets) & num_bits - 1,
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64)
