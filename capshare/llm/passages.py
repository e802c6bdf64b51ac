"""Split texts into passages and extract a fixed-length feature vector for each passage.

The features need no vocabulary and work for any script: byte-class bigrams, word lengths, repetition rates and a
hashed bag of words. Each feature is the square root of a proportion, which stabilizes the variance across rare and
frequent events, and is quantized to one byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from capshare.llm.arrays import (
    ragged_indices,
    extend_hashes,
    from_bytes,
    owners,
    prefix_sums,
    to_bytes,
)
from capshare.llm.terms import hash_terms, split_on_spaces
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

PASSAGE_BYTES = 512

# Unlisted bytes are symbols. The last three classes are UTF-8: 2-byte leads, 3- or 4-byte leads, and continuations.
_BYTE_CLASSES = (
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    range(0xC0, 0xE0),
    range(0xE0, 0x100),
    range(0x80, 0xC0),
)
_LONGEST_WORD, _WORD_BUCKETS = 16, 128
# Repetition is measured for word n-grams up to this length.
_MAX_RUN_LENGTH = 3
NUM_FEATURES = (
    (len(_BYTE_CLASSES) + 1) ** 2 + _LONGEST_WORD + _WORD_BUCKETS + _MAX_RUN_LENGTH + 2
)

# Number of bytes to search ahead of a split point for whitespace.
_SPLIT_SEARCH_WINDOW = 32


def split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Losslessly split texts into similarly sized passages, with per-text bounds. A null or empty text yields one."""
    data, bounds = from_bytes(texts, np.uint8)
    sizes = np.diff(bounds)
    counts = np.maximum((sizes + PASSAGE_BYTES // 2) // PASSAGE_BYTES, 1)
    text_idx, passage_idx = ragged_indices(counts)
    starts = bounds[text_idx] + passage_idx * sizes[text_idx] // counts[text_idx]
    lookahead = data[starts[passage_idx > 0, None] + np.arange(_SPLIT_SEARCH_WINDOW)]
    starts[passage_idx > 0] += (
        2 * (lookahead <= ord(" ")) + (lookahead & 0xC0 != 0x80)
    ).argmax(axis=1)
    return to_bytes(data, np.append(starts, len(data)), pa.string()), prefix_sums(
        counts
    )


def extract_features(passages: pa.Array) -> np.ndarray:
    """Return a feature vector of ``NUM_FEATURES`` bytes for each passage, independent of the other passages."""
    data, bounds = from_bytes(passages, np.uint8)
    length_ratio = np.minimum(np.diff(bounds) / PASSAGE_BYTES, 1)
    proportions = np.column_stack(
        [_byte_bigram_features(data, bounds), _word_features(passages), length_ratio]
    )
    return np.rint(255 * np.sqrt(proportions)).astype(np.uint8)


def _byte_bigram_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the relative frequency of each byte-class bigram, treating each passage as preceded by a space."""
    class_lookup = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES):
        class_lookup[list(byte_values)] = class_id
    classes = class_lookup.take(data)
    prev_classes = np.append(np.uint8(0), classes)
    prev_classes[bounds] = class_lookup[ord(" ")]
    return _normalized_histograms(
        prev_classes[:-1] * (len(_BYTE_CLASSES) + 1) + classes,
        bounds,
        (len(_BYTE_CLASSES) + 1) ** 2,
    )


def _word_features(passages: pa.Array) -> np.ndarray:
    words = split_on_spaces(passages)
    lengths = np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _LONGEST_WORD) - 1
    hashes = hash_terms(pc.ascii_trim(pc.utf8_lower(words.vocabulary), ".,;:!?'\"()"))
    buckets = (hashes % _WORD_BUCKETS).astype(np.uint8)
    return np.column_stack(
        [
            _normalized_histograms(lengths[words.codes], words.bounds, _LONGEST_WORD),
            _normalized_histograms(buckets[words.codes], words.bounds, _WORD_BUCKETS),
            _repetition_features(hashes[words.codes], words.bounds),
        ]
    )


def _repetition_features(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute each passage's rate of consecutive duplicate words, and of duplicate n-grams of each length."""
    passage_idx = owners(bounds)
    num_passages = len(bounds) - 1
    repeats = [
        passage_idx[1:][
            (word_hashes[1:] == word_hashes[:-1])
            & (passage_idx[1:] == passage_idx[:-1])
        ]
    ]
    ngram_hashes = np.zeros(len(word_hashes), np.uint64)
    shift = 63 - num_passages.bit_length()
    for offset in range(_MAX_RUN_LENGTH):
        end_passage = passage_idx[offset:]
        ngram_hashes = extend_hashes(
            ngram_hashes[: len(end_passage)], word_hashes[offset:]
        )
        keys = np.sort(
            (end_passage << shift | (ngram_hashes >> (64 - shift)).view(np.int64))[
                end_passage == passage_idx[: len(end_passage)]
            ]
        )
        repeats.append(keys[1:][keys[1:] == keys[:-1]] >> shift)
    sizes = np.maximum(np.diff(bounds), 1)
    return np.column_stack(
        [np.bincount(indices, minlength=num_passages) / sizes for indices in repeats]
    )


def _normalized_histograms(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Compute a normalized histogram with ``width`` bins for each list of a ragged array."""
    sizes = np.diff(bounds)
    flat_bins = np.repeat(np.arange(len(sizes)) * width, sizes)
    flat_bins += values
    return (
        np.bincount(flat_bins, minlength=len(sizes) * width).reshape(-1, width)
        / np.maximum(sizes, 1)[:, None]
    )
