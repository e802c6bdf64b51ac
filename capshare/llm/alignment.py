"""Vectorised Smith-Waterman alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np

from capshare.llm.arrays import ragged_indices, prefix_sums, slices_by_size, take_lists
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

MATCH, MISMATCH, GAP = 2, 1, 1
# An alignment with a positive score spans less than this multiple of the item's length, including insertions.
MAX_MATCH_LENGTH_RATIO = 1 + -(-MATCH // GAP)

# Align passages in slices of about this many words so that each slice fits in the CPU cache.
_WORDS_PER_SLICE = 1 << 14


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end positions in the passage."""
    score, start, end = align_pairs(
        item, np.array([0, len(item)]), passage, np.array([0, len(passage)])
    )
    return score.item(), start.item(), end.item()


def align_pairs(
    items: np.ndarray,
    item_offsets: np.ndarray,
    passages: np.ndarray,
    passage_offsets: np.ndarray,
) -> np.ndarray:
    """Compute ``smith_waterman`` for each pair of lists in two ragged arrays. Return rows of scores, starts and ends."""
    longest_first = np.argsort(-np.diff(item_offsets))
    alignments = np.empty((3, len(longest_first)), np.int64)
    for batch in slices_by_size(
        np.diff(passage_offsets)[longest_first] + 1, _WORDS_PER_SLICE
    ):
        pairs = longest_first[batch]
        alignments[:, pairs] = _align_slice(
            *take_lists(items, item_offsets, pairs),
            *take_lists(passages, passage_offsets, pairs),
        )
    return alignments


def _align_slice(
    items: np.ndarray,
    item_offsets: np.ndarray,
    passages: np.ndarray,
    passage_offsets: np.ndarray,
) -> np.ndarray:
    """Align pairs sorted by descending item length, with their scoring matrices concatenated horizontally.

    Only one matrix row is kept. Each cell packs its score in the high bits and its alignment start in the low bits.
    """
    scale = 1 << 32
    item_lengths = np.diff(item_offsets)
    widths = np.diff(passage_offsets) + 1
    matrix_offsets, (pair_idx, col_idx) = prefix_sums(widths), ragged_indices(widths)
    words = np.insert(passages, passage_offsets[:-1], 0)
    # The penalty for crossing into the next pair's matrix exceeds any alignment score.
    gap_costs = (GAP * col_idx + (MATCH + GAP) * matrix_offsets[pair_idx]) * scale
    row, best = col_idx, col_idx.copy()
    for row_idx in range(item_lengths[0]):
        num_active = np.count_nonzero(item_lengths > row_idx)
        num_cells = matrix_offsets[num_active]
        is_match = words[:num_cells] == np.repeat(
            items[item_offsets[:num_active] + row_idx], widths[:num_active]
        )
        diagonal = row[: num_cells - 1] + (
            is_match[1:] * ((MATCH + MISMATCH) * scale) - MISMATCH * scale
        )
        row = np.maximum(col_idx[:num_cells], row[:num_cells] - GAP * scale)
        np.maximum(row[1:], diagonal, out=row[1:])
        row[matrix_offsets[:num_active]] = 0
        # Horizontal gaps: each cell scores at least as much as any cell to its left, minus the gap penalty.
        row = np.maximum.accumulate(row + gap_costs[:num_cells]) - gap_costs[:num_cells]
        np.maximum(best[:num_cells], row, out=best[:num_cells])
    score = np.maximum.reduceat(best >> 32, matrix_offsets[:-1])
    end = np.minimum.reduceat(
        np.where(best >> 32 == score[pair_idx], col_idx, scale), matrix_offsets[:-1]
    )
    return np.array([score, best[matrix_offsets[:-1] + end] % scale, end])
