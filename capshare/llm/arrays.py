"""Helpers for working with Arrow batches and ragged arrays inside Spark tasks.

A ragged array is a flat array of values with ``bounds``: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate amount of text a task processes at once, unless a single text is longer. Its arrays use about 20x this.
SLICE_BYTES = 4 << 20


def slices_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``limit``."""
    slice_ids = prefix_sums(sizes)[:-1] // limit
    return (slice(start, stop) for start, stop in pairwise(run_bounds(slice_ids)))


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds a bounded number of bytes in its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices_by_size(byte_lengths(batch["text"]), limit)
        )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def prefix_sums(sizes: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero, i.e. the bounds of lists with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair ``(i, j)`` with ``j < sizes[i]``, in order, as two arrays."""
    bounds = prefix_sums(sizes)
    list_idx = owners(bounds)
    return list_idx, np.arange(bounds[-1]) - bounds[list_idx]


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list in a ragged array of integers or booleans."""
    return np.diff(prefix_sums(values)[bounds])


def take_lists(
    values: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists at ``indices`` as a new ragged array."""
    return from_lists(pa.LargeListArray.from_arrays(bounds, values).take(indices))


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(zero_copy_only=False), list_bounds(lists)


def list_bounds(lists: pa.Array) -> np.ndarray:
    return prefix_sums(lists.value_lengths().fill_null(0).to_numpy())


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_maps(keys: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.MapArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(keys), pa.array(values)
    )


def from_bytes(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a ragged numeric array. Nulls become empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_bytes(
    values: np.ndarray, bounds: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Pack a ragged array into a binary or string column, which Spark transfers much faster than an array column."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type,
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(np.ascontiguousarray(values))],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a ragged array of Unicode code points. Nulls become empty lists."""
    text = from_bytes(strings, np.uint8)[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), "<i4"), prefix_sums(
        pc.utf8_length(strings).fill_null(0).to_numpy()
    )


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values[:-1], targets)
    return np.where(sorted_values[indices] == targets, indices, -1)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the integer values for each key."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    return keys[order[bounds[:-1]]], list_sums(values[order], bounds)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with one more value."""
    mixed = (hashes + values) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
