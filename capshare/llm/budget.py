"""A memory budget for each Python worker.

Workers run outside the executor's heap, so Spark does not track their memory. An executor has several per core and
reuses them across tasks, so by default each would retain its peak memory usage. Three rules prevent that:

1. Workers receive rows in Arrow batches of at most ``BATCH_BYTES``.
2. Each operator declares its *expansion factor*, the bytes of array memory it needs per byte of text, and receives
   slices sized to keep those arrays within ``WORKER_BYTES``. Only a single text longer than a slice can exceed that.
3. When a task ends, a worker using more than ``RESTING_BYTES`` releases its free memory to the operating system.
   Smaller workers keep it for the next task, since allocating new pages is slow, especially in virtual machines.

These rules do not affect results.
"""

from __future__ import annotations

import ctypes
import mmap
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capshare.llm.arrays import byte_lengths, slices_by_size, text_slices
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

BATCH_BYTES = 4 << 20
WORKER_BYTES = 64 << 20
RESTING_BYTES = 192 << 20
# Enough for a few arrays with one element per input byte.
DEFAULT_EXPANSION = 16

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def slice_bytes(expansion: int) -> int:
    return WORKER_BYTES // expansion


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` within the memory budget. ``func`` is responsible for slicing its input."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    _configure_batch_limit(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    expansion: int = DEFAULT_EXPANSION,
) -> DataFrame:
    """Slice the rows by the size of their ``text`` column and map each slice to a result batch."""
    return map_batches(
        rows,
        lambda batches: map(func, text_slices(batches, slice_bytes(expansion))),
        schema,
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` within the memory budget. The caller must bound the size of each group."""

    def process_group(group: pa.Table) -> pa.Table:
        result = func(group)
        release_memory()
        return result

    return groups.applyInArrow(process_group, schema)


def map_texts(
    texts: Column | str,
    func: Callable[[pa.Array], pa.Array],
    kind: str,
    expansion: int = DEFAULT_EXPANSION,
) -> Column:
    """Apply ``func`` to a text column in slices, returning one value of Spark type ``kind`` per text."""

    @F.arrow_udf(kind)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slices = slices_by_size(byte_lengths(batch), slice_bytes(expansion))
            yield pa.concat_arrays([func(batch[row_slice]) for row_slice in slices])
        release_memory()

    _configure_batch_limit(SparkSession.active())
    return process_texts(texts)


def release_memory() -> None:
    """Release freed memory to the OS if usage exceeds ``RESTING_BYTES``. The Arrow and libc allocators both retain it."""
    if sys.platform == "linux" and get_anonymous_rss_bytes() > RESTING_BYTES:
        pa.default_memory_pool().release_unused()
        if get_anonymous_rss_bytes() > RESTING_BYTES and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)


def get_anonymous_rss_bytes() -> int:
    """Return this process's resident set size, excluding file-backed pages. Linux only."""
    _, resident, shared, *_ = map(int, Path("/proc/self/statm").read_text().split())
    return (resident - shared) * mmap.PAGESIZE


def _configure_batch_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if it is unset. Spark reads it at execution time, so it must remain set."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
