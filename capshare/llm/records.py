"""Process partitions record by record, as file formats require, while transferring rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from capshare.llm.arrays import SLICE_BYTES
from capshare.llm.budget import Batches, map_batches
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

_ROWS_AT_ONCE, _ROW_OVERHEAD_BYTES = 256, 256


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_AT_ONCE).columns
                )
            )


def map_records(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function that consumes and yields tuples to each partition."""
    return map_batches(df, to_batch_mapper(function, schema), schema)


def to_batch_mapper(
    function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> Callable[[Batches], Batches]:
    """Wrap a tuple generator function as an Arrow batch mapper that buffers output into batches of bounded size."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for record in function(iter_rows(batches)):
            buffer.append(record)
            buffered_bytes += _ROW_OVERHEAD_BYTES + sum(
                len(value) for value in record if isinstance(value, (bytes, str))
            )
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))

    return map_partition
