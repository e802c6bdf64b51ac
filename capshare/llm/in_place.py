"""Join a narrow table to text rows without shuffling the text.

Drop lists, spans and similar tables grow with the corpus, so they cannot always be broadcast, and a regular join would
then shuffle all the text. This module shuffles only the narrow table and the join keys:

1. A key-only scan records each row's *block* (``_stretch``): its file and a range of about a thousand rows within it.
2. Those narrow rows are joined to the table, and the result is written to *side files* sorted by block.
3. Each task that scans text reads only the side-file row groups that cover its own blocks.

Blocks depend only on the files, not on how a scan is split or retried. Rows that are not read directly from Parquet
have no block, and tasks cannot access every file system; both cases fall back to a regular Spark join. A table whose
measured size is within ``spark.sql.autoBroadcastJoinThreshold`` is simply broadcast. All three strategies are
null-safe and return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from capshare.llm.budget import Batches, release_memory, map_batches
from capshare.llm.task_files import resolve_task_uri, tasks_can_reach
from capshare.operators.joins import join_null_safe, broadcast_if_small
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import create_scratch_folder

pickle_module_by_value(__name__)

# A block has 2**10 rows. Side-file rows for 2**6 consecutive blocks are colocated to reduce reads per task.
_ROW_BITS, _NEIGHBOUR_BITS = 10, 6
_ROW_GROUP_BYTES = 1 << 20


def only_listed(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to a materialized table of distinct keys, returning the matching rows unchanged."""
    return _filter_by_keys(rows, table.select(*keys), keys, "semi")


def without_listed(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` to a materialized table of distinct keys, returning the unmatched rows unchanged."""
    return _filter_by_keys(rows, table.select(*keys), keys, "anti")


def map_joined(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the ``inner``, ``left`` or ``anti`` join of ``rows`` and a materialized table.

    The Python worker that runs ``func`` also reads the side files, so each task needs only one worker.
    """
    table, side_files = _prepare_side_files(rows, table, keys)
    if side_files is None:
        return map_batches(join_null_safe(rows, table, keys, how), func, schema)
    with_address = rows.select("*", _address(rows, keys).alias("_address"))
    return map_batches(
        with_address,
        lambda batches: func(_join_batches(batches, _SideFileReader(side_files), how)),
        schema,
    )


class _SideFiles(NamedTuple):
    """The location of the side files and the columns they add to each row."""

    folder: str
    buckets: int
    columns: pa.Schema


class _SideFileReader:
    """Per-task side-file reader. Caches recent files and row groups, since subsequent rows usually need them too."""

    def __init__(self, side_files: _SideFiles) -> None:
        self._files, self._folder = FileSystem.from_uri(side_files.folder)
        if self._files.get_file_info(self._folder).type != FileType.Directory:
            raise FileNotFoundError(
                f"{side_files.folder} is not shared with this executor"
            )
        self._buckets = side_files.buckets
        self._schema = side_files.columns.append(pa.field("_tag", pa.int64()))
        self._row_groups, self._read = lru_cache(4)(self._row_groups), lru_cache(4)(
            self._read
        )

    def find(
        self, addresses: pa.StructArray
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the matching side-file rows, with the start offset and match count for each address."""
        block_ids, key_hashes = (field.to_numpy() for field in addresses.flatten())
        row_groups = {
            (file, group_idx)
            for block_id in np.unique(block_ids).tolist()
            for file, group_idx, min_block, max_block in self._row_groups(
                (block_id >> _NEIGHBOUR_BITS) % self._buckets
            )
            if min_block <= block_id <= max_block
        }
        candidates = pa.concat_tables(
            [self._schema.empty_table(), *(self._read(*group) for group in row_groups)]
        )
        matches = candidates.filter(np.isin(candidates["_tag"], key_hashes)).sort_by(
            "_tag"
        )
        starts, stops = (
            np.searchsorted(matches["_tag"], key_hashes, side)
            for side in ("left", "right")
        )
        return matches.drop_columns("_tag"), starts, stops - starts

    def _row_groups(self, bucket: int) -> list[tuple[pq.ParquetFile, int, int, int]]:
        """List a bucket's row groups with their min and max block ids."""
        file_infos = self._files.get_file_info(
            FileSelector(f"{self._folder}/_bucket={bucket}", allow_not_found=True)
        )
        files = [
            pq.ParquetFile(info.path, filesystem=self._files)
            for info in file_infos
            if info.extension == "parquet"
        ]
        row_groups = [
            (file, group_idx)
            for file in files
            for group_idx in range(file.num_row_groups)
        ]
        block_stats = (
            file.metadata.row_group(group_idx).column(0).statistics
            for file, group_idx in row_groups
        )
        return [
            (*group, stats.min, stats.max)
            for group, stats in zip(row_groups, block_stats)
        ]

    def _read(self, file: pq.ParquetFile, group_idx: int) -> pa.Table:
        return file.read_row_group(
            group_idx, self._schema.names, use_threads=False
        ).cast(self._schema)


def _prepare_side_files(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, _SideFiles | None]:
    """Write side files if needed and supported. Otherwise return the table for a Spark join, broadcast if small."""
    spark = rows.sparkSession
    maybe_broadcast = broadcast_if_small(
        table, spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    if maybe_broadcast is not table or not _is_parquet_scan(rows):
        return maybe_broadcast, None
    if not tasks_can_reach(spark, folder := create_scratch_folder(spark)):
        return table, None

    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_addresses = (
        rows.select(_address(rows, keys).alias("_address"), *keys)
        .select("_address.*", *keys)
        .distinct()
    )
    side_rows = join_null_safe(key_addresses, table, keys, "inner").drop(*keys)
    bucketed = side_rows.withColumn(
        "_bucket", F.pmod(F.shiftright("_stretch", _NEIGHBOUR_BITS), F.lit(num_buckets))
    )
    sorted_rows = bucketed.hint("rebalance", "_bucket").sortWithinPartitions(
        "_bucket", "_stretch"
    )
    sorted_rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        f"{folder}/notes", partitionBy="_bucket"
    )
    value_schema = to_arrow_schema(table.drop(*keys).schema.toNullable())
    return table, _SideFiles(
        resolve_task_uri(spark, f"{folder}/notes"), num_buckets, value_schema
    )


def _is_parquet_scan(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _address(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a struct of the row's block id and a hash that identifies its join keys within that block."""
    metadata = rows.metadataColumn("_metadata")
    block_idx = F.shiftright(metadata["row_index"], _ROW_BITS)
    block_group_hash = F.xxhash64(
        metadata["file_path"], F.shiftright(block_idx, _NEIGHBOUR_BITS)
    )
    block_id = F.shiftleft(block_group_hash, _NEIGHBOUR_BITS).bitwiseOR(
        block_idx % (1 << _NEIGHBOUR_BITS)
    )
    return F.struct(
        block_id.alias("_stretch"),
        F.xxhash64(block_id, *keys, *map(F.isnull, keys)).alias("_tag"),
    )


def _filter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    table, side_files = _prepare_side_files(rows, table, keys)
    if side_files is None:
        return join_null_safe(rows, table, keys, how)

    @F.arrow_udf("boolean")
    def has_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = _SideFileReader(side_files)
        yield from (pa.array(reader.find(addresses)[2] > 0) for addresses in batches)
        release_memory()

    # Only the addresses are sent to Python.
    return rows.where(has_match(_address(rows, keys)) == (how == "semi"))


def _join_batches(batches: Batches, reader: _SideFileReader, how: str) -> Batches:
    """Join batches to the side files. Each of a row's matches goes in a separate output batch, so no batch grows."""
    for batch in batches:
        (matches, starts, match_counts), rows = reader.find(
            batch["_address"]
        ), batch.drop_columns("_address")
        if how == "anti":
            yield rows.filter(match_counts == 0)
            continue
        output_counts = np.maximum(match_counts, how == "left")
        for match_idx in range(output_counts.max()):
            right_rows = matches.take(
                pa.array(starts + match_idx, mask=match_counts <= match_idx).filter(
                    output_counts > match_idx
                )
            )
            columns = [
                *rows.filter(output_counts > match_idx).columns,
                *(column.combine_chunks() for column in right_rows.columns),
            ]
            yield pa.record_batch(columns, rows.column_names + right_rows.column_names)
