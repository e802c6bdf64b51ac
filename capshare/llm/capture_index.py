"""A two-level index of web archive captures.

A capture's key begins with its URL in reversed-host form, ``com,example,blog)/post?a=1``, so a site's captures sort
together. The lower level stores one line per capture, sorted, in gzip blocks. The upper level is a sparse index of each
block's first key and byte range, stored in the footer of each index file. A lookup binary-searches the files and then a
file's block index, followed by range reads of only the blocks that may contain the key.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.records import map_records, iter_rows
from capshare.llm.task_files import GzipMemberReader, resolve_task_uri, new_member_file
from capshare.session import pickle_module_by_value
from capshare.sources.files import Location

pickle_module_by_value(__name__)

BLOCK_LINES = 512
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all lines with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def target_uri(url: Column | str) -> Column:
    """Make a URL header-safe: strip control characters and escape spaces. Null or empty becomes ``about:blank``."""
    sanitized = F.replace(
        F.trim(F.regexp_replace(url, r"\p{Cntrl}", "")), F.lit(" "), F.lit("%20")
    )
    return F.coalesce(F.nullif(sanitized, F.lit("")), F.lit("about:blank"))


def url_key(uri: Column | str) -> Column:
    """Build the index key for a ``target_uri``: lowercased, with the host reversed and query parameters sorted.

    The scheme, user info, fragment, leading ``www`` and default port are dropped.
    """
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)([^/?#]*)/?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        F.regexp_extract(F.lower(uri), pattern, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.array_remove(F.split(host, r"\."), "")), ","),
        F.regexp_replace(port, "^:(80|443|)$", ""),
        F.lit(")/"),
        path,
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "(?s)^(?=.)", "?"
        ),
    )


def write_index(
    entries: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index whose lines consist of ``key`` followed by ``fields``.

    Entries are range-partitioned by the whole line, so even the captures of a single URL can span multiple files.
    Each attempt writes its own manifest table and commits with a completion marker naming it, so files left by an
    interrupted attempt are never read and do not block a retry.
    """
    blocks_uri = resolve_task_uri(entries.sparkSession, f"{folder}/blocks")

    def write_file(lines: Iterator[tuple]) -> Iterator[tuple]:
        blocks = iter(lambda: list(islice(lines, block_lines)), [])
        if first_block := next(blocks, None):
            with new_member_file(blocks_uri, ".cdxj.gz") as file:
                block_index = [
                    b"%d %d %s"
                    % (
                        *file.append(
                            b"".join(key + fields + b"\n" for key, fields in block)
                        ),
                        block[0][0],
                    )
                    for block in chain([first_block], blocks)
                ]
                offset, length = file.append(b"\n".join(block_index))
            yield first_block[0][0], file.name, offset, length

    lines_df = entries.selectExpr(
        "binary(key) AS key", "binary(fields) AS fields"
    ).repartitionByRange("key", "fields")
    manifest = f"files-{uuid.uuid4().hex}"
    map_records(
        lines_df.sortWithinPartitions("key", "fields"), write_file, _RANGE_SCHEMA
    ).write.parquet(f"{folder}/{manifest}")
    Location(entries.sparkSession, f"{folder}/complete/{manifest}").create_marker()


def find_manifest_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the manifest table listing the index files, or None if there is no complete index."""
    return min(
        (
            f"{folder}/{manifest}"
            for manifest in Location(spark, f"{folder}/complete").names()
        ),
        default=None,
    )


def lookup_prefixes(prefixes: DataFrame, folder: str) -> DataFrame:
    """For each distinct key ``prefix``, return every index ``line`` that starts with it."""
    spark = prefixes.sparkSession
    if (manifest_path := find_manifest_path(spark, folder)) is None:
        raise FileNotFoundError(f"{folder} holds no complete index")
    blocks_uri = resolve_task_uri(spark, f"{folder}/blocks")
    # Small enough to collect: one row per partition the index was written from.
    manifest = spark.read.schema(_RANGE_SCHEMA).parquet(manifest_path).toArrow()
    files_bc = spark.sparkContext.broadcast(sorted(iter_rows(manifest.to_batches())))

    def find_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_keys = [key for key, *_ in files_bc.value]
        loaded_file = None
        with closing(GzipMemberReader(blocks_uri)) as reader:
            for (prefix,) in rows:
                for _, name, *byte_range in files_bc.value[
                    _find_covering_ranges(first_keys, prefix)
                ]:
                    if name != loaded_file:
                        block_index = [
                            line.split(b" ", 2)
                            for line in reader.read(name, *byte_range).split(b"\n")
                        ]
                        loaded_file, block_keys = name, [key for *_, key in block_index]
                    for offset, length, _ in block_index[
                        _find_covering_ranges(block_keys, prefix)
                    ]:
                        yield prefix, name, int(offset), int(length)

    def read_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        with closing(GzipMemberReader(blocks_uri)) as reader:
            for block, lookups in groupby(rows, itemgetter(1, 2, 3)):
                lines = reader.read(*block).split(b"\n")[:-1]
                for prefix, *_ in lookups:
                    matches = lines[
                        bisect_left(lines, prefix) : bisect_left(
                            lines, prefix + _MAX_KEY_SENTINEL
                        )
                    ]
                    yield from ((prefix, line) for line in matches)

    # Sort the prefixes so each task loads block indexes sequentially. Then repartition by block, since a single
    # prefix may span many blocks.
    keys_df = (
        prefixes.selectExpr("binary(prefix) AS key").dropna().distinct().orderBy("key")
    )
    blocks_df = map_records(keys_df, find_blocks, _RANGE_SCHEMA).repartition(
        "file", "offset"
    )
    return map_records(
        blocks_df.sortWithinPartitions("file", "offset"),
        read_blocks,
        "prefix string, line string",
    )


_RANGE_SCHEMA = "key binary, file string, offset long, length long"


def _find_covering_ranges(first_keys: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of ranges that may contain the prefix, given each range's first key.

    Includes ranges whose first key matches the prefix, the last range before those, and any sharing its first key.
    """
    prev = max(bisect_left(first_keys, prefix) - 1, 0)
    return slice(
        prev and bisect_left(first_keys, first_keys[prev]),
        bisect_left(first_keys, prefix + _MAX_KEY_SENTINEL),
    )
