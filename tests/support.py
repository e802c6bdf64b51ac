"""Test helpers for writing small input datasets and comparing results."""

from __future__ import annotations

import csv
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from capshare.definitions import build_definition_sql
from capshare.sources.files import Location
from capshare.sources.schemas import (
    ENTRY_FIELDS,
    TABLE_SCHEMAS,
    chart_column_pairs,
    history_type,
)

BASE_TIMESTAMP = datetime(2026, 9, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARROW_TYPES[history_type(ENTRY_FIELDS)] = pa.list_(
    pa.struct({name: _ARROW_TYPES[dtype] for name, dtype in ENTRY_FIELDS.items()})
)


def entry(year, team, cap_percent, cap_number=None) -> dict:
    return {
        "year": year and str(year),
        "team": team,
        "cap_number": cap_number,
        "cap_percent": cap_percent,
    }


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_wide_chart(*pairs: tuple) -> list[dict]:
    """Reshape (pick, value) pairs into wide-format value chart rows."""
    columns = [
        name for pair in chart_column_pairs("pick", "value", "_") for name in pair
    ]
    cells = [cell for pair in pairs for cell in pair]
    return [
        dict(zip(columns, cells[start:]))
        for start in range(0, len(cells), len(columns))
    ]


def append_input_file(folder: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to an input table. Omitted columns default to null, or to generated values if required."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))

    def fill_defaults(row_index: int, row: dict) -> dict:
        row_id = 1000 * file_index + row_index
        timestamp = BASE_TIMESTAMP + timedelta(days=file_index, minutes=row_index)
        timestamps = dict.fromkeys(["scraped_at", "loaded_at", "fetched_at"], timestamp)
        return {
            "feed_row": row_id,
            "page_id": row_id,
            "game_id": f"game-{row_id}",
            "url": "saved",
            **timestamps,
            **row,
        }

    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(
            [fill_defaults(*item) for item in enumerate(rows)], schema
        ),
        table_dir / ".incoming",
    )
    (table_dir / ".incoming").rename(table_dir / f"{file_index}.parquet")


def write_inputs(folder: Path | str, **tables: Iterable[dict]) -> str:
    """Write the given rows to an input directory and return its path. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_input_file(folder, table, tables.get(table, []))
    return str(folder)


def read_inputs(folder: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in TABLE_SCHEMAS
    }


def read_csv_rows(folder: Path) -> list[dict]:
    """Read CSV output rows in part-file order using Python's ``csv`` module."""
    rows = []
    for file in sorted(folder.glob("part-*.csv")):
        with file.open(newline="", encoding="utf-8") as stream:
            rows += csv.DictReader(stream)
    return rows


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB against an input directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(build_definition_sql(job_name)))


def assert_matches_reference_sql(df: DataFrame, job_name: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_reference_sql(job_name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-10) -> None:
    """Assert rows match in any order, counting duplicates. Floats may differ by ``tolerance``, absolute or relative."""

    def match_key(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    def floats_match(left: tuple, right: tuple) -> bool:
        pairs = ((a, b) for a, b in zip(left, right) if isinstance(a, float))
        return all(
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) for a, b in pairs
        )

    expected_by_key = defaultdict(list)
    unexpected = []
    for row in as_tuples(expected):
        expected_by_key[match_key(row)].append(row)
    for row in as_tuples(actual):
        candidates = expected_by_key[match_key(row)]
        if match := next(
            (candidate for candidate in candidates if floats_match(row, candidate)),
            None,
        ):
            candidates.remove(match)
        else:
            unexpected.append(row)
    missing = [row for rows in expected_by_key.values() for row in rows]
    if unexpected or missing:
        examples = [sorted(rows, key=repr)[:3] for rows in (unexpected, missing)]
        raise AssertionError(
            f"{len(unexpected)} unexpected: {examples[0]}\n{len(missing)} missing: {examples[1]}"
        )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Record the sizes of shuffle files written in the block, excluding any cleaned up before it exits."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files, sizes = list_shuffle_files(), []
    yield sizes
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            sizes.append(file.stat().st_size)


def crash_before_commit() -> AbstractContextManager:
    """Inject and expect a failure after a commit's tables are written but before its marker is created."""
    return _crash_at_commit(marked=False)


def crash_after_commit() -> AbstractContextManager:
    """Inject and expect a failure right after a commit, before Spark checkpoints the micro-batch as complete."""
    return _crash_at_commit(marked=True)


@contextmanager
def _crash_at_commit(marked: bool) -> Iterator[None]:
    original_create_marker = Location.create_marker

    def failing_create_marker(location: Location) -> None:
        is_start_marker = location._path.getName().endswith(".started")
        if is_start_marker or marked:
            original_create_marker(location)
        if not is_start_marker:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Location, "create_marker", failing_create_marker)
        yield
