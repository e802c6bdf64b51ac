"""Copy-on-write Parquet store with atomic multi-table commits.

Spark cannot update Parquet in place, and a table is unreadable while it is being overwritten. Tables are therefore
hash-partitioned into buckets by key. A merge joins its changes to only the affected buckets and rewrites those to new
folders. A commit becomes visible once its completion marker is written::

    <store>/<table>/commit=7/bucket=3/    all rows of bucket 3 as of commit 7
    <store>/_log/7.json                   manifest mapping each bucket to the commit that last wrote it
    <store>/_log/7.complete               completion marker, written last

Reads are plain scans of the current folders. Nothing is overwritten, so a failure at any point leaves the last
committed state intact. Concurrent writers are not supported. A writer deletes its own superseded folders after a fixed
number of commits; it never deletes folders written by earlier runs.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capshare.operators.joins import BROADCAST_BYTES, join_null_safe, estimate_row_bytes
from capshare.rules import Rules
from capshare.sources.files import Location, ManagedFolder
from capshare.sources.tables import InputError

# Retain superseded folders for this many commits so that in-flight reads can finish.
RETAINED_COMMITS = 8


@dataclass(frozen=True)
class StoredTable:
    """A table's name and DDL schema. A commit replaces all rows for each key it writes, or appends if there are no keys.

    Rows are bucketed by the ``found_by`` column if set, otherwise by all keys. A table with neither is not bucketed.
    """

    name: str
    schema: str
    keys: Sequence[str] = ()
    found_by: str | None = None

    @property
    def bucketed_by(self) -> Sequence[str]:
        return [self.found_by] if self.found_by else self.keys

    @cached_property
    def typed_columns(self) -> dict[str, str]:
        """SQL expressions that cast each column to its declared type, since hash values depend on the type."""
        return {
            field.name: f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in StructType.fromDDL(self.schema)
        }

    def bucket(self, buckets: int) -> Column:
        return F.expr(
            f"pmod(xxhash64({', '.join(map(self.typed_columns.get, self.bucketed_by))}), {buckets})"
        )


class TableStore:
    """A set of tables stored under ``path``. An instance sees its own commits and those made before it was opened.

    The first commit fixes the number of ``buckets``, which defaults to the session's ``spark.sql.shuffle.partitions``.
    Tables that depend on ``rules`` must be reopened with the same rules to avoid mixing inconsistent results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *tables: StoredTable,
        rules: Rules | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark, self.path = spark, path
        self.tables = {table.name: table for table in tables}
        markers = [
            name.partition(".") for name in Location(spark, f"{path}/_log").names()
        ]
        self._log = [
            (int(commit_id), kind)
            for commit_id, _, kind in markers
            if commit_id.isdigit()
        ]
        self._made: dict[str, ManagedFolder] = {}
        self._replaced: deque[list[str]] = deque()
        if rules is not None:
            self._hold_to(
                rules,
                recorded=[
                    fingerprint for name, _, fingerprint in markers if name == "rules"
                ],
            )

        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._versions: dict[str, dict[int, int]] = {name: {} for name in self.tables}
        if not self.is_empty():
            manifest = json.loads(
                self._log_file(f"{max(self._commits())}.json").read_text()
            )
            self.buckets = manifest["buckets"]
            self._versions |= {
                name: dict(pairs) for name, pairs in manifest["versions"].items()
            }

    def is_empty(self) -> bool:
        return not self._commits()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given streaming micro-batch has been committed."""
        return any(kind == f"batch-{batch_id}" for _, kind in self._log)

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table as of the last completed commit, optionally filtered to the keys in ``matching``.

        A table without keys is matched on all columns of ``matching``. Only the buckets for those keys are scanned, and
        they are not shuffled unless the keys exceed the broadcast threshold. The returned DataFrame is a snapshot: it is
        unaffected by later commits and stays readable for ``RETAINED_COMMITS`` of them.
        """
        table = self.tables[name]
        if not table.bucketed_by:
            rows = self._scan(
                table,
                [
                    f"{self.path}/{name}/commit={commit_id}"
                    for commit_id in self._commits()
                ],
            )
            return (
                rows
                if matching is None
                else join_null_safe(rows, matching, matching.columns, "semi")
            )
        if matching is None:
            return self._scan(table, self._folders(name, self._versions[name]))
        return self._join_touched(
            table, matching.select(*(table.keys or matching.columns)), "semi"
        )

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Commit]:
        """Open a transaction that commits atomically when the block exits. Every table must be written in the block."""
        commit = Commit(
            self, 1 + max((commit_id for commit_id, _ in self._log), default=0)
        )
        self._mark(commit.number, "started")
        yield commit
        if unwritten := self.tables.keys() - commit.written.keys():
            raise RuntimeError(
                f"the commit did not write {', '.join(sorted(unwritten))}"
            )
        versions = {
            name: by_bucket | commit.written.get(name, {})
            for name, by_bucket in self._versions.items()
        }
        manifest = {
            "buckets": self.buckets,
            "versions": {
                name: list(by_bucket.items()) for name, by_bucket in versions.items()
            },
        }
        self._log_file(f"{commit.number}.json").write_text(json.dumps(manifest))
        self._mark(
            commit.number, "complete" if batch_id is None else f"batch-{batch_id}"
        )

        previous_folders, self._versions = self._current_folders(), versions
        self._expire([*previous_folders - self._current_folders(), *commit.workings])

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, so that a retention policy can expire them."""
        last_commit_id = max(self._commits(), default=0)
        current_folders = self._current_folders()
        names = (name for name, table in self.tables.items() if table.bucketed_by)
        commit_paths = (
            f"{self.path}/{name}/commit={commit_id}"
            for name in names
            for commit_id in range(1, last_commit_id + 1)
        )
        folders = (
            f"{path}/{name}"
            for path in commit_paths
            for name in Location(self.spark, path).names()
        )
        return [folder for folder in folders if folder not in current_folders]

    def _commits(self) -> list[int]:
        return [
            commit_id
            for commit_id, kind in self._log
            if kind not in ("started", "json")
        ]

    def _log_file(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/_log/{name}")

    def _mark(self, commit_id: int, kind: str) -> None:
        self._log_file(f"{commit_id}.{kind}").create_marker()
        self._log.append((commit_id, kind))

    def _hold_to(self, rules: Rules, recorded: Sequence[str]) -> None:
        if not recorded:
            self._log_file(f"rules.{rules.fingerprint}").create_marker()
        elif rules.fingerprint not in recorded:
            raise InputError(
                f"{self.path} was built with other rules; use those, or a new output folder"
            )

    def _folders(self, name: str, versions: dict[int, int]) -> list[str]:
        return [
            f"{self.path}/{name}/commit={commit_id}/bucket={bucket}"
            for bucket, commit_id in versions.items()
        ]

    def _current_folders(self) -> set[str]:
        return {
            folder
            for name, versions in self._versions.items()
            for folder in self._folders(name, versions)
        }

    def _scan(self, table: StoredTable, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def _join_touched(
        self, table: StoredTable, keys: DataFrame, how: str | None
    ) -> DataFrame:
        """Scan the buckets that ``keys`` hash to, then semi or anti join them with ``keys`` if ``how`` is set."""
        if not (versions := self._versions[table.name]):
            return self._scan(table, [])
        bucket_ids, size_bytes = keys.agg(
            F.collect_set(table.bucket(self.buckets)), F.sum(estimate_row_bytes())
        ).first()
        rows = self._scan(
            table,
            self._folders(
                table.name,
                {bucket: versions[bucket] for bucket in versions.keys() & bucket_ids},
            ),
        )
        join_keys = (
            F.broadcast(keys)
            if (size_bytes or 0) <= BROADCAST_BYTES
            else keys.distinct()
        )
        return join_null_safe(rows, join_keys, keys.columns, how) if how else rows

    def _expire(self, superseded: Iterable[str]) -> None:
        self._replaced.append(list(superseded))
        while len(self._replaced) > RETAINED_COMMITS:
            for parent, _, name in (
                folder.rpartition("/") for folder in self._replaced.popleft()
            ):
                if parent in self._made and self._made[parent].remove_entry(name):
                    del self._made[parent]


class Commit:
    """The pending changes of an in-progress commit."""

    def __init__(self, store: TableStore, number: int) -> None:
        self.store, self.number = store, number
        # New bucket versions for each table, and temporary staging folders.
        self.written: dict[str, dict[int, int]] = {}
        self.workings: list[str] = []

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Upsert rows into a table, or append them if it has no keys, and return them as written."""
        store, table = self.store, self.store.tables[name]
        folder = f"{store.path}/{name}/commit={self.number}"
        managed_folder = store._made[folder] = ManagedFolder(store.spark, folder)
        changes = rows.selectExpr(
            *(
                f"{cast_expr} AS {column}"
                for column, cast_expr in table.typed_columns.items()
            )
        )
        if not table.bucketed_by:
            _write_without_success_marker(changes, folder)
            self.written[name] = {}
            return store._scan(table, [folder])

        # An empty table is written directly. Otherwise, stage the changes first because they are read several times.
        if needs_merge := bool(store._versions[name]):
            _write_without_success_marker(changes, f"{folder}/changes")
            self.workings.append(f"{folder}/changes")
            changes = store._scan(table, [f"{folder}/changes"])
        merged = changes.withColumn("bucket", table.bucket(store.buckets)).hint(
            "rebalance", "bucket"
        )
        if needs_merge:
            keys = changes.select(*(table.keys or table.bucketed_by))
            unchanged = store._join_touched(table, keys, "anti" if table.keys else None)
            merged = merged.union(
                unchanged.withColumn("bucket", table.bucket(store.buckets))
            )
        _write_without_success_marker(merged, folder, partition_by="bucket")
        entries = (entry.partition("=") for entry in managed_folder.names())
        self.written[name] = {
            int(bucket): self.number
            for prefix, _, bucket in entries
            if prefix == "bucket"
        }
        return (
            changes
            if needs_merge
            else store._scan(table, store._folders(name, self.written[name]))
        )

    def add(self, name: str, deltas: DataFrame) -> DataFrame:
        """Add deltas to a table whose non-key columns are running totals."""
        keys = self.store.tables[name].keys
        totals = (
            F.sum(column).alias(column)
            for column in deltas.columns
            if column not in keys
        )
        return self.write(
            name,
            self.store.read(name, deltas)
            .unionByName(deltas)
            .groupBy(*keys)
            .agg(*totals),
        )


def _write_without_success_marker(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write Parquet without a ``_SUCCESS`` file, which would be left behind after the bucket folders expire."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, mode="append", partitionBy=partition_by)
