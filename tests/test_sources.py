"""Tests for input readers, output writers, scratch storage and the table store."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from capshare.incremental import store as store_module
from capshare.incremental.store import StoredTable, TableStore
from capshare.plans.draft.charts import pick_value_chart
from capshare.session import configured
from capshare.sources.csv import read_csv_infer_schema, write_csv
from capshare.sources.files import ManagedFolder
from capshare.sources.scratch import materialize, create_scratch_folder, temporary_table
from capshare.sources.tables import InputError, check_tables, read_lookups
from tests.support import assert_same_rows, read_csv_rows

TRICKY_CHARACTERS = (
    " ,\"\\\n\r\t#'0aé😀\x00\x1f\x85\N{LINE SEPARATOR}\N{BYTE ORDER MARK}"
)
TOTALS = StoredTable("totals", "key string, amount bigint", keys=["key"])
EVENTS = StoredTable("events", "key string, amount bigint")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    folder = tmp_path / "csv"
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product(TRICKY_CHARACTERS, repeat=length)
        ),
    ]
    texts += [TRICKY_CHARACTERS * 500, *map("".join, product('",\r\n', repeat=6))]
    rows = [(text, 2**62 + i, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, id bigint, last string")
    assert_same_rows(write_csv(df, str(folder)), rows)
    inferred_df = read_csv_infer_schema(
        spark, str(folder), text_columns=["first", "last"]
    )
    assert_same_rows(
        inferred_df, [(text or None, row_id, text or None) for text, row_id, _ in rows]
    )
    assert [(row["first"], row["last"]) for row in read_csv_rows(folder)] == [
        (text or "",) * 2 for text in texts
    ]


def test_schema_inference_preserves_numeric_strings_in_text_columns(spark, tmp_path):
    write_csv(
        spark.createDataFrame([("049", 0.0005)], "team string, share double"),
        str(tmp_path),
    )
    assert_same_rows(
        read_csv_infer_schema(spark, str(tmp_path), ["team"]), [("049", 0.0005)]
    )


def test_reads_csv_lookups_and_normalizes_headers(spark, tmp_path):
    csv_text = "Cap Team,Note,TeamID,DraftTeamAbv\r\n049,new,3,NIN\r\n,,,\r\n"
    (tmp_path / "draft_team_mapping.csv").write_bytes(csv_text.encode("utf-8-sig"))
    headers = ["Pick,Value", *(f"Pick.{n},Value.{n}" for n in range(1, 8))]
    (tmp_path / "value_chart.csv").write_text(
        ",".join(headers) + "\n1,3000,33.0,1228" + "," * 12 + "\n"
    )
    check_tables(spark, str(tmp_path), ["draft_team_mapping", "value_chart"])
    (teams_df,) = read_lookups(spark, str(tmp_path), ["draft_team_mapping"]).values()
    assert_same_rows(teams_df, [("NIN", 3, "049"), (None, None, None)])
    assert_same_rows(
        pick_value_chart(spark, str(tmp_path)), [(1, 3000.0), (33, 1228.0)]
    )


def test_read_lookups_reports_missing_columns_and_unknown_tables(spark, tmp_path):
    (tmp_path / "team_mapping_wins.csv").write_text("Abbreviation,Team\n")
    with pytest.raises(InputError, match="table team_mapping_wins lacks wins_team_abv"):
        read_lookups(spark, str(tmp_path), ["team_mapping_wins"])
    with pytest.raises(InputError, match="no lookup is called teams"):
        read_lookups(spark, str(tmp_path), ["teams"])


def test_scratch_tables_use_checkpoint_dir_and_temporary_tables_are_deleted(
    spark, tmp_path
):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
            with temporary_table(spark.range(3)):
                assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1 and materialized_df.count() == 3


def test_scratch_folder_falls_back_to_warehouse_dir(spark, tmp_path):
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(create_scratch_folder(session)).parent == tmp_path


def commit_events(store: TableStore, *rows: tuple, batch_id: int | None = None) -> None:
    with store.commit(batch_id) as commit:
        commit.add(
            "totals",
            commit.write(
                "events", store.spark.createDataFrame(list(rows), EVENTS.schema)
            ),
        )


def test_commits_upsert_or_append_and_preserve_bucket_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TOTALS, EVENTS, buckets=3)
    assert store.is_empty() and store.read("totals").isEmpty()
    batches = [
        [("a", 1), (None, 2), ("b", 4)],
        [("a", 8)],
        [],
        [(None, 16), ("c", 32)],
        [("a", 64)],
        [("c", 128)],
    ]
    for batch_id, rows in enumerate(batches):
        commit_events(store, *rows, batch_id=batch_id)

    reopened = TableStore(spark, str(tmp_path), TOTALS, EVENTS)
    assert_same_rows(
        reopened.read("totals"), [("a", 73), (None, 18), ("b", 4), ("c", 160)]
    )
    assert_same_rows(reopened.read("events"), [row for rows in batches for row in rows])
    assert_same_rows(
        reopened.read("totals", spark.createDataFrame([(None,), ("x",)], "key string")),
        [(None, 18)],
    )
    assert reopened.has_batch(0) and reopened.has_batch(5) and not reopened.has_batch(6)

    current_folders = set(map(str, tmp_path.glob("totals/*/*"))) - set(
        reopened.superseded_folders()
    )
    assert reopened.buckets == 3 and len(current_folders) <= 3
    assert_same_rows(
        spark.read.parquet(*current_folders),
        [("a", 73), (None, 18), ("b", 4), ("c", 160)],
    )


def test_writer_expires_only_its_own_folders_and_retains_recent_snapshots(
    spark, tmp_path, monkeypatch
):
    def increment_totals(store: TableStore, *keys: str) -> None:
        with store.commit() as commit:
            commit.add(
                "totals",
                spark.createDataFrame([(key, 1) for key in keys], TOTALS.schema),
            )

    monkeypatch.setattr(store_module, "RETAINED_COMMITS", 1)
    increment_totals(TableStore(spark, str(tmp_path), TOTALS, buckets=1_000), "a")
    increment_totals(
        store := TableStore(spark, str(tmp_path), TOTALS), "a", "left alone"
    )
    for total in range(2, 6):
        snapshot_df = store.read("totals")
        increment_totals(store, "a")
        assert_same_rows(snapshot_df, [("a", total), ("left alone", 1)])

    assert_same_rows(
        TableStore(spark, str(tmp_path), TOTALS).read("totals"),
        [("a", 6), ("left alone", 1)],
    )
    bucket_counts = {
        path.name: len(list(path.glob("bucket=*")))
        for path in tmp_path.glob("totals/*")
    }
    assert bucket_counts == {f"commit={commit_id}": 1 for commit_id in (1, 2, 5, 6)}
    superseded = [
        Path(path).parent.name
        for path in store.superseded_folders()
        if "bucket=" in path
    ]
    assert superseded == ["commit=1", "commit=5"]


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_incomplete_commit_is_not_visible_to_readers(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TOTALS, EVENTS)
    commit_events(store, ("a", 1))
    snapshot_df = store.read("totals")
    with pytest.raises(RuntimeError, match="did not write events"), store.commit(
        7
    ) as commit:
        commit.add("totals", snapshot_df)
    assert_same_rows(store.read("totals"), [("a", 1)])
    assert not store.has_batch(7)

    commit_events(store, ("a", 2))
    assert_same_rows(store.read("totals"), [("a", 3)])
    assert_same_rows(snapshot_df, [("a", 1)])
