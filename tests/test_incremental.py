"""Tests that incremental loads match a full rebuild regardless of batching, ordering, replays or failures."""

from __future__ import annotations

from pathlib import Path

import pytest

from capshare import Rules
from capshare.incremental.contracts import contracts_store, current_contract_upsert
from capshare.incremental.games import GAMES, games_store, games_upsert, merge_games
from capshare.incremental.ledger import (
    ledger_incremental_merge,
    ledger_store,
    merge_into_ledger,
    read_ledger,
)
from capshare.incremental.panel import refresh_team_panel
from capshare.incremental.store import TableStore
from capshare.plans.cap.ledger import cap_ledger, read_cap_inputs
from capshare.session import configured
from capshare.sources.tables import InputError, read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    as_tuples,
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    shuffled_bytes,
    crash_before_commit,
    write_inputs,
)

TABLES = generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def whole(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("whole"), **TABLES)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> list[str]:
    """Return input directories containing overlapping, out-of-order batches of the feeds."""
    slices = [slice(200, None), slice(0, 120), slice(100, 220)]
    batches = [
        {
            **TABLES,
            **{feed: TABLES[feed][row_slice] for feed in ("contracts", "schedules")},
        }
        for row_slice in slices
    ]
    return [
        write_inputs(tmp_path_factory.mktemp("delivery"), **batch) for batch in batches
    ]


def test_games_upsert_matches_full_rebuild(spark, whole, deliveries, tmp_path):
    games_upsert(spark, deliveries[0], str(tmp_path), batches=3)
    with crash_before_commit():
        games_upsert(spark, deliveries[1], str(tmp_path))
    assert_matches_reference_sql(
        games_store(spark, str(tmp_path)).read("games"), "games_upsert", deliveries[0]
    )
    for batch_dir in [*deliveries[1:], deliveries[0]]:
        stored_df = games_upsert(spark, batch_dir, str(tmp_path), batches=1)
    assert_matches_reference_sql(stored_df, "games_upsert", whole)


def test_merge_prunes_buckets_and_does_not_shuffle_stored_rows(spark, whole, tmp_path):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def make_games(ids: range, year: int):
        columns = [
            "format_string('%07d', id) AS game_id",
            "sha2(string(id), 256) AS home_team",
        ]
        df = spark.range(ids.start, ids.stop, ids.step)
        df = df.selectExpr(*columns, f"TIMESTAMP_NTZ '{year}-01-01' AS loaded_at")
        return (
            read_table(spark, whole, "schedules")
            .limit(0)
            .unionByName(df, allowMissingColumns=True)
        )

    store = TableStore(spark, str(tmp_path), GAMES, buckets=32)
    read_bytes = []
    shuffle_write_bytes = []
    batches = [range(600_000), range(0, 600_600, 120), range(5, 600_000, 590_000)]
    # Hadoop does not count vectored reads.
    conf = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for year, ids in enumerate(batches, 2020):
        bytes_before = get_bytes_read()
        with configured(spark, conf), shuffled_bytes(
            spark
        ) as sizes, store.commit() as commit:
            stored_df = merge_games(commit, make_games(ids, year))
        read_bytes.append(get_bytes_read() - bytes_before)
        shuffle_write_bytes.append(sum(sizes))
        assert stored_df.count() == len(ids)

    (_, scattered_read_bytes, two_row_read_bytes), (_, scattered_shuffle_bytes, _) = (
        read_bytes,
        shuffle_write_bytes,
    )
    assert scattered_shuffle_bytes < 300 * len(batches[1]) < scattered_read_bytes / 20
    assert (
        two_row_read_bytes < scattered_read_bytes / 10
        and len(list(tmp_path.glob("games/commit=3/bucket=*"))) <= 2
    )
    assert store.read("games").count() == 600_005


def test_current_contract_upsert_matches_full_rebuild(
    spark, whole, deliveries, tmp_path
):
    with crash_before_commit():
        current_contract_upsert(spark, deliveries[1], str(tmp_path))
    for batch_dir in [*deliveries, deliveries[0]]:
        stored_df = current_contract_upsert(spark, batch_dir, str(tmp_path), batches=1)
    assert_matches_reference_sql(stored_df, "current_contract_upsert", whole)
    unidentified_df = (
        contracts_store(spark, str(tmp_path)).read("unidentified").select("feed_row")
    )
    assert_same_rows(
        unidentified_df,
        [(row["feed_row"],) for row in TABLES["contracts"] if row["otc_id"] is None],
    )


@pytest.mark.parametrize(
    "rules",
    [Rules(), Rules(split_within_team=True)],
    ids=["across teams", "within teams"],
)
def test_ledger_merge_matches_full_rebuild(spark, whole, deliveries, tmp_path, rules):
    store = ledger_store(spark, str(tmp_path), rules)

    def merge_batch(batch_dir: str) -> None:
        with store.commit() as commit:
            merge_into_ledger(commit, *read_cap_inputs(spark, batch_dir), rules)

    merge_batch(deliveries[0])
    with crash_before_commit():
        merge_batch(deliveries[1])
    assert_same_rows(
        read_ledger(store, rules), cap_ledger(spark, deliveries[0], rules=rules)
    )
    for batch_dir in deliveries[1:]:
        merge_batch(batch_dir)
    merged_df = read_ledger(store, rules)
    assert_same_rows(merged_df, cap_ledger(spark, whole, rules=rules))
    merge_batch(deliveries[1])
    assert_same_rows(read_ledger(store, rules), merged_df, tolerance=0)


def test_ledger_merge_is_idempotent(spark, whole, tmp_path):
    assert not ledger_incremental_merge(spark, whole, str(tmp_path)).isEmpty()
    assert ledger_incremental_merge(spark, whole, str(tmp_path)).isEmpty()


def test_ledger_store_rejects_mismatched_rules(spark, tmp_path):
    for _ in range(2):
        ledger_store(spark, str(tmp_path), Rules(first_year=2015))
    with pytest.raises(InputError, match="other rules"):
        ledger_store(spark, str(tmp_path), Rules())


def test_refresh_overwrites_only_requested_season_partitions(
    spark, whole, deliveries, tmp_path
):
    def get_partition_mtimes(year: int) -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / f"team_panel_by_year/year={year}").iterdir()
        }

    def expected_rows(data_dir: str, *years: int) -> list[tuple]:
        return [
            row
            for row in as_tuples(
                run_reference_sql("capital_by_position_team_year", data_dir)
            )
            if row[0] in years
        ]

    refresh_team_panel(spark, deliveries[0], str(tmp_path), seasons=(2016, 2017, 2018))
    original_mtimes = get_partition_mtimes(2017)
    # Simulate a staging directory left by an interrupted refresh. The dummy file is deliberately invalid Parquet.
    staging_dir = tmp_path / "team_panel_by_year/.spark-staging-stopped/year=2023"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_text("half written")
    for _ in range(2):
        stored_df = refresh_team_panel(
            spark, whole, str(tmp_path), seasons=(2016, 2018, 2023)
        )
        assert_same_rows(
            stored_df,
            expected_rows(deliveries[0], 2017) + expected_rows(whole, 2016, 2018, 2023),
        )
    remaining_df = refresh_team_panel(
        spark, write_inputs(tmp_path / "nothing"), str(tmp_path), seasons=(2016, 2018)
    )
    assert_same_rows(
        remaining_df, expected_rows(deliveries[0], 2017) + expected_rows(whole, 2023)
    )
    assert get_partition_mtimes(2017) == original_mtimes
    with pytest.raises(ValueError, match="from 2013 to 2024"):
        refresh_team_panel(spark, whole, str(tmp_path), seasons=(2030,))
