"""Tests that streaming jobs match batch results regardless of file splits, arrival order and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from capshare.incremental.store import TableStore
from capshare.jobs import JOB_GROUPS
from capshare.sources.schemas import FEED_SCHEMAS
from capshare.streaming.draft import BOARD, stream_draft_board
from capshare.streaming.runner import STATE_STORE_CONFIG, Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_input_file,
    assert_matches_reference_sql,
    assert_same_rows,
    crash_after_commit,
    crash_before_commit,
    write_inputs,
)

TABLES = generate_edge_case_tables(seed=3)


def append_feed_files(data_dir: str, *shards: int) -> None:
    """Append one file per feed for each shard index (0-4), containing every fifth row of that feed."""
    for shard in shards:
        for feed in FEED_SCHEMAS:
            append_input_file(data_dir, feed, TABLES[feed][shard::5])


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_inputs(
        tmp_path / "in",
        **{**TABLES, **{feed: TABLES[feed][4::5] for feed in FEED_SCHEMAS}},
    )


@pytest.mark.parametrize("job", JOB_GROUPS["Streaming"], ids=lambda job: job.__name__)
def test_processes_rows_exactly_once_across_restarts(spark, data_dir, tmp_path, job):
    original_conf = {key: spark.conf.get(key, None) for key in STATE_STORE_CONFIG}
    assert_matches_reference_sql(
        job(spark, data_dir, str(tmp_path)), job.__name__, data_dir
    )

    append_feed_files(data_dir, 2, 0)
    with crash_before_commit():
        job(spark, data_dir, str(tmp_path))
    with crash_after_commit():
        job(spark, data_dir, str(tmp_path))
    append_feed_files(data_dir, 3, 1)
    assert_matches_reference_sql(
        job(spark, data_dir, str(tmp_path), pace=Pace(files_per_batch=1)),
        job.__name__,
        data_dir,
    )

    assert not spark.streams.active and original_conf == {
        key: spark.conf.get(key, None) for key in STATE_STORE_CONFIG
    }
    if job.__name__ == "stream_cap_charges":
        review_df = spark.read.parquet(str(tmp_path / "contracts_for_review")).select(
            "feed_row"
        )
        assert_same_rows(
            review_df,
            [(row["feed_row"],) for row in TABLES["contracts"] if row["cols"] is None],
        )


def test_processing_time_trigger_ingests_new_files(spark, data_dir, tmp_path):
    def open_store() -> TableStore:
        return TableStore(spark, str(tmp_path / "live_draft_board"), BOARD)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_draft_board,
            spark,
            data_dir,
            str(tmp_path),
            pace=Pace(interval="1 second"),
        )
        while not (open_store().has_batch(0) or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            append_feed_files(data_dir, 0)
            query.processAllAvailable()
            assert_matches_reference_sql(
                open_store().read(BOARD.name), "stream_draft_board", data_dir
            )
        finally:
            query.stop()
        assert_matches_reference_sql(future.result(), "stream_draft_board", data_dir)
