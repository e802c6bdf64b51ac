"""Tests for how jobs handle invalid rows and pages."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from capshare.definitions import list_definitions
from capshare.jobs import JOBS, JOB_GROUPS
from capshare.plans.draft.charts import find_latest_chart
from capshare.session import run_concurrently
from capshare.sources.tables import read_table
from tests.support import as_tuples, read_inputs, write_inputs


@pytest.mark.parametrize(
    "job, feed",
    [
        ("contract_feed_validation", "contracts"),
        ("game_feed_validation", "schedules"),
        ("draft_feed_validation", "draft_picks"),
    ],
)
def test_every_row_is_either_clean_or_quarantined(spark, samples, tmp_path, job, feed):
    JOBS[job](spark, f"{samples}/sf0.01", str(tmp_path))
    clean = pq.read_table(tmp_path / f"checked_{feed}/verdict=clean").to_pylist()
    quarantined = pq.read_table(
        tmp_path / f"checked_{feed}/verdict=quarantine"
    ).to_pylist()
    assert not any([row.pop("broken_rules") for row in clean]) and all(
        [row.pop("broken_rules") for row in quarantined]
    )
    assert Counter(map(repr, clean + quarantined)) == Counter(
        map(repr, read_inputs(f"{samples}/sf0.01")[feed])
    )


def test_falls_back_to_latest_valid_chart_after_many_failed_fetches(spark, tmp_path):
    charts = [
        {"html": f"<table><tr><th>Pick<th>Value<tr><td>1<td>{value}</table>"}
        for value in (100, 200)
    ]
    pages_df = read_table(
        spark,
        write_inputs(tmp_path, chart_pages=charts + [{"html": None}] * 20),
        "chart_pages",
    )
    page_id, chart_df = find_latest_chart(pages_df)
    assert (page_id, as_tuples(chart_df)) == (1, [(1, 200.0)])


@pytest.mark.parametrize(
    "job",
    [job for job in JOB_GROUPS["Models"] if job.__name__ not in list_definitions()],
)
def test_models_return_finite_values_on_edge_case_and_empty_input(
    spark, awkward, tmp_path, job
):
    empty_dir = write_inputs(tmp_path)
    for rows in run_concurrently(
        spark,
        lambda: job(spark, awkward).collect(),
        lambda: job(spark, empty_dir).collect(),
    ):
        assert np.isfinite(
            [value for row in rows for value in row if isinstance(value, float)]
        ).all()
