"""Parity tests for every job that has a reference SQL definition."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from capshare.definitions import list_definitions
from capshare.jobs import JOBS
from tests.awkward import generate_edge_case_tables, with_hot_keys
from tests.support import assert_matches_reference_sql, write_inputs


@pytest.fixture(scope="module")
def comparisons(
    request, spark, samples, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single job leaves most cores idle on data this small."""
    data_dirs = {
        "sample": f"{samples}/sf0.01",
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "skewed": write_inputs(
            tmp_path_factory.mktemp("skewed"),
            **with_hot_keys(generate_edge_case_tables(seed=5)),
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }

    def compare(name: str, data: str) -> None:
        assert_matches_reference_sql(
            JOBS[name](spark, data_dirs[data]), name, data_dirs[data]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "skewed", "empty"])
@pytest.mark.parametrize("name", list_definitions())
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
