"""Tests that sketches and samples stay within their error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from capshare.plans.cap.players import (
    approx_player_counts,
    count_from_sketches,
    player_sketches,
)
from capshare.plans.contracts.audit import (
    approx_guarantee_quantiles,
    audit_review_sample,
    sample_per_year,
)
from tests.seasons import to_pandas
from tests.support import (
    as_tuples,
    assert_same_rows,
    read_csv_rows,
    run_reference_sql,
    read_inputs,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward) -> str:
    return f"{samples}/sf0.01" if request.param == "sample" else awkward


def test_approx_player_counts_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir, tmp_path
):
    players_by_group = {}
    for _, otc_id, year, _, position, _ in as_tuples(
        run_reference_sql("cap_charges", data_dir)
    ):
        if otc_id is not None and position is not None:
            for group_key in [
                (year, position),
                (year, None),
                (None, position),
                (None, None),
            ]:
                players_by_group.setdefault(group_key, set()).add(otc_id)
    actual_df = approx_player_counts(spark, data_dir, str(tmp_path))
    exact_counts = {group_key: len(ids) for group_key, ids in players_by_group.items()}
    assert {row[:2]: row[2] for row in as_tuples(actual_df)} == pytest.approx(
        exact_counts, rel=0.03
    )
    assert_same_rows(
        count_from_sketches(spark.read.parquet(str(tmp_path / "player_sketches"))),
        actual_df,
    )


def test_player_counts_are_invariant_to_duplicates_and_partitioning(spark):
    ids_df = spark.range(300_000, numPartitions=1)
    charges_df = ids_df.selectExpr(
        "id AS otc_id", "int(log2(id + 1)) AS year", "'QB' AS position"
    )
    with_duplicates_df = charges_df.union(
        charges_df.where("otc_id % 3 = 0")
    ).repartition(5)
    assert_same_rows(
        *(
            count_from_sketches(player_sketches(df))
            for df in (charges_df, with_duplicates_df)
        )
    )


def test_guarantee_percentiles_are_within_rank_error_bound(spark, data_dir):
    contracts = pd.DataFrame(read_inputs(data_dir)["contracts"]).dropna(
        subset="guaranteed"
    )
    contracts = contracts[contracts["year_signed"].between(2013, 2024)]
    groups = contracts.groupby(["year_signed", contracts["cols"].notna()])["guaranteed"]
    actual = to_pandas(
        approx_guarantee_quantiles(spark, data_dir), "year_signed", "has_history", "pct"
    ).sort_index()
    assert len(actual) == 5 * len(groups)
    for key, amounts in groups:
        assert actual.loc[key, "amount"].is_monotonic_increasing
        for pct, n, amount in actual.loc[key].itertuples():
            assert n == len(amounts) and amount in set(amounts)
            assert (
                (amounts < amount).mean() - 0.002
                <= pct / 100
                <= (amounts <= amount).mean() + 0.002
            )


def test_review_sample_is_weighted_stratified_sample_of_audit(
    spark, data_dir, tmp_path
):
    audit = {
        row["feed_row"]: row
        for row in run_reference_sql("missing_history_audit", data_dir).to_pylist()
    }
    year_counts = Counter(row["year_signed"] for row in audit.values())
    sample = audit_review_sample(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in sample) == [
        (y, n + 1) for y in sorted(year_counts) for n in range(min(year_counts[y], 25))
    ]
    assert (
        len({row.feed_row for row in sample})
        == len(sample)
        == len(read_csv_rows(tmp_path / "audit_review_sample"))
    )
    assert sum(row.weight for row in sample) == pytest.approx(len(audit))
    for row in sample:
        assert row.year_rows == year_counts[row.year_signed]
        assert all(
            row[name] == audit[row.feed_row][name]
            for name in ("year_signed", "player", "guaranteed")
        )


def test_review_sample_is_uniform_and_deterministic(spark):
    columns = [
        "id AS feed_row",
        "id DIV 20 AS year_signed",
        "'' AS player",
        "0D AS guaranteed",
    ]
    audit_df = spark.range(40_000).selectExpr(*columns)
    cases = [(audit_df, 1), (audit_df.repartition(3), 1), (audit_df, 2)]
    baseline, repartitioned, reseeded = (
        set(as_tuples(sample_per_year(df, 5, seed))) for df, seed in cases
    )
    assert baseline == repartitioned != reseeded
    assert np.bincount([row[2] % 20 for row in baseline]) == pytest.approx(
        np.full(20, 500), rel=0.15
    )
