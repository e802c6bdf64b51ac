"""Tests for ledger invariants and concentration metrics."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from capshare.plans.cap.ledger import cap_ledger
from capshare.plans.cap.spending import compute_concentration
from tests.awkward import SHARES
from tests.seasons import to_pandas
from tests.support import assert_same_rows, entry, write_inputs

entries = st.builds(
    entry,
    st.sampled_from([2017, 2018]),
    st.sampled_from(["A", "B", None]),
    st.sampled_from(SHARES),
)
contract_strategy = st.fixed_dictionaries(
    {
        "otc_id": st.none() | st.integers(1, 3),
        "player": st.text("ab", max_size=1),
        "cols": st.lists(entries),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(contract_strategy, min_size=3, max_size=12))
def test_ledger_shares_sum_to_one_and_ignore_duplicates_and_row_order(
    spark, tmp_path_factory, rows
):
    baseline_df = cap_ledger(
        spark, write_inputs(tmp_path_factory.mktemp("once"), contracts=rows)
    )
    from_duplicates_df = cap_ledger(
        spark, write_inputs(tmp_path_factory.mktemp("twice"), contracts=rows[::-1] * 2)
    )
    assert_same_rows(baseline_df, from_duplicates_df)
    assert np.allclose(
        to_pandas(baseline_df).groupby(["year", "team"])["cap_pct_team"].sum(), 1
    )


def test_gini_matches_pairwise_mean_difference_formula(spark):
    shares = np.array([0, 0, 0.01, 0.05, 0.05, 0.05, 0.05, 0.2, 0.3])
    rows = [(2017, "A", otc_id, float(share)) for otc_id, share in enumerate(shares)]
    actual_df = compute_concentration(
        spark.createDataFrame(
            rows, "year int, team string, otc_id bigint, cap_pct_team double"
        )
    )
    gini = np.abs(shares[:, None] - shares).sum() / (2 * 9 * 0.71)
    assert_same_rows(
        actual_df,
        [(2017, "A", 9, 0.71, 0.65 / 0.71, ((shares / 0.71) ** 2).sum(), gini)],
    )
