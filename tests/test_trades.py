"""Tests for long pick ownership chains and the trade-implied pick value chart."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from capshare.models import market_chart
from capshare.models.market_chart import trade_implied_chart
from capshare.plans.draft.trades import pick_ownership_chains
from tests.support import (
    BASE_TIMESTAMP,
    as_tuples,
    read_inputs,
    make_records,
    make_wide_chart,
    write_inputs,
)


def reference_swaps(rows: list[dict]) -> list[list[list[int]]]:
    trades, swaps = defaultdict(set), []
    for row in rows:
        trades[row["trade_id"]].add(tuple(row.values())[1:])
    for transfers in trades.values():
        seasons, picks, givers, receivers, _ = map(set, zip(*transfers))
        is_two_sided = (
            len(givers) == 2
            and givers == receivers - {None}
            and all(transfer[2] != transfer[3] for transfer in transfers)
        )
        if (
            is_two_sided
            and len(seasons) == 1
            and seasons <= set(range(2013, 2025))
            and all((p or 0) > 0 for p in picks)
        ):
            swaps.append(
                [
                    [transfer[1] for transfer in transfers if transfer[2] == giver]
                    for giver in givers
                ]
            )
    return swaps


def reference_loss(swaps: list, decay: np.ndarray, shape: np.ndarray) -> np.ndarray:
    def sum_pick_values(picks: list[int]) -> np.ndarray:
        return sum(np.exp(-decay * (pick - 1) ** shape) for pick in picks)

    return np.mean(
        [
            np.log(sum_pick_values(side_a) / sum_pick_values(side_b)) ** 2
            for side_a, side_b in swaps
        ],
        axis=0,
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_trade_implied_chart_minimizes_loss(spark, samples, awkward, data):
    data_dir = f"{samples}/sf0.01" if data == "sample" else awkward
    swaps = reference_swaps(read_inputs(data_dir)["pick_trades"])
    rows = trade_implied_chart(spark, data_dir).collect()
    ((decay, shape, loss, trade_count),) = {row[3:] for row in rows}
    assert sorted(row.pick for row in rows) == sorted(
        {pick for swap in swaps for side in swap for pick in side}
    )
    assert trade_count == len(swaps) and loss == pytest.approx(
        reference_loss(swaps, decay, shape)
    )
    assert all(
        row.market_value == pytest.approx(np.exp(-decay * (row.pick - 1) ** shape))
        for row in rows
    )

    global_grid = np.geomspace(0.001, 1, 90), np.linspace(0.1, 1, 60)
    local_grid = np.clip(decay * np.linspace(0.9, 1.1, 41), 0.001, 1), np.clip(
        shape + np.linspace(-0.02, 0.02, 41), 0.1, 1
    )
    assert loss <= 1.00001 * min(
        reference_loss(swaps, *np.meshgrid(*grid)).min()
        for grid in (global_grid, local_grid)
    )


def test_recovers_chart_from_exactly_balanced_trades(spark, tmp_path):
    # Each pick is worth twice the next. A pick sent twice in one trade has two rows that differ only in traded_at.
    transfers = [(pick, 2015, pick, "A", "B", BASE_TIMESTAMP) for pick in (1, 2, 5)]
    transfers += [
        (pick, 2015, pick + 1, "B", "A", traded_at)
        for pick in (1, 2, 5)
        for traded_at in (BASE_TIMESTAMP, None)
    ]
    trades = make_records(
        "trade_id season pick giving_team receiving_team traded_at", *transfers
    )
    chart_df = trade_implied_chart(
        spark,
        write_inputs(
            tmp_path, pick_trades=trades, value_chart=make_wide_chart((1, 380))
        ),
    )
    expected = [
        (pick, 0.5 ** (pick - 1), 1 if pick == 1 else 0.5, np.log(2), 1, 0, 3)
        for pick in (1, 2, 3, 5, 6)
    ]
    assert np.allclose(sorted(as_tuples(chart_df)), expected, atol=1e-5)


def test_chart_fit_warns_when_not_converged(spark, samples, monkeypatch):
    monkeypatch.setattr(market_chart, "MOST_STEPS", 1)
    with pytest.warns(UserWarning, match="still improving"):
        trade_implied_chart(spark, f"{samples}/sf0.01")


def test_ownership_chain_handles_cycles(spark, tmp_path):
    teams = make_records(
        "draft_team_abv team_id", *((str(team), team) for team in range(3))
    )
    transfers = [
        (step, 2015, 1, str(step % 3), str((step + 1) % 3), BASE_TIMESTAMP)
        for step in range(50)
    ]
    trades = make_records(
        "trade_id season pick giving_team receiving_team traded_at", *transfers
    )
    data_dir = write_inputs(tmp_path, pick_trades=trades, draft_team_mapping=teams)
    assert as_tuples(pick_ownership_chains(spark, data_dir)) == [
        (2015, 1, 0, 0, 2, 50, False)
    ]
