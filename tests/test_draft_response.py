"""Tests that each position's distributed lag model matches a reference OLS fit on the franchise panel."""

from __future__ import annotations

import numpy as np
import pytest

from capshare import Rules
from capshare.models.draft_response import draft_cap_response
from capshare.rules import POSITIONS
from tests.seasons import rss, solve_least_squares, t_test_p_value
from tests.support import (
    as_tuples,
    assert_same_rows,
    read_csv_rows,
    run_reference_sql,
    read_inputs,
)


def reference_response(data_dir: str) -> list[tuple]:
    panel = {
        row[:3]: row
        for row in as_tuples(run_reference_sql("franchise_panel", data_dir))
    }
    mapped_teams = {
        row["cap_team"] for row in read_inputs(data_dir)["draft_team_mapping"]
    } - {None}
    ledger_seasons = set(
        as_tuples(run_reference_sql("cap_ledger", data_dir).select(["year", "team"]))
    )
    seasons = [
        (year, team)
        for year, team in ledger_seasons
        if year >= 2017 and team in mapped_teams
    ]
    rows = []
    for position in POSITIONS:
        windows = [
            [panel.get((year - lag, team, position), [0] * 7) for lag in range(5)]
            for year, team in seasons
        ]
        x = np.array([[1, *(row[5] / 1000 for row in window)] for window in windows])
        y, n = np.array([window[0][3] for window in windows], float), len(seasons)
        if n <= 6 or np.linalg.matrix_rank(x) < 6:
            rows += [
                (position, lag, None, None, None, None, n, None) for lag in range(5)
            ]
            continue
        std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss(x, y) / (n - 6))
        for lag, (estimate, std_error) in enumerate(
            zip(solve_least_squares(x, y)[1:], std_errors[1:])
        ):
            t_test = (
                (estimate / std_error, t_test_p_value(estimate / std_error, n - 6))
                if std_error
                else (None, None)
            )
            rows.append(
                (
                    position,
                    lag,
                    estimate,
                    std_error,
                    *t_test,
                    n,
                    1 - rss(x, y) / (n * y.var()) if std_error else None,
                )
            )
    return rows


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_coefficients_and_t_tests_match_ols(spark, samples, awkward, tmp_path, data):
    data_dir = awkward if data == "awkward" else f"{samples}/sf0.01"
    expected = reference_response(data_dir)
    assert any(row[2] for row in expected)
    assert_same_rows(
        draft_cap_response(spark, data_dir, str(tmp_path)), expected, tolerance=1e-9
    )
    assert len(read_csv_rows(tmp_path / "results/draft_cap_response")) == 55


def test_estimates_are_null_with_fewer_than_five_draft_years(spark, awkward):
    expected = [
        (position, lag, None, None, None, None, 0, None)
        for position in POSITIONS
        for lag in range(5)
    ]
    assert_same_rows(
        draft_cap_response(spark, awkward, rules=Rules(first_year=2021)), expected
    )
