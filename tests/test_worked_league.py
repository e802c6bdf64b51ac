"""End-to-end tests for the load and exploration jobs on a small synthetic league with hand-computed results."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from capshare import Rules
from capshare.plans.cap.ledger import cap_charges, cap_ledger
from capshare.plans.contracts.history import contract_years
from capshare.plans.games.standings import win_pct_season
from capshare.plans.panels import load
from capshare.plans.panels.capital import (
    capital_by_position_team_year,
    capital_by_position_year,
)
from capshare.plans.panels.explore import position_vs_rest
from capshare.plans.panels.load import load_all_outputs
from capshare.sources.tables import InputError
from tests.support import (
    append_input_file,
    assert_same_rows,
    read_csv_rows,
    entry,
    make_records,
    make_wide_chart,
    write_inputs,
)

VETERAN_HISTORY = [
    entry(2012, "Redskins", 0.5),
    entry(2017, "Redskins", 0.25),
    entry("Total", "Total", 0.75),
]
LEAGUE_TABLES = {
    "contracts": make_records(
        "player otc_id position year_signed guaranteed cols",
        ("P1", 1, "QB", 2016, 10, VETERAN_HISTORY),
        ("P1", 1, "QB", 2018, 20, VETERAN_HISTORY),
        ("P2", 2, "CB", 2017, 3, [entry(2017, "Washington", 0.125)]),
        ("P2", 2, "S", 2017, 3, [entry(2017, "Commanders", 0.125)]),
        ("P3", 3, "WR", 2017, 2, [entry(2017, "Browns", 0.25)]),
        ("P3", 3, "RB", 2017, 2, [entry(2017, "Browns", 0.25)]),
        (
            "P4",
            4,
            "QB",
            2017,
            1,
            [entry(2017, "Browns", 0.5), entry(2017, "Commanders", 0.25)],
        ),
        ("P5", 5, "XX", 2017, 1, [entry(2017, "Browns", 0.0625)]),
        ("P6", 6, "K", 2017, 0, [entry(2017, "Browns", None)]),
        ("P7", None, "WR", 2017, 0, [entry(2017, "Browns", 0.5)]),
        ("P8", 8, "QB", 2013, 5, None),
        ("P9", 9, "QB", 2025, 1, None),
        ("P10", 10, "QB", 2026, None, None),
        ("P11", 11, "QB", 2012, 2, None),
        ("P12", 12, "QB", 2020, 0.5, None),
    ),
    "contracts_position_mapping": make_records(
        "contracts_data_position position_mapping",
        *{"CB": "DB", "S": "DB", "QB": "QB", "WR": "WR", "RB": "RB", "K": "K"}.items(),
    ),
    "draft_position_mapping": make_records(
        "draft_data_position position_mapping", ("CB", "DB"), ("QB", "QB"), ("TE", "TE")
    ),
    "draft_team_mapping": make_records(
        "draft_team_abv team_id cap_team",
        ("CLE", 1, "Browns"),
        ("WAS", 2, "Commanders"),
        ("WSH", 2, "Commanders"),
    ),
    "team_mapping_wins": make_records(
        "wins_team_abv team",
        *{
            "CLE": "Browns",
            "WAS": "Commanders",
            "OAK": "Raiders",
            "LV": "Raiders",
            "LAC": "Chargers",
        }.items(),
    ),
    "value_chart": make_wide_chart((1, 400), (2, 250), (3, 100), (4, 60), (5, 50)),
    "draft_picks": make_records(
        "season pick team position",
        (2017, 1, "CLE", "QB"),
        (2017, 2, "WAS", "CB"),
        (2017, 3, "CLE", "TE"),
        (2017, 4, "ZZZ", "QB"),
        (2017, 300, "WAS", "QB"),
        (2012, 1, "CLE", "QB"),
        (2025, 1, "CLE", "QB"),
    ),
    "schedules": make_records(
        "season week game_type home_team away_team result",
        (2017, 1, "REG", "WAS", "CLE", 7),
        (2017, 2, "REG", "CLE", "OAK", -3),
        (2017, 3, "REG", "WAS", "OAK", 0),
        (2017, 4, "REG", "OAK", "LAC", None),
        (2017, 5, "REG", "ZZZ", "CLE", 1),
        (2017, 18, "WC", "CLE", "WAS", 10),
        (2020, 1, "REG", "LV", "WAS", 3),
        (2025, 1, "REG", "CLE", "WAS", 3),
    ),
}
CONTROL_TOTALS = [
    ("capital_by_position_year", 3, 2, 0.75 / 32),
    ("capital_by_position_team_year", 9, 8, 1.9375),
    ("win_pct_season", 6, 6, 2.75 + 2 / 3),
    ("missing_history_audit", 3, 2, 5.5),
]


@pytest.fixture(scope="module")
def league(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("league"), **LEAGUE_TABLES)


@pytest.fixture(scope="module")
def outputs(spark, league, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("outputs")
    load_all_outputs(spark, league, str(folder))
    return folder


def assert_csv(folder: Path, columns: str, *expected: tuple) -> None:
    """Assert that the given columns of the CSV output match the expected rows, in order."""
    rows = read_csv_rows(folder)
    assert len(rows) == len(expected)
    for row, expected_row in zip(rows, expected):
        raw_values = [row[name] or None for name in columns.split()]
        parsed_values = [
            float(text) if isinstance(value, int | float) else text
            for text, value in zip(raw_values, expected_row)
        ]
        assert parsed_values == pytest.approx(list(expected_row))


def test_row_counts_at_each_ledger_step(spark, league):
    assert [
        step(spark, league).count()
        for step in (contract_years, cap_charges, cap_ledger)
    ] == [13, 9, 11]


def test_league_panel(outputs):
    assert_csv(
        outputs / "capital_by_position_year",
        "year position draft_pct_lg cap_pct_team cap_pct_lg",
        (2017, "DB", 0.25, 0.125, 0.125 / 32),
        (2017, "QB", 0.65, 0.625, 0.625 / 32),
        (2017, "TE", 0.1, None, None),
    )


def test_team_panel(outputs):
    assert_csv(
        outputs / "capital_by_position_team_year",
        "position draft_pct_lg draft_pct_team team cap_pct_team",
        ("DB", 0.25, 250 / 440, "Commanders", 0.125),
        ("K", 0, 0, "Browns", 0),
        ("QB", 0.4, 0.8, "Browns", 0.25),
        ("QB", 0.19, 190 / 440, "Commanders", 0.375),
        ("RB", 0, 0, "Browns", 0.125),
        ("TE", 0.1, 0.2, None, None),
        ("VDU", 0, 0, "Browns", 0.4375),
        ("VDU", 0, 0, "Commanders", 0.5),
        ("WR", 0, 0, "Browns", 0.125),
    )


def test_standings(outputs):
    assert_csv(
        outputs / "win_pct_season",
        "year win_pct team",
        (2017, 0, "Browns"),
        (2020, 1, "Raiders"),
        (2017, 2 / 3, "Raiders"),
        (2017, 0.75, "Commanders"),
        (2020, 0, "Commanders"),
        (2017, 1, None),
    )


def test_audit_output_is_sorted_by_guaranteed_amount(outputs):
    files = sorted((outputs / "missing_history_audit").glob("part-*"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [(row["player"], row["index"]) for row in rows] == [
        ("P12", 4),
        ("P8", 0),
        ("P10", 2),
    ]


def test_position_vs_rest(spark, outputs, tmp_path):
    columns = "team cap_pct_team cap_total cap_other"
    position_vs_rest(spark, str(outputs), str(tmp_path))
    assert_csv(
        tmp_path / "position_vs_rest",
        columns,
        ("Browns", 0.4375, 0.9375, 0.5),
        ("Commanders", 0.5, 1, 0.5),
    )
    position_vs_rest(spark, str(outputs), str(tmp_path), position="DB")
    assert_csv(tmp_path / "position_vs_rest", columns, ("Commanders", 0.125, 1, 0.875))
    assert position_vs_rest(spark, str(outputs), year=2018).isEmpty()


def test_rerun_after_interruption_overwrites_outputs_and_preserves_inputs(
    spark, samples, league, tmp_path, monkeypatch
):
    def snapshot_inputs() -> dict:
        return {
            path: path.read_bytes()
            for path in Path(league).rglob("*")
            if path.is_file()
        }

    def raise_interrupted(*_):
        raise InterruptedError

    original_inputs = snapshot_inputs()
    (tmp_path / "notes.txt").write_text("not the job's")
    load_all_outputs(spark, f"{samples}/sf0.001", str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "export_team_panel", raise_interrupted)
        load_all_outputs(spark, league, str(tmp_path))
    assert_same_rows(load_all_outputs(spark, league, str(tmp_path)), CONTROL_TOTALS)
    assert snapshot_inputs() == original_inputs and (tmp_path / "notes.txt").exists()


def test_saved_html_page_replaces_value_chart_table(spark, tmp_path):
    for table in LEAGUE_TABLES.keys() - {"value_chart"}:
        append_input_file(tmp_path / "in", table, LEAGUE_TABLES[table])
    html_path = tmp_path / "chart.html"
    html_path.write_text(
        "<table><tr><th>Pick<th>Value<th>Pick<th>Value<tr><td>1<td>1,000<td>2<td>430</table>"
    )
    load_all_outputs(
        spark, str(tmp_path / "in"), str(tmp_path), chart_page=str(html_path)
    )
    expected_shares = [("DB", 0.215), ("QB", 0.69), ("TE", 0.095)]
    assert_csv(
        tmp_path / "capital_by_position_year", "position draft_pct_lg", *expected_shares
    )

    html_path.write_text("<p>moved</p>")
    with pytest.raises(InputError, match="no numbers under Pick and Value"):
        load_all_outputs(spark, str(tmp_path / "in"), chart_page=str(html_path))
    with pytest.raises(InputError, match="saved page .* is missing"):
        load_all_outputs(
            spark, str(tmp_path / "in"), chart_page=str(tmp_path / "other.html")
        )


def test_reports_missing_tables_and_columns_before_writing(spark, league, tmp_path):
    for table in LEAGUE_TABLES.keys() - {"schedules", "contracts"}:
        append_input_file(tmp_path / "in", table, LEAGUE_TABLES[table])
    contracts_df = spark.read.parquet(f"{league}/contracts.parquet").drop("otc_id")
    drop_cap_percent_expr = (
        "transform(cols, e -> struct(e.year, e.team, e.cap_number)) AS cols"
    )
    invalid_df = contracts_df.selectExpr("* EXCEPT (cols)", drop_cap_percent_expr)
    invalid_df.write.parquet(str(tmp_path / "in/contracts.parquet"))
    with pytest.raises(
        InputError,
        match="table contracts lacks otc_id, cols.cap_percent; table schedules is missing",
    ):
        load_all_outputs(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_strict_lookups_reject_duplicate_keys(spark, tmp_path):
    write_inputs(tmp_path, **LEAGUE_TABLES)
    append_input_file(
        tmp_path, "team_mapping_wins", [{"wins_team_abv": "LV", "team": "Raiders"}]
    )
    with pytest.raises(InputError, match="'LV' in team_mapping_wins"):
        load_all_outputs(spark, str(tmp_path), strict_lookups=True)


def test_keep_team_id_identifies_team_for_draft_only_rows(spark, league):
    panel_df = capital_by_position_team_year(spark, league, keep_team_id=True)
    assert_same_rows(
        panel_df.filter("team IS NULL").select("position", "team_id"), [("TE", 1)]
    )


def test_split_within_team_keeps_full_cap_shares_for_traded_player(spark, league):
    ledger_df = cap_ledger(spark, league, rules=Rules(split_within_team=True)).filter(
        "otc_id IN (3, 4)"
    )
    assert_same_rows(
        ledger_df.select("otc_id", "cap_pct_team"),
        [(3, 0.125), (3, 0.125), (4, 0.5), (4, 0.25)],
    )


def test_unplayed_game_handling_and_tie_weight_are_configurable(spark, league):
    standings_df = win_pct_season(
        spark, league, rules=Rules(drop_unplayed=True, tie_weight=0.25, last_year=2017)
    )
    assert_same_rows(
        standings_df.filter("team = 'Raiders'"), [(2017, 0.625, "Raiders")]
    )


def test_year_range_league_size_and_default_pick_value_are_configurable(spark, league):
    rules = Rules(first_year=2012, last_year=2017, league_size=2, default_pick_value=0)
    panel_df = capital_by_position_year(spark, league, rules=rules).filter(
        "position = 'QB'"
    )
    assert_same_rows(
        panel_df, [(2012, "QB", 1.0, 0.5, 0.25), (2017, "QB", 460 / 810, 0.625, 0.3125)]
    )


@pytest.mark.parametrize(
    "settings", [{"first_year": 2025}, {"first_year": 13}, {"league_size": 0}]
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        Rules(**settings)
