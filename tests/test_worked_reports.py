"""Test the report jobs against hand-calculated results on small synthetic inputs."""

from __future__ import annotations

import math
from itertools import product

import pytest

from capshare import Rules
from capshare.jobs import JOBS
from capshare.plans.quality.lookups import LABEL_LOOKUPS
from capshare.rules import POSITIONS
from tests.support import (
    BASE_TIMESTAMP,
    append_input_file,
    assert_same_rows,
    entry,
    make_records,
    make_wide_chart,
    write_inputs,
)


def make_chart_page(*values: int) -> dict:
    rows = "".join(f"<tr><td>{pick}<td>{value}" for pick, value in enumerate(values, 1))
    return {"html": f"<table><tr><th>Pick<th>Value{rows}</table>"}


STAR_HISTORY = [
    entry(2014, "Otters", 0.25, 30),
    entry(2015, "Otters", 0.5, 75),
    entry(2017, "Otters", 0.125, 25),
]
TRADED_PLAYER_HISTORY = [
    entry(2015, "Otters", 0.25, 37.5),
    entry(2015, "Newts", 0.5, 75),
]
LEAGUE_TABLES = {
    "contracts": make_records(
        "gsis_id otc_id position year_signed years value guaranteed cols",
        (
            "g1",
            1,
            "QB",
            2014,
            2,
            60,
            30,
            [*STAR_HISTORY, entry("Total", "Total", None, 131)],
        ),
        (
            "g1",
            1,
            "QB",
            2015,
            2,
            150,
            math.nan,
            [*STAR_HISTORY, entry("Total", "Total", None, 130)],
        ),
        ("g2", 2, "CB", 2016, 0, 10, 10, TRADED_PLAYER_HISTORY),
        (
            None,
            3,
            "cb",
            2015,
            None,
            None,
            15,
            [entry(2015, "Newts", 1.5), entry(2015, "Newts", 0.5)],
        ),
        (None, None, "QB", 2015, 0, 15, 0, [entry(2015, "Newts", 0.125)]),
        (None, 1, "QB", 2015, 3, None, None, None),
    ),
    "contracts_position_mapping": make_records(
        "contracts_data_position position_mapping", ("QB", "QB"), ("CB", "DB")
    ),
    "draft_position_mapping": make_records(
        "draft_data_position position_mapping",
        ("QB", "QB"),
        ("CB", "DB"),
        ("ED", "DL"),
        ("ED", "LB"),
        ("ATH", None),
    ),
    "draft_team_mapping": make_records(
        "draft_team_abv team_id cap_team", ("OTT", 1, "Otters"), ("NEW", 2, "Newts")
    ),
    "team_mapping_wins": make_records(
        "wins_team_abv team",
        ("O", "Otters"),
        ("N", "Newts"),
        ("V", "Voles"),
        ("V", "Voles"),
    ),
    "value_chart": make_wide_chart((1, 400), (2, 400), (3, 10)),
    "chart_pages": [
        make_chart_page(300, 100, 410),
        make_chart_page(620),
        {"html": None},
    ],
    "draft_picks": make_records(
        "season pick team position gsis_id",
        (2014, 1, "OTT", "QB", "g1"),
        (2014, 2, "NEW", "CB", "g2"),
        (2014, 3, "ott", "QB", "g9"),
        (2014, 4, "ZZZ", "CB", None),
        (2012, 1, "OTT", "ed", None),
    ),
    "schedules": [
        {"season": 2015, "week": 1, "game_type": "REG", **game}
        for game in make_records(
            "home_team away_team result",
            ("O", "N", 7),
            ("N", "V", 0),
            ("V", "O", 3),
            ("O", "?", 1),
        )
    ],
    "pick_trades": [
        {"season": 2014, "traded_at": BASE_TIMESTAMP, **transfer}
        for transfer in make_records(
            "trade_id pick giving_team receiving_team",
            (1, 1, "OTT", "NEW"),
            (1, 1, "OTT", "NEW"),
            (2, 1, "NEW", "OTT"),
            (2, 3, "OTT", "NEW"),
            (3, None, "ZZZ", "OTT"),
            (4, 2, "NEW", "NEW"),
        )
    ],
}
UNPAID_POSITIONS = [position for position in POSITIONS if position not in ("QB", "DB")]
EXPECTED = {
    "team_draft_capital": [(2014, 1, 1, 400.0, 0.4, 1), (2014, 2, 1, 400.0, 0.4, 1)],
    "lookup_set_load": [
        *(
            (f"{feed}_position_mapping", key, 1, 1, "ok")
            for feed in ("contracts", "draft")
            for key in ("QB", "CB")
        ),
        ("draft_position_mapping", "ED", 2, 2, "ambiguous"),
        ("draft_position_mapping", "ATH", 1, 0, "blank"),
        *(("draft_team_mapping", key, 1, 1, "ok") for key in ("OTT", "NEW")),
        *(("team_mapping_wins", key, 1, 1, "ok") for key in "ON"),
        ("team_mapping_wins", "V", 2, 1, "repeated"),
    ],
    "unmapped_labels": [
        ("contract_position", "cb", 1),
        ("draft_position", "ed", 1),
        ("draft_team", "ott", 1),
        ("draft_team", "ZZZ", 1),
        ("game_team", "?", 1),
    ],
    "label_suggestions": [
        ("contract_position", "cb", 1, "CB", "DB", False),
        ("draft_position", "ed", 1, "ED", "DL", True),
        ("draft_position", "ed", 1, "ED", "LB", True),
        ("draft_team", "ott", 1, "OTT", "1", False),
    ],
    "cap_reconciliation": [
        (2014, "Otters", 0.25, 0.0, 0.0, 0.25, 0.0, 0.75, False),
        (2015, "Otters", 0.75, 0.0, 0.125, 0.625, 0.0, 0.375, False),
        (2017, "Otters", 0.125, 0.0, 0.0, 0.125, 0.0, 0.875, False),
        (2015, "Newts", 2.625, 0.125, 1.25, 0.25, 1.0, -0.25, True),
    ],
    "history_total_check": [(0, 1, 131.0, 130.0, 1.0)],
    "history_conflicts": [(3, 2015, "Newts", 2, 0.5, 1.5, 0.5)],
    "missing_history_coverage": [(5, 1, 2015, 3, 2, True)],
    "position_share_trend": [
        (2014, "QB", 1.0, 0.5, -0.5, None, 0.5),
        (2014, "DB", 0.0, 0.5, 0.5, None, 0.5),
        (2015, "QB", 4 / 7, None, None, -3 / 7, 0.5),
        (2015, "DB", 3 / 7, None, None, 3 / 7, 0.5),
        (2017, "QB", 1.0, None, None, None, None),
    ],
    "chart_sensitivity": [
        (0, "QB", 710.0, 0.71),
        (0, "DB", 290.0, 0.29),
        (1, "QB", 810.0, 81 / 119),
        (1, "DB", 380.0, 38 / 119),
    ],
    "pick_cap_return": [
        (2014, 1, "g1", 0.875, 3),
        (2014, 2, "g2", 0.375, 1),
        (2014, 3, "g9", 0.0, 0),
    ],
    "homegrown_cap_share": [
        (2014, "Otters", 0.25, 0.25, 1),
        (2015, "Otters", 0.625, 0.5, 1),
        (2017, "Otters", 0.125, 0.125, 1),
        (2015, "Newts", 1.25, 0.25, 1),
    ],
    "player_team_spells": [
        (1, "Otters", 2014, 2015, 0.75),
        (1, "Otters", 2017, 2017, 0.125),
        (2, "Otters", 2015, 2015, 0.125),
        (2, "Newts", 2015, 2015, 0.25),
        (3, "Newts", 2015, 2015, 1.0),
    ],
    "charge_contract_in_force": [
        (1, 2014, 0, 2014, 1, False),
        (1, 2015, 5, 2015, 1, False),
        (1, 2017, 5, 2015, 3, False),
        (2, 2015, None, None, None, None),
        (3, 2015, 3, 2015, 1, None),
    ],
    "strength_of_schedule": [
        (2015, "Otters", 0.5, 2, 0.5),
        (2015, "Newts", 0.25, 2, 0.5),
        (2015, "Voles", 0.75, 2, 0.5),
    ],
    "roster_continuity": [
        (2014, "Otters", 1, 0, 0.25, 0.0),
        (2015, "Otters", 2, 1, 0.625, 0.5),
        (2017, "Otters", 1, 0, 0.125, 0.0),
        (2015, "Newts", 2, 0, 1.25, 0.0),
    ],
    "contract_cap_shares": [
        (0, 1, 2014, 120.0, 0.25, 0.25),
        (1, 1, 2015, 150.0, 0.5, None),
        (2, 2, 2016, None, None, None),
        (3, 3, 2015, 150.0, None, 0.1),
        (4, None, 2015, 150.0, None, 0.0),
        (5, 1, 2015, 150.0, None, None),
    ],
    "draft_pick_trades": [
        (2014, 1, 2, 2, 590.0, 410.0, 180.0),
        (2014, 2, 2, 1, 410.0, 400.0, 10.0),
    ],
    "pick_ownership_chains": [
        (2014, 1, 1, 1, 1, 2, True),
        (2014, 3, 2, 1, 2, 1, False),
    ],
    "team_year_coverage": [
        (2014, "Otters", True, True, False),
        (2015, "Otters", True, False, True),
        (2017, "Otters", True, False, False),
        (2014, "Newts", False, True, False),
        (2015, "Newts", True, False, True),
        (2015, "Voles", False, False, True),
    ],
    "franchise_panel": [
        (2014, "Otters", "QB", 0.25, 1, 400.0, 1.0),
        (2014, "Otters", "VDU", 0.75, 0, 0.0, 0.0),
        (2014, "Newts", "DB", 0.0, 1, 400.0, 1.0),
        (2015, "Otters", "QB", 0.5, 0, 0.0, 0.0),
        (2015, "Otters", "DB", 0.125, 0, 0.0, 0.0),
        (2015, "Otters", "VDU", 0.375, 0, 0.0, 0.0),
        (2015, "Newts", "QB", 0.0, 0, 0.0, 0.0),
        (2015, "Newts", "DB", 0.25, 0, 0.0, 0.0),
        (2015, "Newts", "VDU", -0.25, 0, 0.0, 0.0),
        (2017, "Otters", "QB", 0.125, 0, 0.0, 0.0),
        (2017, "Otters", "VDU", 0.875, 0, 0.0, 0.0),
    ],
    "position_spend_standing": [
        (2014, "Otters", "QB", 0.25, 0.75, 0.25, None, 1),
        (2014, "Otters", "VDU", 0.75, 0.25, 0.75, None, 1),
        (2015, "Otters", "QB", 0.5, 0.5, 0.25, math.sqrt(0.5), 1),
        (2015, "Otters", "DB", 0.125, 0.875, 0.1875, -math.sqrt(0.5), 2),
        (2015, "Otters", "VDU", 0.375, 0.625, 0.0625, math.sqrt(0.5), 1),
        (2015, "Newts", "QB", 0.0, 0.0, 0.25, -math.sqrt(0.5), 2),
        (2015, "Newts", "DB", 0.25, -0.25, 0.1875, math.sqrt(0.5), 1),
        (2015, "Newts", "VDU", -0.25, 0.25, 0.0625, -math.sqrt(0.5), 2),
        (2017, "Otters", "QB", 0.125, 0.875, 0.125, None, 1),
        (2017, "Otters", "VDU", 0.875, 0.125, 0.875, None, 1),
    ],
    "top_cap_charges": [
        (2014, "Otters", 1, 1, None, 0.25),
        (2015, "Otters", 1, 1, None, 0.5),
        (2015, "Otters", 2, 2, None, 0.125),
        (2015, "Newts", 1, 3, None, 1.0),
        (2015, "Newts", 2, 2, None, 0.25),
        (2017, "Otters", 1, 1, None, 0.125),
    ],
    # Only the 2015 Otters and Newts have both cap charges and games, with win percentages of 0.5 and 0.25.
    "allocation_win_correlation": [
        ("cap", "QB", 0, 2, 1.0),
        ("cap", "DB", 0, 2, -1.0),
        *(("cap", position, 0, 2, None) for position in UNPAID_POSITIONS),
        *(("draft", position, 0, 2, None) for position in POSITIONS),
        *(
            (*measure, 0, None)
            for measure in product(["cap", "draft"], POSITIONS, [1, 2, 3])
        ),
    ],
    "win_pct_by_spend_quintile": [
        ("QB", 1, 1, 0.0, 0.25),
        ("QB", 3, 1, 0.5, 0.5),
        ("DB", 1, 1, 0.125, 0.5),
        ("DB", 3, 1, 0.25, 0.25),
        ("VDU", 1, 1, -0.25, 0.25),
        ("VDU", 3, 1, 0.375, 0.5),
        *((position, 1, 1, 0.0, 0.25) for position in UNPAID_POSITIONS),
        *((position, 3, 1, 0.0, 0.5) for position in UNPAID_POSITIONS),
    ],
    # The exported standings correctly include the Otters' win over an unmapped team.
    "standings_discrepancies": [],
}


@pytest.fixture(scope="module")
def league(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("league"), **LEAGUE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, league, name):
    assert_same_rows(JOBS[name](spark, league), EXPECTED[name])


def test_allocation_cube_aggregates_all_grouping_sets(spark, league):
    aggregate_rows = [
        *((team, "QB", 1, 0.25, 1, 400.0) for team in ("Otters", None)),
        *((team, "VDU", 1, 0.75, 0, 0.0) for team in ("Otters", None)),
        *((team, "DB", 1, 0.0, 1, 400.0) for team in ("Newts", None)),
        ("Otters", None, 2, 1.0, 1, 400.0),
        ("Newts", None, 1, 0.0, 1, 400.0),
        (None, None, 3, 1.0, 2, 800.0),
    ]
    cube_df = JOBS["allocation_cube"](
        spark, league, rules=Rules(first_year=2014, last_year=2014)
    )
    assert_same_rows(
        cube_df, [(year, *row) for year in (2014, None) for row in aggregate_rows]
    )


def test_pick_value_curve_pools_high_return_late_pick_with_earlier_picks(
    spark, tmp_path
):
    picks = [
        *LEAGUE_TABLES["draft_picks"],
        {"season": 2014, "pick": 5, "gsis_id": "g1"},
    ]
    curve_df = JOBS["pick_value_curve"](
        spark, write_inputs(tmp_path, **{**LEAGUE_TABLES, "draft_picks": picks})
    )
    pooled_rows = [
        (2, 1, 0.375, 1.25 / 3, 400.0),
        (3, 1, 0.0, 1.25 / 3, 10.0),
        (5, 1, 0.875, 1.25 / 3, 190.0),
    ]
    assert_same_rows(curve_df, [(1, 1, 0.875, 0.875, 400.0), *pooled_rows])


def test_career_survival_right_censors_active_careers(spark, tmp_path):
    draft_seasons = {"never paid": 2020, "gap": 2020, "two ids": 2021, "playing": 2023}
    picks = [
        {"season": season, "round": 1, "position": "QB", "gsis_id": gsis_id}
        for gsis_id, season in draft_seasons.items()
    ]
    contracts = make_records(
        "gsis_id otc_id cols",
        (
            "never paid",
            1,
            [
                entry(2019, "Otters", 0.1),
                entry(2021, "Otters", 0.0),
                entry(2022, "Otters", math.nan),
            ],
        ),
        (
            "gap",
            2,
            [
                entry(2020, "Otters", 0.1),
                entry(2022, None, 0.1),
                entry(2025, "Otters", 0.1),
            ],
        ),
        ("two ids", 3, None),
        (None, 3, [entry(2021, "Newts", 0.1)]),
        ("playing", 4, [entry(2024, "Newts", 0.1)]),
    )
    data_dir = write_inputs(
        tmp_path,
        **{**LEAGUE_TABLES, "draft_picks": picks * 2, "contracts": contracts * 2},
    )
    survival_steps = [(0, 4, 1, 0.75), (1, 3, 1, 0.5), (2, 1, 0, 0.5), (3, 1, 1, 0.0)]
    assert_same_rows(
        JOBS["career_survival"](spark, data_dir),
        [("QB", 1, *step) for step in survival_steps],
    )


def test_contract_feed_validation_reports_each_rule_violation(spark, tmp_path):
    invalid_history = [
        None,
        entry("TBD", "Otters", math.nan),
        entry(" 2015 ", None, -0.1),
        entry(2016, "Otters", 1.0),
    ]
    contracts = make_records(
        "otc_id cols",
        (None, None),
        (1, [entry("Total", "Total", 2.0)]),
        (2, invalid_history),
        (3, STAR_HISTORY),
    )
    expected = [(0, "no_player_id", 0), (0, "no_history", 0), (1, "empty_history", 0)]
    expected += [
        (2, "bad_year", 2),
        (2, "no_team", 2),
        (2, "no_share", 2),
        (2, "share_out_of_range", 1),
    ]
    assert_same_rows(
        JOBS["contract_feed_validation"](
            spark, write_inputs(tmp_path, contracts=contracts)
        ),
        expected,
    )


def test_game_feed_validation_reports_each_rule_violation(spark, tmp_path):
    feed_records = make_records(
        "game_id week away_team result loaded_at",
        *[("announced", 1, "N", None, BASE_TIMESTAMP)] * 2,
        ("announced", 1, "N", 7, BASE_TIMESTAMP.replace(day=2)),
        ("alone", 1, "O", 0, BASE_TIMESTAMP),
        ("garbled", None, "n", 3, BASE_TIMESTAMP),
    )
    games = [
        {"season": 2015, "game_type": "REG", "home_team": "O", **record}
        for record in feed_records
    ]
    actual_df = JOBS["game_feed_validation"](
        spark, write_inputs(tmp_path, **{**LEAGUE_TABLES, "schedules": games})
    )
    expected = [
        ("announced", "no_result", 2),
        ("announced", "superseded", 2),
        ("announced", "repeated", 1),
    ]
    expected += [
        ("alone", "same_team", 1),
        ("garbled", "missing_field", 1),
        ("garbled", "unknown_team", 1),
    ]
    assert_same_rows(actual_df, expected)


def test_draft_feed_validation_reports_each_rule_violation(spark, tmp_path):
    picks = make_records(
        "season pick team position gsis_id",
        *[(2014, 1, "OTT", "QB", "g1")] * 2,
        (2014, 9, "NEW", "CB", "g2"),
        (2015, 2, "NEW", "ED", "g1"),
        (None, None, "OTT", "QB", None),
    )
    actual_df = JOBS["draft_feed_validation"](
        spark, write_inputs(tmp_path, **{**LEAGUE_TABLES, "draft_picks": picks})
    )
    assert_same_rows(
        actual_df,
        [(2014, 3, 0, 1, 2, 1, 0), (2015, 1, 0, 0, 1, 0, 1), (None, 1, 1, 0, 0, 1, 0)],
    )


def test_feed_profile_computes_column_statistics(spark, league):
    profile = {
        row[:2]: row[2:] for row in JOBS["feed_profile"](spark, league).collect()
    }
    assert profile["contracts", "guaranteed"] == (6, 2, 4)
    assert profile["contracts", "cols.cap_percent"] == (13, 2, 4)
    assert profile["draft_picks", "team"] == (5, 0, 4)
    assert profile["schedules", "kickoff"] == (4, 4, 0)


def test_appending_suggested_mappings_resolves_unmapped_labels(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **LEAGUE_TABLES)
    for suggestion in JOBS["label_suggestions"](spark, data_dir).collect():
        lookup_table, key_col, target_col = LABEL_LOOKUPS[suggestion.source]
        value = int(suggestion.target) if target_col == "team_id" else suggestion.target
        append_input_file(
            data_dir, lookup_table, [{key_col: suggestion.label, target_col: value}]
        )
    assert_same_rows(
        JOBS["unmapped_labels"](spark, data_dir),
        [("draft_team", "ZZZ", 1), ("game_team", "?", 1)],
    )


def test_standings_discrepancies_are_counted_by_cause(spark, tmp_path):
    feed_records = [
        ("copied", 1, 7, 1),
        ("copied", 1, 7, 1),
        ("corrected", 1, 7, 1),
        ("corrected", 1, -7, 2),
        ("announced", 1, None, 1),
        ("announced", 1, 7, 2),
        ("undated", None, 7, 1),
        ("right", 1, 7, 1),
    ]
    defaults = {"season": 2015, "game_type": "REG", "away_team": "unmapped"}
    games = [
        {
            **defaults,
            "game_id": team,
            "home_team": team,
            "week": week,
            "result": margin,
            "loaded_at": BASE_TIMESTAMP.replace(day=day),
        }
        for team, week, margin, day in feed_records
    ]
    team_mapping = make_records(
        "wins_team_abv team", *((team, team) for team, *_ in feed_records)
    )
    actual_df = JOBS["standings_discrepancies"](
        spark, write_inputs(tmp_path, schedules=games, team_mapping_wins=team_mapping)
    )
    expected = [
        (2015, "copied", 2, 1.0, 1, 1.0, 0.0, 1, 0, 0, 0),
        (2015, "corrected", 2, 0.5, 1, 0.0, 0.5, 0, 1, 0, 0),
        (2015, "announced", 2, 0.75, 1, 1.0, -0.25, 0, 0, 1, 0),
        (2015, "undated", 0, None, 1, 1.0, None, 0, 0, 0, 1),
    ]
    assert_same_rows(actual_df, expected)
