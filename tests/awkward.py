"""Synthetic data for a small league, with a high rate of every kind of source data quality issue."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests.support import BASE_TIMESTAMP, entry, make_records, make_wide_chart

PLAYER_NAMES = [
    *(
        "Ann Lee",
        "ann lee",
        "Anne Leigh",
        "An Le",
        "A",
        "Al",
        "Zoë Ñu",
        "李 明",
        "😀 Smile",
        "007",
        "#1",
        "-",
        "",
    ),
    *(
        " padded ",
        'Lee, "Doc"',
        "two\nlines",
        "dos\r\nlines",
        "back\\slash\\",
        '"',
        "NULL",
        "\\N",
        None,
    ),
]
TEAMS = ["Otters", "Otters", "Newts", "Newts", "Redskins", "Washington", "Commanders"]
TEAMS += [" Otters", "049", 'É, "x"', "", None]
ABBREVIATIONS = [
    "OTT",
    "OTT",
    "OLD",
    "NEW",
    "NEW",
    "WAS",
    "WAS",
    "NIN",
    "TWO",
    "ott",
    "TIE",
    "",
    "XXX",
    None,
]
POSITIONS = [
    "QB",
    "QB",
    "CB",
    "S",
    "FB",
    "ED/LB",
    "ATH",
    "DEAD",
    "BLANK",
    "qb",
    "",
    None,
]
YEARS = [
    "2012",
    "2013",
    "2016",
    "2017",
    "2017",
    "2017",
    "2018",
    "2023",
    "2024",
    "2025",
    " 2017 ",
    "2017\n",
    "\t2017",
]
INVALID_YEARS = [
    "2017*",
    "+201",
    "２０１７",
    "2017.0",
    "0000",
    "TBD",
    "Total",
    "",
    None,
]
SHARES = [0.0, -0.0, 0.001, 0.05, 0.05, 0.125, 0.3, 0.7, 1.5, -0.02, math.nan, None]
SEASONS = [
    2012,
    2013,
    2016,
    2017,
    2017,
    2017,
    2018,
    2021,
    2023,
    2024,
    2025,
    2026,
    0,
    None,
]
PLAYER_IDS = [None, -1, 0, 2**62 + 1, 2**62 + 2, *range(1, 20)]
GSIS_IDS = [None, None, None, "", "g1 ", *(f"g{number}" for number in range(20))]
HTML_CELLS = ["1", "2", "2", "33.0", " 7&nbsp;", "<b>3,000</b>", "0", "12.75"]
HTML_CELLS += ["", "n/a", "1.", "-4", "1234567890", "&amp;lt;5"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    position_groups = [
        ("QB", "QB"),
        ("CB", "DB"),
        ("S", "DB"),
        ("FB", "RB"),
        ("FB", "RB"),
        ("ED/LB", "DL"),
        ("ED/LB", "LB"),
    ]
    position_groups += [
        ("ATH", None),
        (None, "LB"),
        ("DEAD", "VDU"),
        ("BLANK", ""),
        ("UNUSED", "K"),
    ]
    franchises = [
        ("OTT", 1, "Otters"),
        ("OLD", 1, "Otters"),
        ("NEW", 2, "Newts"),
        ("NEW", 2, "Newts"),
    ]
    franchises += [
        ("NIN", 4, "049"),
        ("WAS", 3, "Commanders"),
        ("TWO", 2, "Otters"),
        ("TWO", None, "Newts"),
    ]
    franchises += [
        ("", 5, ""),
        ("OLD", 6, None),
        (None, 7, 'É, "x"'),
        (None, None, None),
    ]
    pick_values = [
        (1, 400),
        (2.9, 250),
        (2, 200),
        (3, None),
        (None, 9),
        (4, math.nan),
        (math.nan, 9),
    ]
    pick_values += [(3e9, 1), (7, 0), (-0.5, 3)]
    return {
        "contracts": _generate_contracts(rng),
        "draft_picks": _with_duplicates(rng, [_generate_pick(rng) for _ in range(300)]),
        "schedules": _with_duplicates(
            rng, [_generate_game(rng, minute) for minute in range(400)]
        ),
        "chart_pages": [_generate_page(rng) for _ in range(14)],
        "value_chart": make_wide_chart(*pick_values),
        "contracts_position_mapping": make_records(
            "contracts_data_position position_mapping", *position_groups
        ),
        "draft_position_mapping": make_records(
            "draft_data_position position_mapping", *position_groups
        ),
        "draft_team_mapping": make_records(
            "draft_team_abv team_id cap_team", *franchises
        ),
        "team_mapping_wins": make_records(
            "wins_team_abv team", *((abbr, name) for abbr, _, name in franchises)
        ),
        "pick_trades": _with_duplicates(
            rng,
            [
                transfer
                for trade_id in range(150)
                for transfer in _generate_trade(rng, trade_id)
            ],
        ),
    }


def with_hot_keys(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Add skew with two placeholder player IDs: one on enough contracts to be a hot key, one drafted by many teams."""
    rng = random.Random(0)
    team_mappings = make_records(
        "draft_team_abv team_id cap_team",
        *((f"C{n}", 100 + n, f"Club {n}") for n in range(12)),
    )
    placeholders = [{"otc_id": 0}] * 1200 + [{"gsis_id": "unknown"}] * 30
    contracts = [
        {**_generate_contract(rng), "feed_row": 10_000 + n, **ids}
        for n, ids in enumerate(placeholders)
    ]
    drafting_teams = [
        *ABBREVIATIONS,
        *(mapping["draft_team_abv"] for mapping in team_mappings),
    ]
    picks = [
        {**_generate_pick(rng), "gsis_id": "unknown", "team": team}
        for team in drafting_teams
    ]
    extra_rows = {
        "contracts": contracts,
        "draft_picks": picks,
        "draft_team_mapping": team_mappings,
    }
    return {name: rows + extra_rows.get(name, []) for name, rows in tables.items()}


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows[:30], k=40)
    return rng.sample(rows, len(rows))


def _generate_contracts(rng: random.Random) -> list[dict]:
    rows = _with_duplicates(rng, [_generate_contract(rng) for _ in range(300)])
    row_numbers = rng.sample([*range(-50, 500), *range(2**60, 2**60 + 50)], len(rows))
    hour_offsets = [0, 0, 1, 167, 168, 168, 169, 400, 900]
    return [
        {
            **row,
            "feed_row": row_number,
            "scraped_at": BASE_TIMESTAMP - timedelta(hours=rng.choice(hour_offsets)),
        }
        for row, row_number in zip(rows, row_numbers)
    ]


def _generate_contract(rng: random.Random) -> dict:
    def generate_entry() -> dict | None:
        year = rng.choice(YEARS * 2 + INVALID_YEARS)
        team = rng.choice([*TEAMS, "Total", "Total", "TOTAL"])
        return (
            None
            if rng.random() < 0.05
            else entry(year, team, rng.choice(SHARES), rng.choice(SHARES))
        )

    return {
        "player": rng.choice(PLAYER_NAMES),
        "gsis_id": rng.choice(GSIS_IDS) if rng.random() < 0.15 else None,
        "otc_id": rng.choice(PLAYER_IDS),
        "position": rng.choice(POSITIONS),
        "team": rng.choice(TEAMS),
        "year_signed": rng.choice([*SEASONS, -5, 1, 2**31 - 1]),
        "years": rng.choice([None, -1, 0, 1, 2, 4, 2**31 - 1]),
        "value": rng.choice(SHARES),
        "guaranteed": rng.choice(SHARES),
        "cols": (
            None
            if rng.random() < 0.25
            else [generate_entry() for _ in range(rng.randrange(5))]
        ),
    }


def _generate_pick(rng: random.Random) -> dict:
    return {
        "season": rng.choice(SEASONS),
        "round": rng.choice([1, 2, None]),
        "pick": rng.choice([0, 1, 1, 2, 3, 4, 7, 33, 300, -1, None]),
        "team": rng.choice(ABBREVIATIONS),
        "gsis_id": rng.choice(
            [None, rng.choice(GSIS_IDS), f"once{rng.randrange(200)}"]
        ),
        "pfr_player_name": rng.choice(PLAYER_NAMES),
        "position": rng.choice(POSITIONS),
    }


def _generate_trade(rng: random.Random, trade_id: int) -> list[dict]:
    teams = rng.choices(ABBREVIATIONS, k=2)
    season = rng.choice(SEASONS)
    return [
        {
            "trade_id": trade_id,
            "season": rng.choice([season] * 9 + [2017]),
            "pick": rng.choice([0, 1, 1, 1, 2, 2, 4, 7, 33, 300, None]),
            "giving_team": teams[side % 2],
            "receiving_team": rng.choice([teams[1 - side % 2]] * 9 + ["WAS"]),
            "traded_at": rng.choice(
                [
                    BASE_TIMESTAMP,
                    BASE_TIMESTAMP,
                    BASE_TIMESTAMP + timedelta(minutes=1),
                    BASE_TIMESTAMP - timedelta(days=1),
                    None,
                ]
            ),
        }
        for side in range(rng.randint(1, 4))
    ]


def _generate_game(rng: random.Random, minute: int) -> dict:
    loaded_at = datetime(2017, 3, 13) + timedelta(
        days=rng.randrange(-2, 9), minutes=minute
    )
    delay = rng.choice(
        [
            timedelta(hours=24),
            timedelta(hours=24, microseconds=1),
            timedelta(minutes=minute),
            None,
        ]
    )
    return {
        "game_id": f"game-{rng.randrange(280)}",
        "season": rng.choice(SEASONS),
        "week": rng.choice([1, 2, 3, -1, None]),
        "game_type": rng.choice([*["REG"] * 12, "reg", "WC", None]),
        "home_team": rng.choice(ABBREVIATIONS),
        "away_team": rng.choice(ABBREVIATIONS),
        "result": rng.choice([7, 3, -3, -10, 21, 0, None]),
        "kickoff": None if delay is None else loaded_at - delay,
        "loaded_at": loaded_at,
    }


def _generate_page(rng: random.Random) -> dict:
    def render_row(cells: list[str]) -> str:
        tr, td = rng.choice([("tr", "td"), ("TR", "TH")])
        return (
            f'<{tr} class="r">'
            + "\n".join(f"<{td} align=right>{cell}</{td}>" for cell in cells)
            + f"</{tr}>"
        )

    headers = rng.choices(["Note", "", "pick"], k=rng.randrange(3)) + [
        "Pick",
        " <i>Value</i> ",
    ] * rng.randrange(10)
    body = "".join(
        render_row(rng.choices(HTML_CELLS, k=rng.randrange(len(headers) + 3)))
        for _ in range(rng.randrange(6))
    )
    table = (
        f"<Table id=a><thead>{render_row(headers)}</thead><tbody>{body}</tbody></TABLE>"
    )
    second_table = (
        f"<table>{render_row(['Pick', 'Value'])}{render_row(['1', '5'])}</table>"
    )
    html = rng.choice(
        [
            table,
            table,
            table,
            f"<p>a table</p>{table}{second_table}",
            "<p>none</p>",
            None,
        ]
    )
    return {
        "html": html,
        "fetched_at": BASE_TIMESTAMP + timedelta(hours=rng.randrange(3)),
    }
