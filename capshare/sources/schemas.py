"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable

# Struct fields of an entry in a contract's cap history.
ENTRY_FIELDS = {
    "year": "string",
    "team": "string",
    "cap_number": "double",
    "cap_percent": "double",
}

# Number of (pick, value) column pairs in the wide-format value chart.
CHART_PAIRS = 8


def chart_column_pairs(
    pick_prefix: str, value_prefix: str, separator: str
) -> list[tuple[str, str]]:
    """Return a wide chart's (pick, value) column names. The first pair has no suffix; the rest are numbered from 1."""
    suffixes = [f"{separator}{index}" if index else "" for index in range(CHART_PAIRS)]
    return [(pick_prefix + suffix, value_prefix + suffix) for suffix in suffixes]


def history_type(fields: Iterable[str]) -> str:
    """Return the DDL type of a cap history array containing only the given struct fields."""
    return (
        "array<struct<"
        + ",".join(f"{name}:{ENTRY_FIELDS[name]}" for name in fields)
        + ">>"
    )


FEED_SCHEMAS = {
    "contracts": {
        "feed_row": "bigint",
        "player": "string",
        "gsis_id": "string",
        "otc_id": "bigint",
        "position": "string",
        "team": "string",
        "year_signed": "int",
        "years": "int",
        "value": "double",
        "guaranteed": "double",
        "cols": history_type(ENTRY_FIELDS),
        "scraped_at": "timestamp_ntz",
    },
    "draft_picks": {
        "season": "int",
        "round": "int",
        "pick": "int",
        "team": "string",
        "gsis_id": "string",
        "pfr_player_name": "string",
        "position": "string",
        "category": "string",
        "side": "string",
    },
    "schedules": {
        "game_id": "string",
        "season": "int",
        "week": "int",
        "game_type": "string",
        "home_team": "string",
        "away_team": "string",
        "result": "int",
        "kickoff": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
}

# In each lookup table, the first column is the key and the second is the mapped value.
LOOKUP_SCHEMAS = {
    "contracts_position_mapping": {
        "contracts_data_position": "string",
        "position_mapping": "string",
    },
    "draft_position_mapping": {
        "draft_data_position": "string",
        "position_mapping": "string",
        "side": "string",
    },
    "draft_team_mapping": {
        "draft_team_abv": "string",
        "team_id": "bigint",
        "cap_team": "string",
    },
    "team_mapping_wins": {"wins_team_abv": "string", "team": "string"},
}

# These tables are maintained manually in spreadsheets, so they may also be supplied as CSV.
SHEET_SCHEMAS = {
    **LOOKUP_SCHEMAS,
    "value_chart": {
        name: "double"
        for pair in chart_column_pairs("pick", "value", "_")
        for name in pair
    },
}

TABLE_SCHEMAS = {
    **FEED_SCHEMAS,
    **SHEET_SCHEMAS,
    "chart_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "pick_trades": {
        "trade_id": "bigint",
        "season": "int",
        "pick": "int",
        "giving_team": "string",
        "receiving_team": "string",
        "traded_at": "timestamp_ntz",
    },
}


def get_schema_ddl(table_name: str, entry_fields: Iterable[str] = ENTRY_FIELDS) -> str:
    """Return a table's schema as a DDL string, with cap history structs pruned to ``entry_fields``."""
    columns = dict(TABLE_SCHEMAS[table_name])
    if "cols" in columns:
        columns["cols"] = history_type(entry_fields)
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
