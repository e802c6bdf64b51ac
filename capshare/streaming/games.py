"""Streaming jobs for the schedule feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.incremental.games import GAMES, merge_games
from capshare.incremental.store import Commit, StoredTable, TableStore
from capshare.operators.reshape import filter_not_null
from capshare.plans.games.franchises import (
    RECORD_AGGREGATES,
    select_franchise_games,
    aggregate_records,
    with_win_pct,
)
from capshare.rules import STANDARD, Rules
from capshare.sources.scratch import output_path, temporary_table
from capshare.sources.tables import read_table, stream_table
from capshare.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    deduplicate_stream,
    start_merge_stream,
    await_queries,
)

WEEKLY_AGGREGATIONS = {
    "reports": "count(*)",
    "home_wins": "count_if(result > 0)",
    "away_wins": "count_if(result < 0)",
    "ties": "count_if(result = 0)",
    "margin": "sum(result)",
    "late_reports": "count_if(loaded_at > kickoff + INTERVAL 24 HOURS)",
}

TEAM_RECORDS = StoredTable(
    "records",
    "year int, team string, games bigint, wins bigint, losses bigint, ties bigint, margin bigint",
    keys=["year", "team"],
)
WEEKLY_TOTALS = StoredTable(
    "weeks",
    "week_start date, reports bigint, home_wins bigint, away_wins bigint, ties bigint, margin bigint, "
    "late_reports bigint",
    keys=["week_start"],
)


def merge_standings(
    commit: Commit, schedules: DataFrame, teams: DataFrame, rules: Rules = STANDARD
) -> None:
    """Upsert the batch's newer game rows, add their results to the standings, and retract the superseded results."""
    upserted_games = merge_games(commit, schedules)
    replaced_games = commit.store.read(GAMES.name, matching=upserted_games)
    additions, retractions = (
        aggregate_records(select_franchise_games(games, teams, rules))
        for games in (upserted_games, replaced_games)
    )
    commit.add(
        TEAM_RECORDS.name,
        additions.union(
            retractions.selectExpr(
                *TEAM_RECORDS.keys, *(f"-{name}" for name in RECORD_AGGREGATES)
            )
        ),
    )


def merge_reports(commit: Commit, reports: DataFrame) -> None:
    """Add new, already deduplicated reports to the totals for their kickoff week. Weeks start on Monday."""
    week_start = F.expr("date_sub(date(kickoff), weekday(date(kickoff))) AS week_start")
    weekly_totals = reports.groupBy(week_start).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in WEEKLY_AGGREGATIONS.items())
    )
    with temporary_table(weekly_totals) as materialized_df:
        commit.add(WEEKLY_TOTALS.name, materialized_df)


def stream_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Maintain live franchise standings. A corrected or withdrawn result supersedes the previous one."""
    store = TableStore(
        spark,
        output_path(spark, output_dir, "live_standings"),
        GAMES,
        TEAM_RECORDS,
        rules=rules,
    )
    teams = read_table(spark, data_dir, "team_mapping_wins")
    schedules = stream_table(spark, data_dir, "schedules", pace.files_per_batch)
    await_queries(
        start_merge_stream(
            schedules, store, partial(merge_standings, teams=teams, rules=rules), pace
        )
    )
    return with_win_pct(store.read(TEAM_RECORDS.name).filter("games > 0"), rules)


def stream_weekly_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track schedule feed metrics by kickoff week: results reported, home advantage and reports over 24 hours late."""
    store = TableStore(
        spark, output_path(spark, output_dir, "live_weekly_results"), WEEKLY_TOTALS
    )
    reports = filter_not_null(
        stream_table(spark, data_dir, "schedules", pace.files_per_batch),
        "kickoff",
        "result",
    )
    # Rows with the same game_id and loaded_at are duplicates, so unused columns can be left out of the state store.
    distinct_reports = deduplicate_stream(
        reports.select("game_id", "loaded_at", "kickoff", "result")
    )
    await_queries(start_merge_stream(distinct_reports, store, merge_reports, pace))
    metric_exprs = (
        "margin / reports AS mean_margin" if name == "margin" else name
        for name in WEEKLY_AGGREGATIONS
    )
    return store.read(WEEKLY_TOTALS.name).selectExpr("week_start", *metric_exprs)
