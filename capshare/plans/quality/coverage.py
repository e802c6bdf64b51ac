"""Coverage and reconciliation checks for the panels and standings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import (
    collapse_copies,
    filter_not_null,
    union_all,
    unpivot_groups,
)
from capshare.plans.cap.ledger import (
    load_player_shares,
    read_cap_inputs,
    standardise_charges,
)
from capshare.plans.draft.capital import load_priced_picks
from capshare.plans.games.franchises import (
    build_franchise_name_lookup,
    unpivot_game_sides,
    played_games,
)
from capshare.plans.games.standings import (
    is_studied_game,
    label_outcomes,
    compute_season_records,
)
from capshare.rules import SHARE_TOLERANCE, STANDARD, Rules
from capshare.sources.tables import read_table


def reconcile(shares: DataFrame) -> DataFrame:
    """Break down each team-year's source cap charges by how the ledger accounts for them."""
    totals = (
        filter_not_null(shares, "team")
        .groupBy("year", "team")
        .agg(
            sum_or_zero("cap_percent", "charged"),
            sum_or_zero("cap_percent", "without_id", "otc_id IS NULL"),
            sum_or_zero("cap_pct_team", "mapped", "position IS NOT NULL"),
            sum_or_zero("cap_pct_team", "unmapped", "position IS NULL"),
        )
    )
    return totals.selectExpr(
        "year",
        "team",
        "charged",
        "without_id",
        "charged - without_id - mapped - unmapped AS split_away",
        "mapped",
        "unmapped",
        "1 - mapped - unmapped AS vdu",
    ).withColumn("over_cap", F.col("vdu") < -SHARE_TOLERANCE)


def find_incomplete_team_years(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return team-years present in some sources but not all, with a presence flag named after each source."""
    team_years = union_all(
        df.selectExpr("year", "team", f"'{name}' AS source")
        for name, df in sources.items()
    )
    flags = (F.expr(f"bool_or(source = '{name}') AS {name}") for name in sources)
    return (
        filter_not_null(team_years, "team")
        .groupBy("year", "team")
        .agg(*flags)
        .filter(f"NOT ({' AND '.join(sources)})")
    )


def compare_standings(
    schedules: DataFrame, teams: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return franchise-years whose combined exported standings differ from their record in played games.

    The played-game record uses the latest version of each game, regardless of opponent. The export also counts
    duplicates (``repeated_rows``), superseded versions (``corrected_rows``) and ``unplayed_rows``. It omits
    ``uncounted_games``, which have a null week or belong to a team abbreviation with no decided games.
    """
    latest_loads = schedules.groupBy("game_id").agg(
        F.max("loaded_at").alias("last_loaded_at")
    )
    games = join_null_safe(
        collapse_copies(schedules.filter(is_studied_game(rules)).drop("kickoff")),
        latest_loads,
        ["game_id"],
    )
    passthrough = [
        "season",
        "week",
        "copies",
        "result IS NOT NULL AND loaded_at = last_loaded_at AS final",
    ]
    team_games = unpivot_groups(
        games,
        [("home_team", "sign(result)"), ("away_team", "-sign(result)")],
        ["team", "won"],
        passthrough,
    )
    exported_teams = compute_season_records(
        label_outcomes(schedules, rules)
    ).selectExpr("season", "team", "true AS listed")
    team_games = join_null_safe(team_games, exported_teams, ["season", "team"])
    franchise_games = join_null_safe(
        team_games,
        build_franchise_name_lookup(teams),
        {"team": "wins_team_abv"},
        "inner",
    )
    is_countable = "week IS NOT NULL" + (
        " AND won IS NOT NULL" if rules.drop_unplayed else ""
    )
    scored_games = franchise_games.selectExpr(
        "*",
        f"listed IS NOT NULL AND {is_countable} AS counted",
        f"CASE WHEN won > 0 THEN 1D WHEN won < 0 THEN 0D ELSE {float(rules.tie_weight)}D END AS points",
    )
    agg_exprs = [
        "sum(if(counted, copies, 0)) AS counted_games",
        "sum(copies * points) FILTER (WHERE counted) / sum(copies) FILTER (WHERE counted) AS counted_win_pct",
        "count_if(final) AS games",
        "avg(points) FILTER (WHERE final) AS win_pct",
        "counted_win_pct - win_pct AS difference",
        "sum(if(counted, copies - 1, 0)) AS repeated_rows",
        "count_if(counted AND won IS NOT NULL AND NOT final) AS corrected_rows",
        "count_if(counted AND won IS NULL) AS unplayed_rows",
        "count_if(final AND NOT counted) AS uncounted_games",
    ]
    comparison = scored_games.groupBy(F.expr("season AS year"), "name").agg(
        *map(F.expr, agg_exprs)
    )
    mismatches = comparison.filter(
        f"counted_games != games OR abs(difference) > {SHARE_TOLERANCE}"
    )
    return mismatches.withColumnRenamed("name", "team")


def standings_discrepancies(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """List teams whose exported standings are inaccurate due to duplicate, superseded, unplayed or incomplete rows."""
    return compare_standings(
        *(
            read_table(spark, data_dir, name)
            for name in ("schedules", "team_mapping_wins")
        ),
        rules,
    )


def cap_reconciliation(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Reconcile cap charges with the panel per team-year, itemizing the difference and flagging teams over the cap."""
    return reconcile(load_player_shares(spark, data_dir, rules))


def team_year_coverage(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """List the team-years that are missing from the cap, draft or game data."""
    return find_incomplete_team_years(
        {
            "has_cap": standardise_charges(*read_cap_inputs(spark, data_dir), rules),
            "has_draft": load_priced_picks(spark, data_dir, rules).selectExpr(
                "year", "cap_team AS team"
            ),
            "has_games": unpivot_game_sides(played_games(spark, data_dir, rules=rules)),
        }
    )
