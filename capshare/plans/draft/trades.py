"""Draft pick trades: net value per team and ownership chains per pick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null, unpivot_groups
from capshare.plans.draft.charts import pick_value_chart
from capshare.rules import STANDARD, Rules
from capshare.sources.scratch import materialize, release
from capshare.sources.tables import read_table


def build_franchise_id_lookup(teams: DataFrame) -> DataFrame:
    """Map each draft abbreviation to one ``team_id``, keeping the lowest if there are several."""
    return (
        filter_not_null(teams, "draft_team_abv", "team_id")
        .groupBy("draft_team_abv")
        .agg(F.min("team_id").alias("team_id"))
    )


def with_franchises(trades: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the ``giver`` and ``receiver`` franchise IDs, which are null for unmapped abbreviations."""
    for franchise_col, abbreviation_col in (
        ("giver", "giving_team"),
        ("receiver", "receiving_team"),
    ):
        trades = join_null_safe(
            trades,
            build_franchise_id_lookup(teams).toDF(abbreviation_col, franchise_col),
            [abbreviation_col],
        )
    return trades


def with_pick_value(
    df: DataFrame, chart: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Add a ``worth`` column with the pick's maximum chart value, or the default if it is not in the chart."""
    priced_picks = join_null_safe(
        df, chart.groupBy("pick").agg(F.max("fs_val").alias("worth")), ["pick"]
    )
    return priced_picks.fillna(float(rules.default_pick_value), ["worth"])


def compute_trade_balances(
    trades: DataFrame, chart: DataFrame, teams: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the count and value of picks received and given per draft and franchise, after deduplicating rows."""
    trades_in_range = trades.filter(
        F.col("season").between(rules.first_year, rules.last_year)
    ).distinct()
    moves = with_pick_value(
        with_franchises(trades_in_range, teams), chart, rules
    ).filter("giver IS DISTINCT FROM receiver")
    sides = [("receiver", "true"), ("giver", "false")]
    team_moves = filter_not_null(
        unpivot_groups(
            moves, sides, ["team_id", "received"], keep=["season AS year", "worth"]
        ),
        "team_id",
    )
    balances = team_moves.groupBy("year", "team_id").agg(
        F.expr("count_if(received) AS picks_received"),
        F.expr("count_if(NOT received) AS picks_given"),
        sum_or_zero("worth", "value_received", "received"),
        sum_or_zero("worth", "value_given", "NOT received"),
    )
    return balances.withColumn("net_value", F.expr("value_received - value_given"))


def link_moves(trades: DataFrame, teams: DataFrame) -> DataFrame:
    """Link each ``move`` of a pick between two franchises to the receiver's ``next`` move of that pick.

    Moves with null fields are dropped. The next move is the earliest strictly later one, with ties broken by the
    lowest receiver ID. Each window partition holds only one franchise's trades of one pick in one season.
    """
    columns = ["season", "pick", "traded_at", "trade_id", "receiver", "giver"]
    moves = (
        filter_not_null(with_franchises(trades, teams).select(*columns), *columns)
        .filter("giver != receiver")
        .distinct()
    )
    id_exprs = ["season", "pick", f"struct({', '.join(columns[2:])}) AS move"]
    events = unpivot_groups(
        moves,
        [("giver", "true"), ("receiver", "false")],
        ["team_id", "gives"],
        keep=id_exprs,
    )
    window_spec = """PARTITION BY season, pick, team_id ORDER BY move.traded_at DESC, move.trade_id DESC, gives
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"""
    linked = events.withColumn(
        "next", F.expr(f"min(if(gives, move, NULL)) OVER ({window_spec})")
    )
    return linked.filter("NOT gives").select("season", "pick", "move", "next")


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return the chain length (``moves``) and ``last_owner`` for each ``link_moves`` row with no predecessor.

    Uses pointer jumping: each iteration doubles the lookahead, so the number of iterations is logarithmic in the
    length of the longest chain.
    """
    links = materialize(
        links.selectExpr("*", "move.receiver AS last_owner", "1L AS moves")
    )
    join_keys = {"season": "season", "pick": "pick", "next": "move"}
    paths = links.select("*")
    while not filter_not_null(paths, "next").isEmpty():
        lookahead = paths.selectExpr(
            "season", "pick", "move", "struct(next, last_owner, moves) AS ahead"
        )
        extended_paths = join_null_safe(
            filter_not_null(paths, "next"), lookahead, join_keys
        ).selectExpr(
            "season",
            "pick",
            "move",
            "ahead.next",
            "ahead.last_owner",
            "moves + ahead.moves AS moves",
        )
        previous_paths = paths
        paths = materialize(extended_paths.union(paths.filter("next IS NULL")))
        release(previous_paths)
    successors = filter_not_null(links, "next").selectExpr(
        "season", "pick", "next AS move"
    )
    return join_null_safe(paths, successors, successors.columns, "anti")


def build_ownership_chains(
    trades: DataFrame, picks: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build pick ownership chains, marking each as ``confirmed`` if its last owner made the pick."""
    mapped_picks = join_null_safe(
        picks.select("season", "pick", "team"),
        build_franchise_id_lookup(teams).toDF("team", "last_owner"),
        ["team"],
    )
    drafting_teams = mapped_picks.selectExpr(
        "season", "pick", "last_owner", "true AS confirmed"
    ).distinct()
    chains = join_null_safe(
        resolve_chains(link_moves(trades, teams)),
        drafting_teams,
        ["season", "pick", "last_owner"],
    )
    first_move_exprs = "move.trade_id", "move.giver AS first_owner"
    return chains.selectExpr(
        "season",
        "pick",
        *first_move_exprs,
        "last_owner",
        "moves",
        "confirmed IS NOT NULL AS confirmed",
    )


def draft_pick_trades(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Return the chart value each team gained or lost through pick trades in each draft."""
    trades, teams = (
        read_table(spark, data_dir, name)
        for name in ("pick_trades", "draft_team_mapping")
    )
    return compute_trade_balances(
        trades, pick_value_chart(spark, data_dir), teams, rules
    )


def pick_ownership_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each traded pick from its first owner to its last, and check the last against the drafting team."""
    tables = ("pick_trades", "draft_picks", "draft_team_mapping")
    return build_ownership_chains(
        *(read_table(spark, data_dir, name) for name in tables)
    )
