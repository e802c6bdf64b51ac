"""The cap ledger: each player's share of each team's salary cap per year.

The feed repeats a player's full history on each of their contracts, sometimes with a different position or a revised
entry. Charges are therefore standardised, then deduplicated, then divided by the player's number of remaining charges
in that year. Each team's unallocated cap goes to a balancing row. The order of these steps matters, and rows with an
unmapped position or an unknown team are included in all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.labels import recode
from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import union_all, unpivot_groups
from capshare.operators.shares import remainder_by, with_group_count
from capshare.operators.skew import find_hot_keys
from capshare.plans.contracts.history import explode_yearly_entries
from capshare.rules import STANDARD, VDU, VDU_PLAYER, Rules
from capshare.sources.tables import read_contracts, read_table

CHARGE_FIELDS = ("year", "team", "cap_percent")
CHARGE_COLUMNS = ("player", "otc_id", "year", "team", "position", "cap_percent")
CHARGE_SCHEMA = "player string, otc_id bigint, year int, team string, position string, cap_percent double"
LEDGER_COLUMNS = (
    "player",
    "otc_id",
    "year",
    "team",
    "position",
    "num_positions",
    "cap_pct_team",
)
CELL_KEY = ("year", "team", "position")


def standardise_charges(
    contracts_df: DataFrame, positions: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the study period's history entries with current franchise names and position groups, keeping duplicates.

    This requires no shuffle, and ``contracts_df`` may be a streaming DataFrame.
    """
    mapped_df = join_null_safe(
        contracts_df, positions, {"position": "contracts_data_position"}
    )
    entries_df = explode_yearly_entries(
        mapped_df, ["player", "otc_id", "position_mapping"], rules.years
    )
    standardised_cols = {
        "team": recode("team", rules.team_aliases),
        "position": F.col("position_mapping"),
        # Adding zero normalises -0.0 to 0.0; streaming state would otherwise treat them as different keys.
        "cap_percent": F.expr("cap_percent + 0D"),
    }
    return entries_df.withColumns(standardised_cols).select(*CHARGE_COLUMNS)


def get_split_keys(rules: Rules) -> list[str]:
    """Return the grouping keys within which charges are counted and split evenly."""
    return ["otc_id", "year", "team"] if rules.split_within_team else ["otc_id", "year"]


def divide_charges(counted_df: DataFrame) -> DataFrame:
    """Add ``cap_pct_team``, the charge divided by its ``num_positions``."""
    return counted_df.withColumn(
        "cap_pct_team", F.expr("try_divide(cap_percent, num_positions)")
    )


def split_charges(
    contracts_df: DataFrame, positions: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Build the ledger's player rows: each distinct charge with ``num_positions`` and its share ``cap_pct_team``.

    Both are null when the player id is null. Charges are shuffled once, by player, and both deduplication and counting
    reuse that partitioning. Hot keys (players with very many contracts) are pre-aggregated before the shuffle instead.
    """
    player_key = F.expr("coalesce(otc_id, xxhash64(player)) AS _owner")
    keys = [*get_split_keys(rules), "_owner"]
    charges_df = standardise_charges(contracts_df, positions, rules).select(
        "*", player_key
    )
    is_hot_key = find_hot_keys(contracts_df.select(player_key), "_owner")
    non_hot_df = (
        (charges_df if is_hot_key is None else charges_df.filter(~is_hot_key))
        .repartition("_owner")
        .distinct()
    )
    counted_df = with_group_count(
        non_hot_df, keys, "cap_percent", "num_positions", None
    )
    if is_hot_key is not None:
        hot_df = charges_df.filter(is_hot_key).distinct()
        counted_df = counted_df.union(
            with_group_count(
                hot_df, keys, "cap_percent", "num_positions", F.isnotnull("otc_id")
            )
        )
    return divide_charges(counted_df.drop("_owner"))


def with_league_share(df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Add ``cap_pct_lg``, the team cap share expressed as a share of the league-wide cap."""
    return df.withColumn("cap_pct_lg", F.expr(f"cap_pct_team / {rules.league_size}"))


def assemble_ledger(
    shares_df: DataFrame, remainders_df: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Union the player shares with one balancing row for each team-year's remainder."""
    balances_df = remainders_df.selectExpr(
        "*", f"'{VDU_PLAYER}' AS player", f"'{VDU}' AS position", "1L AS num_positions"
    )
    return with_league_share(
        union_all([shares_df, balances_df]).select(*LEDGER_COLUMNS), rules
    )


def aggregate_cap_cells(shares_df: DataFrame) -> DataFrame:
    """Sum the ledger's ``cap_pct_team`` per year, team and position, including balancing rows and null keys.

    Each share is added to its own cell and subtracted from its team's VDU cell, so one aggregation yields both.
    """
    posting_exprs = [
        ("position", "cap_pct_team", "0"),
        (f"'{VDU}'", "-cap_pct_team", "1"),
    ]
    postings_df = unpivot_groups(
        shares_df,
        posting_exprs,
        ["position", "amount", "opening"],
        keep=["year", "team"],
    )
    return (
        postings_df.filter("opening = 0 OR team IS NOT NULL")
        .groupBy(*CELL_KEY)
        .agg(F.expr("max(opening) + coalesce(sum(amount), 0D) AS cap_pct_team"))
    )


def read_cap_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the contracts, pruned to the fields needed for charges, and the position lookup table."""
    return read_contracts(spark, data_dir, CHARGE_FIELDS), read_table(
        spark, data_dir, "contracts_position_mapping"
    )


def load_player_shares(
    spark: SparkSession, data_dir: str, rules: Rules = STANDARD
) -> DataFrame:
    """Read the inputs in ``data_dir`` and apply ``split_charges``."""
    return split_charges(*read_cap_inputs(spark, data_dir), rules)


def cap_charges(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """List each distinct yearly cap charge, with standardised team names and position groups."""
    return standardise_charges(*read_cap_inputs(spark, data_dir), rules).distinct()


def cap_ledger(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Build the cap ledger, in which the shares of each team-year sum to 1."""
    shares_df = load_player_shares(spark, data_dir, rules)
    return assemble_ledger(
        shares_df, remainder_by(shares_df, ["year", "team"], "cap_pct_team"), rules
    )
