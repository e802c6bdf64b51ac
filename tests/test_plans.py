"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from capshare.jobs import JOBS
from capshare.operators.joins import join_null_safe
from capshare.operators.shares import sum_by
from capshare.plans.cap.ledger import load_player_shares, split_charges
from capshare.plans.panels.capital import load_team_panel
from capshare.plans.panels.explore import compare_with_rest
from capshare.session import configured
from capshare.streaming.draft import aggregate_board_entries
from tests.support import get_executed_plan

# Simulate large inputs: disable broadcast joins and partition coalescing, and lower the skew threshold to a few KB.
LARGE_INPUT_CONFIG = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def measure_max_task_share(df, required_column: str) -> float:
    """Return the fraction of rows in the largest partition when ``required_column`` is computed."""
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(required_column))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_team_panel_prunes_columns_and_pushes_down_filters(spark, samples):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(load_team_panel(spark, f"{samples}/sf0.001"))
    history_schema = "cols:array<struct<year:string,team:string,cap_percent:double>>"
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert [scan for scan in scans if "otc_id" in scan] == [
        f"player:string,otc_id:bigint,position:string,{history_schema}"
    ]
    assert len([scan for scan in scans if "season" in scan]) == 1
    assert not any("pfr_player_name" in scan for scan in scans)
    assert "GreaterThanOrEqual(season,2013), LessThanOrEqual(season,2024)" in plan


@pytest.mark.parametrize("name", ["cap_ledger", "strength_of_schedule"])
def test_plan_branches_share_single_source_scan(spark, samples, name):
    plan = get_executed_plan(JOBS[name](spark, f"{samples}/sf0.001"))
    assert len(re.findall(r"FileScan parquet \[(?:player|game_id)#", plan)) == 1


@pytest.mark.parametrize(
    "name",
    ["contract_years", "game_outcomes", "history_total_check", "pick_value_chart"],
)
def test_map_only_jobs_do_not_shuffle(spark, samples, name):
    assert "Exchange" not in get_executed_plan(JOBS[name](spark, f"{samples}/sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        "contracts_with_history",
        "draft_capital",
        "html_table_cells",
        "chart_sensitivity",
        "pick_name_matches",
        "homegrown_cap_share",
        "charge_contract_in_force",
        "rolling_draft_capital",
        "allocation_win_correlation",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(spark, samples, name):
    plan = get_executed_plan(JOBS[name](spark, f"{samples}/sf0.001"))
    assert not re.findall(
        "Python|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_top_players_are_limited_before_shuffle(spark, samples):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(JOBS["top_cap_charges"](spark, f"{samples}/sf0.001")),
    )


def test_skewed_partition_is_split_when_joining_group_totals(spark):
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS team", "sin(id) AS amount"
    )
    with configured(spark, LARGE_INPUT_CONFIG):
        totals_df = sum_by(df, ["team"], "amount").toDF("team", "total")
        joined_df = join_null_safe(df, totals_df, ["team"]).selectExpr(
            "amount + total AS both"
        )
        assert measure_max_task_share(joined_df, "both") < 0.1


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_split_charges_avoids_skew_on_hot_player_id(spark, hot_id):
    contracts_df = spark.range(60_000, numPartitions=12).selectExpr(
        "md5(string(id)) AS player",
        f"if(id % 3 = 0, {hot_id}, id) AS otc_id",
        "'QB' AS position",
        "array(struct('2017' AS year, 'A' AS team, sin(id) AS cap_percent)) AS cols",
    )
    positions_df = spark.sql(
        "SELECT 'QB' AS contracts_data_position, 'QB' AS position_mapping"
    )
    with configured(spark, LARGE_INPUT_CONFIG):
        assert (
            measure_max_task_share(
                split_charges(contracts_df, positions_df), "cap_pct_team"
            )
            < 0.1
        )


def test_non_skewed_charges_are_shuffled_once(spark, samples):
    assert (
        get_executed_plan(load_player_shares(spark, f"{samples}/sf0.001")).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_priced_picks_are_read_once_for_both_totals(spark, samples):
    assert (
        get_executed_plan(JOBS["draft_capital"](spark, f"{samples}/sf0.001")).count(
            "FileScan parquet [season#"
        )
        == 2
    )


def test_position_comparison_does_not_join(spark):
    panel_df = spark.range(9).selectExpr(
        "2017 AS year", "string(id) AS team", "'QB' AS position", "0.5D AS cap_pct_team"
    )
    assert "Join" not in get_executed_plan(compare_with_rest(panel_df, 2017, "QB"))


def test_draft_board_aggregation_avoids_skew_on_hot_team_key(spark):
    picks_df = spark.range(60_000, numPartitions=12).selectExpr(
        "2017 AS season",
        "string(if(id % 3 = 0, 0, id)) AS team",
        "'QB' AS position",
        "int(id) AS pick",
    )
    teams_df = spark.range(60_000).selectExpr(
        "string(id) AS draft_team_abv", "id AS team_id"
    )
    positions_df = spark.sql(
        "SELECT 'QB' AS draft_data_position, 'QB' AS position_mapping"
    )
    with configured(
        spark, {**LARGE_INPUT_CONFIG, "spark.sql.adaptive.enabled": "false"}
    ):
        entries_df = aggregate_board_entries(
            picks_df,
            spark.sql("SELECT 1 AS pick, 9D AS fs_val"),
            teams_df,
            positions_df,
        )
        assert measure_max_task_share(entries_df, "team_id") < 0.1
