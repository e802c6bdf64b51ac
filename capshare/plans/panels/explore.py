"""Compare one position with the rest of each team's cap, using the exported team panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capshare.plans.panels.capital import (
    DRAFT_COLUMNS,
    TEAM_PANEL,
    capital_by_position_team_year,
)
from capshare.rules import STANDARD, VDU, Rules
from capshare.sources.csv import read_csv_infer_schema
from capshare.sources.scratch import create_scratch_folder
from capshare.sources.sinks import export_csv

FOCUS_YEAR = 2017


def compare_with_rest(panel: DataFrame, year: int, position: str) -> DataFrame:
    """Filter the panel to one year and position, adding the team's ``cap_total`` and the remainder, ``cap_other``.

    Each window partition holds one team's positions. Rows with a null team get a null total and are salted to avoid
    skew.
    """
    team_window = Window.partitionBy(
        "team", F.when(F.isnull("team"), F.xxhash64(*panel.columns))
    )
    team_total = F.when(
        F.isnotnull("team"),
        F.coalesce(F.sum("cap_pct_team").over(team_window), F.lit(0.0)),
    )
    with_totals = panel.filter(F.col("year") == year).withColumn(
        "cap_total", team_total
    )
    return with_totals.filter(F.col("position") == position).withColumn(
        "cap_other", F.expr("cap_total - cap_pct_team")
    )


def position_vs_rest(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    *,
    year: int = FOCUS_YEAR,
    position: str = VDU,
) -> DataFrame:
    """Read the load job's team panel and export stacked bar chart data comparing one position with the rest.

    A team's total is below 1 when some of its charges have no position group.
    """
    panel = read_csv_infer_schema(
        spark, f"{export_dir}/{TEAM_PANEL}", text_columns=["team", "position"]
    )
    # Cast explicitly because all-null columns are inferred as strings.
    dtypes = {
        "year": "int",
        **dict.fromkeys([*DRAFT_COLUMNS, "cap_pct_team", "cap_pct_lg"], "double"),
    }
    typed_panel = panel.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
    )
    chart_data = compare_with_rest(typed_panel, year, position).orderBy(
        F.asc_nulls_last("team")
    )
    return export_csv(chart_data, output_dir, "position_vs_rest")


def vdu_vs_rest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = FOCUS_YEAR,
    position: str = VDU,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Export the team panel, then compare each team's unaccounted cap with all of its other positions in one year."""
    output_dir = output_dir or create_scratch_folder(spark)
    capital_by_position_team_year(spark, data_dir, output_dir, rules=rules)
    return position_vs_rest(spark, output_dir, output_dir, year=year, position=position)
