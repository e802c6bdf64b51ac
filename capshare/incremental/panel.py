"""Team panel table, partitioned by year so that individual seasons can be refreshed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.plans.panels.capital import load_team_panel
from capshare.rules import STANDARD, Rules
from capshare.sources.scratch import output_path, create_scratch_folder, temporary_table


def refresh_team_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seasons: tuple[int, ...],
    rules: Rules = STANDARD,
) -> DataFrame:
    """Recompute the given seasons of the team panel, overwrite only their partitions, and return the full table.

    Years are independent, so only these seasons' rows are shuffled. Rerun the job if it is interrupted.
    """
    if not seasons or not set(seasons) <= set(rules.years):
        raise ValueError(
            f"name seasons from {rules.first_year} to {rules.last_year}, not {list(seasons)}"
        )
    refresh_rules = replace(rules, first_year=min(seasons), last_year=max(seasons))
    path = output_path(spark, output_dir, "team_panel_by_year")
    panel = load_team_panel(spark, data_dir, refresh_rules).drop("team_id")
    with temporary_table(panel.filter(F.col("year").isin(*seasons))) as df:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite", partitionBy="year"
        )
        # Dynamic overwrite only replaces partitions that have rows, so clear stale data from seasons that are now empty.
        for year in set(seasons) - {
            row.year for row in df.select("year").distinct().collect()
        }:
            df.drop("year").limit(0).write.parquet(
                f"{path}/year={year}", mode="overwrite"
            )
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def team_panel_season_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Backfill the team panel for all but the last season, refresh the last two, and return totals by year."""
    output_dir = output_dir or create_scratch_folder(spark)
    if prior_seasons := tuple(rules.years[:-1]):
        refresh_team_panel(
            spark, data_dir, output_dir, seasons=prior_seasons, rules=rules
        )
    panel = refresh_team_panel(
        spark, data_dir, output_dir, seasons=tuple(rules.years[-2:]), rules=rules
    )
    counts = [
        "count(*) AS row_count",
        "count(DISTINCT team) AS teams",
        "count_if(team IS NULL) AS draft_only",
    ]
    return panel.groupBy("year").agg(
        *map(F.expr, counts), sum_or_zero("cap_pct_team"), sum_or_zero("draft_pct_lg")
    )
