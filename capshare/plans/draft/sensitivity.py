"""Sensitivity of each position's share of draft capital to the choice of value chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.operators.reshape import filter_not_null
from capshare.plans.draft.capital import select_studied_picks
from capshare.plans.draft.charts import page_pick_values
from capshare.rules import STANDARD, Rules
from capshare.sources.tables import read_table


def reprice_by_page(
    picks: DataFrame, charts: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Compute each position's draft value and share under each page's chart.

    Charts are joined to counts per position and pick number rather than to individual picks. Both sides include
    subtotal rows across all pick numbers. Joining these provides the total needed to count the picks missing from a
    chart, which get the default value.
    """
    is_subtotal = F.expr("grouping(pick) = 1 AS subtotal")
    grouped_picks = filter_not_null(picks, "position").groupingSets(
        [["position", "pick"], ["position"]], "position", "pick"
    )
    grouped_charts = charts.groupingSets(
        [["page_id", "pick"], ["page_id"]], "page_id", "pick"
    )
    joined = join_null_safe(
        grouped_charts.agg(is_subtotal, F.expr("max(fs_val) AS fs_val")),
        grouped_picks.agg(is_subtotal, F.expr("count(*) AS picks")),
        ["subtotal", "pick"],
        "inner",
    )
    unlisted_count = "sum(CASE WHEN subtotal THEN picks ELSE -picks END)"
    listed_value = "coalesce(sum(fs_val * picks) FILTER (WHERE NOT subtotal), 0D)"
    totals = joined.groupBy("page_id", "position").agg(
        F.expr(
            f"{listed_value} + {unlisted_count} * {float(rules.default_pick_value)}D AS draft_value"
        )
    )
    share_expr = F.expr(
        "try_divide(draft_value, sum(draft_value) OVER (PARTITION BY page_id))"
    )
    return totals.withColumn("draft_share", share_expr)


def chart_sensitivity(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Reprice all picks with every saved chart and return each position's share per chart."""
    picks = read_table(spark, data_dir, "draft_picks")
    mapped_picks = select_studied_picks(
        picks, read_table(spark, data_dir, "draft_position_mapping"), rules
    )
    return reprice_by_page(mapped_picks, page_pick_values(spark, data_dir), rules)
