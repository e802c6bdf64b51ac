"""The load job, which builds the study's four outputs from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import sum_or_zero
from capshare.operators.reshape import union_all
from capshare.plans.cap.ledger import aggregate_cap_cells, load_player_shares
from capshare.plans.contracts.audit import missing_history_audit
from capshare.plans.draft.capital import load_priced_picks
from capshare.plans.draft.charts import find_latest_chart
from capshare.plans.games.standings import win_pct_season
from capshare.plans.panels.capital import (
    LEAGUE_PANEL,
    TEAM_PANEL,
    export_league_panel,
    export_team_panel,
    build_league_panel,
    team_panel,
)
from capshare.plans.quality.lookups import require_unique_keys
from capshare.rules import STANDARD, Rules
from capshare.session import run_concurrently
from capshare.sources.files import Location
from capshare.sources.schemas import FEED_SCHEMAS, LOOKUP_SCHEMAS
from capshare.sources.scratch import materialize, create_scratch_folder
from capshare.sources.tables import (
    InputError,
    check_tables,
    read_lookups,
    read_saved_pages,
    read_table,
)


def load_all_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    chart_page: str | None = None,
    strict_lookups: bool = False,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Write both panels, the standings and the audit, and return control totals computed from the written outputs.

    Every run overwrites all four outputs, so an interrupted run can be recovered by rerunning the job.

    Args:
        chart_page: Saved page used to price picks instead of ``value_chart``. For a directory, the latest page is used.
        strict_lookups: Fail on duplicate lookup keys instead of letting them cause join fan-out.
    """
    check_tables(
        spark,
        data_dir,
        [*FEED_SCHEMAS, *LOOKUP_SCHEMAS, *([] if chart_page else ["value_chart"])],
    )
    if strict_lookups:
        require_unique_keys(read_lookups(spark, data_dir))
    chart = _read_chart_from_pages(spark, chart_page) if chart_page else None
    output_dir = output_dir or create_scratch_folder(spark)

    def aggregate_picks() -> DataFrame:
        grouped = load_priced_picks(spark, data_dir, rules, chart).groupBy(
            "year", "position", "team_id"
        )
        return materialize(grouped.agg(F.sum("fs_val").alias("fs_val")))

    def aggregate_charges() -> DataFrame:
        return materialize(
            aggregate_cap_cells(load_player_shares(spark, data_dir, rules))
        )

    def export_panels() -> list[DataFrame]:
        cap_cells, pick_values = run_concurrently(
            spark, aggregate_charges, aggregate_picks
        )
        teams = read_table(spark, data_dir, "draft_team_mapping")
        return run_concurrently(
            spark,
            lambda: export_league_panel(
                build_league_panel(cap_cells, pick_values, rules), output_dir
            ),
            lambda: export_team_panel(
                team_panel(cap_cells, pick_values, teams, rules), output_dir
            ),
        )

    (league_output, team_output), standings, audit = run_concurrently(
        spark,
        export_panels,
        lambda: win_pct_season(spark, data_dir, output_dir, rules=rules),
        lambda: missing_history_audit(spark, data_dir, output_dir, rules=rules),
    )
    return union_all(
        [
            control_total(LEAGUE_PANEL, league_output, "cap_pct_lg"),
            control_total(TEAM_PANEL, team_output, "cap_pct_team"),
            control_total("win_pct_season", standings, "win_pct"),
            control_total("missing_history_audit", audit, "guaranteed"),
        ]
    )


def _read_chart_from_pages(spark: SparkSession, path: str) -> DataFrame:
    if not Location(spark, path).exists():
        raise InputError(f"the saved page {path} is missing")
    page_id, chart = find_latest_chart(read_saved_pages(spark, path))
    if page_id is None:
        raise InputError(
            f"the first table of {path} has no numbers under Pick and Value headers"
        )
    return chart


def control_total(output_name: str, df: DataFrame, measure: str) -> DataFrame:
    """Return one row for validating an output: its row count and the non-null count and sum of ``measure``."""
    return df.select(
        F.lit(output_name).alias("output"),
        F.expr("count(*) AS row_count"),
        F.count(measure).alias("measure_count"),
        sum_or_zero(measure, "measure_sum"),
    )
