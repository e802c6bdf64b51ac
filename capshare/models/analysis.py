"""Analysis job that builds the regression table, models and diagnostics from the raw feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from capshare.models.regression import (
    cap_moments,
    build_coefficient_table,
    diagnose,
    draft_f_test,
    draft_moments,
)
from capshare.models.selection import cross_validate_ridge, inflation_factors
from capshare.operators.reshape import union_all
from capshare.plans.cap.ledger import load_player_shares
from capshare.plans.draft.capital import load_priced_picks
from capshare.plans.games.franchises import franchise_standings
from capshare.plans.panels.features import (
    FEATURES_TABLE,
    with_cap_shares,
    with_draft_shares,
)
from capshare.plans.panels.load import control_total
from capshare.rules import STANDARD, Rules
from capshare.session import run_concurrently
from capshare.sources.schemas import FEED_SCHEMAS, SHEET_SCHEMAS
from capshare.sources.scratch import create_scratch_folder, temporary_table
from capshare.sources.sinks import export_csv, export_table
from capshare.sources.tables import check_tables


def analysis_all_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Write the regression table and six model tables, and return control totals computed from the written output.

    The models read the stored table and a single snapshot of the priced picks, so all seven outputs reflect the same
    input. Every run overwrites all outputs, so an interrupted run can safely be rerun.
    """
    check_tables(spark, data_dir, [*FEED_SCHEMAS, *SHEET_SCHEMAS])
    output_dir = output_dir or create_scratch_folder(spark)
    seasons = with_cap_shares(
        franchise_standings(spark, data_dir, rules=rules),
        load_player_shares(spark, data_dir, rules),
    )
    picks = load_priced_picks(spark, data_dir, rules).select(
        "year", "team_id", "cap_team", "position", "fs_val"
    )
    with temporary_table(picks) as priced_picks:
        features = export_table(
            with_draft_shares(seasons, priced_picks), output_dir, FEATURES_TABLE
        )
        draft_model_moments = draft_moments(features, priced_picks, rules)

    def export_model(
        name: str, measure: str, fit: Callable[[], DataFrame]
    ) -> DataFrame:
        return control_total(
            name, export_csv(fit(), output_dir, f"results/{name}"), measure
        )

    models = [
        (
            "win_regression",
            "estimate",
            lambda: build_coefficient_table(spark, cap_moments(features)),
        ),
        ("win_regression_diagnostics", "cooks_distance", lambda: diagnose(features)),
        ("predictor_collinearity", "vif", lambda: inflation_factors(features)),
        ("win_ridge_cross_validation", "mse", lambda: cross_validate_ridge(features)),
        (
            "draft_win_regression",
            "estimate",
            lambda: build_coefficient_table(spark, draft_model_moments),
        ),
        (
            "draft_effect_test",
            "f_value",
            lambda: draft_f_test(spark, draft_model_moments),
        ),
    ]
    totals = run_concurrently(
        spark, *(partial(export_model, *model) for model in models)
    )
    return union_all([control_total(FEATURES_TABLE, features, "win_pct"), *totals])
