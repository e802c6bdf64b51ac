"""Test that each job passes the right table and settings to its model, and that the analysis job writes the results."""

from __future__ import annotations

import pytest

from capshare.jobs import JOBS
from capshare.models import (
    association,
    fixed_effects,
    forecast,
    regression,
    resampling,
    selection,
    styles,
)
from capshare.models.analysis import analysis_all_outputs
from capshare.sources.tables import InputError
from tests.support import (
    as_tuples,
    assert_matches_reference_sql,
    assert_same_rows,
    read_csv_rows,
)

MODELS = {
    "win_regression_diagnostics": regression.diagnose,
    "cap_tradeoffs": lambda df: regression.build_tradeoff_table(
        df.sparkSession, regression.cap_moments(df), 0.01
    ),
    "win_regression_fixed_effects": fixed_effects.fit_fixed_effects,
    "predictor_collinearity": selection.inflation_factors,
    "win_model_subset_search": selection.score_subsets,
    "win_ridge_cross_validation": selection.cross_validate_ridge,
    "win_lasso_path": selection.trace_lasso,
    "win_regression_bootstrap": lambda df: resampling.bootstrap_intervals(df, 1000, 0),
    "allocation_permutation_test": lambda df: resampling.permutation_p_values(
        df, 999, 0
    ),
    "position_spend_curves": association.spend_curves,
    "allocation_components": lambda df: styles.principal_components(df, 3),
    "season_win_forecast": forecast.forecast_seasons,
}
METRIC_COLUMNS = {
    "win_regression": "estimate",
    "win_regression_diagnostics": "cooks_distance",
    "predictor_collinearity": "vif",
    "win_ridge_cross_validation": "mse",
    "draft_win_regression": "estimate",
    "draft_effect_test": "f_value",
}


@pytest.fixture(scope="module")
def analysis(spark, samples, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("analysis")
    # Simulate stale output from an interrupted run with a synthetic part file.
    (output_dir / "results/win_regression").mkdir(parents=True)
    (output_dir / "results/win_regression/part-stale.csv").write_text(
        "term,estimate\nstale,1\n"
    )
    return output_dir, {
        row[0]: row[1:]
        for row in analysis_all_outputs(
            spark, f"{samples}/sf0.01", str(output_dir)
        ).collect()
    }


def test_analysis_outputs_match_standalone_jobs(spark, samples, analysis):
    (output_dir, totals), data_dir = analysis, f"{samples}/sf0.01"
    assert totals.keys() == {"team_season_features", *METRIC_COLUMNS}
    assert_matches_reference_sql(
        spark.read.parquet(f"{output_dir}/team_season_features"),
        "team_season_features",
        data_dir,
    )
    for name, metric_column in METRIC_COLUMNS.items():
        standalone_df = JOBS[name](
            spark, data_dir if name.startswith("draft") else str(output_dir)
        )
        values = [value for (value,) in as_tuples(standalone_df.select(metric_column))]
        assert totals[name] == (len(values), len(values), pytest.approx(sum(values)))
        written_values = [
            float(row[metric_column])
            for row in read_csv_rows(output_dir / "results" / name)
        ]
        assert sorted(written_values) == pytest.approx(sorted(values))


def test_analysis_reports_missing_input_tables(spark, tmp_path):
    with pytest.raises(
        InputError, match="table contracts is missing.*table value_chart is missing"
    ):
        analysis_all_outputs(spark, str(tmp_path))


@pytest.mark.parametrize("name", MODELS)
def test_job_matches_model_applied_to_feature_table(spark, analysis, name):
    actual_df = JOBS[name](spark, str(analysis[0]))
    expected_df = MODELS[name](
        spark.read.parquet(f"{analysis[0]}/team_season_features")
    )
    assert_same_rows(actual_df, expected_df.select(actual_df.columns), tolerance=1e-8)
