"""Test the linear models against reference least squares fits on the full design matrix."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from capshare import Rules
from capshare.models import regression, selection
from capshare.models.association import spend_curves
from capshare.models.distributions import f_upper_tail, t_two_sided
from capshare.models.fixed_effects import fit_fixed_effects
from capshare.models.regression import (
    cap_moments,
    build_coefficient_table,
    diagnose,
    draft_f_test,
    draft_moments,
)
from capshare.plans.panels.features import team_season_features
from tests.seasons import (
    SHARE_COLUMNS,
    build_design_matrix,
    f_test_p_value,
    rss,
    solve_least_squares,
    t_test_p_value,
    team_seasons,
    to_pandas,
    to_spark,
)
from tests.support import read_csv_rows, run_reference_sql

SEASONS = team_seasons()
MANY_SEASONS = team_seasons(teams=350)
RANDOM_BITS = np.random.default_rng(1).integers(2, size=len(MANY_SEASONS))
LOW_VARIANCE_SEASONS = MANY_SEASONS.assign(
    cap_db=0.1 + 0.001 * RANDOM_BITS, cap_dl=0.121 - 0.001 * RANDOM_BITS
)
DEGENERATE_CASES = {
    "no rows": SEASONS[:0],
    "as many rows as terms": SEASONS[:12],
    "a share that is always zero": SEASONS.assign(cap_k=0.0),
    "a constant share": SEASONS.assign(cap_k=0.013),
    "a share that others add up to": SEASONS.assign(
        cap_k=0.9 - SEASONS["cap_qb"] - SEASONS["cap_db"]
    ),
    "two shares of narrow spread that move together": LOW_VARIANCE_SEASONS,
}
# One team's charges are extreme outliers, which makes the shares nearly collinear.
OUTLIER_SEASONS = SEASONS.assign(
    **{
        name: SEASONS[name] + 30 * (SEASONS["team"] == "team 1")
        for name in SHARE_COLUMNS
    }
)
parametrize_degenerate = pytest.mark.parametrize(
    "rows", DEGENERATE_CASES.values(), ids=DEGENERATE_CASES
)


def assert_ols(
    coefficients: pd.DataFrame, rows: pd.DataFrame, terms: list[str]
) -> None:
    x = build_design_matrix(rows, terms)
    y = rows["win_pct"]
    dof = len(rows) - x.shape[1]
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss(x, y) / dof)
    assert list(coefficients["term"]) == ["intercept", *terms]
    assert_allclose(coefficients["estimate"], solve_least_squares(x, y), atol=1e-10)
    assert_allclose(coefficients["std_error"], std_errors, rtol=1e-10)
    assert_allclose(
        coefficients["t_value"], solve_least_squares(x, y) / std_errors, atol=1e-9
    )
    assert_allclose(
        coefficients["p_value"],
        [t_test_p_value(t, dof) for t in solve_least_squares(x, y) / std_errors],
        atol=1e-10,
    )
    assert_allclose(
        coefficients["r_squared"], 1 - rss(x, y) / rss(x[:, :1], y), rtol=1e-10
    )
    assert set(coefficients["n"]) == {len(rows)}


@pytest.mark.parametrize("df2", [1, 2, 7, 370, 30_000])
@pytest.mark.parametrize("df1", [1, 2, 11])
def test_f_upper_tail_matches_numerical_integration(df1, df2):
    for f in [1e-9, 0.2, 0.999, 1, 1.2, 3, 25]:
        assert f_upper_tail(f, df1, df2) == pytest.approx(
            f_test_p_value(f, df1, df2), rel=1e-9
        )


def test_t_distribution_converges_to_normal_for_large_dof():
    for t in [0, 0.3, -1.96, 6]:
        assert t_two_sided(t, 4e9) == pytest.approx(
            math.erfc(abs(t) / math.sqrt(2)), rel=1e-5
        )


def test_main_model_matches_ols(spark):
    assert_ols(
        to_pandas(
            build_coefficient_table(spark, cap_moments(to_spark(spark, SEASONS)))
        ),
        SEASONS,
        SHARE_COLUMNS,
    )


def test_main_model_is_numerically_stable_with_outlier_team(spark):
    coefficients = to_pandas(
        build_coefficient_table(spark, cap_moments(to_spark(spark, OUTLIER_SEASONS)))
    )
    assert_allclose(
        coefficients["estimate"],
        solve_least_squares(
            build_design_matrix(OUTLIER_SEASONS), OUTLIER_SEASONS["win_pct"]
        ),
        atol=1e-9,
    )


@parametrize_degenerate
def test_degenerate_model_returns_null_statistics(spark, rows):
    coefficients = to_pandas(
        build_coefficient_table(spark, cap_moments(to_spark(spark, rows))), "term"
    )
    assert len(coefficients) == 12 and set(coefficients["n"]) == {len(rows)}
    assert coefficients.drop(columns="n").isna().all(axis=None)
    diagnostics = to_pandas(diagnose(to_spark(spark, rows)), "year", "team")
    assert len(diagnostics) == len(rows) and diagnostics.drop(
        columns="win_pct"
    ).isna().all(axis=None)


def test_constant_outcome_returns_estimates_with_null_test_statistics(spark):
    coefficients = to_pandas(
        build_coefficient_table(
            spark, cap_moments(to_spark(spark, SEASONS.assign(win_pct=0.3)))
        )
    )
    assert_allclose(coefficients["estimate"], [0.3] + [0] * 11, atol=1e-12)
    assert coefficients[["t_value", "p_value", "r_squared"]].isna().all(axis=None)


def test_regression_jobs_match_ols_on_sample_data(spark, samples, tmp_path):
    data_dir = f"{samples}/sf0.01"
    features = run_reference_sql("team_season_features", data_dir).to_pandas()
    assert_ols(
        to_pandas(regression.win_regression(spark, data_dir, str(tmp_path))),
        features,
        SHARE_COLUMNS,
    )
    assert len(read_csv_rows(tmp_path / "results/win_regression")) == 12

    rolling_capital = run_reference_sql("rolling_draft_capital", data_dir).to_pandas()
    draft_features = (
        rolling_capital.pivot(
            index=["year", "team"], columns="position", values="recent_value"
        )
        / 1000
    )
    draft_features = draft_features.rename(
        columns=lambda position: f"recent_{position.lower()}"
    )
    coefficients = to_pandas(regression.draft_win_regression(spark, data_dir))
    assert_ols(
        coefficients,
        features.merge(draft_features.reset_index()),
        SHARE_COLUMNS + list(draft_features.columns),
    )


def test_win_regression_reads_materialized_feature_table(spark, samples, tmp_path):
    features = to_pandas(
        team_season_features(spark, f"{samples}/sf0.001", str(tmp_path))
    )
    coefficients = to_pandas(
        regression.win_regression(spark, str(tmp_path), rules=Rules(first_year=2015))
    )
    assert_ols(coefficients, features[features["year"] >= 2015], SHARE_COLUMNS)


def test_draft_coefficients_and_joint_f_test(spark):
    rng = np.random.default_rng(1)
    picks = (
        SEASONS[["year", "team"]]
        .sample(900, replace=True, random_state=1)
        .rename(columns={"team": "cap_team"})
    )
    picks = picks.assign(
        position=rng.choice(["QB", "WR", "XX", None], 900),
        fs_val=rng.uniform(190, 3000, 900),
    )
    rows = SEASONS[SEASONS["year"] >= 2016].copy()
    for position in ("QB", "WR"):
        position_picks = picks[picks["position"] == position]
        rows[f"recent_{position.lower()}"] = [
            position_picks["fs_val"][
                (position_picks["cap_team"] == team)
                & position_picks["year"].between(year - 3, year)
            ].sum()
            / 1000
            for year, team in zip(rows["year"], rows["team"])
        ]
    terms = [*SHARE_COLUMNS, "recent_qb", "recent_wr"]

    moments = draft_moments(to_spark(spark, SEASONS), to_spark(spark, picks))
    assert_ols(to_pandas(build_coefficient_table(spark, moments)), rows, terms)
    rss_reduced = rss(build_design_matrix(rows), rows["win_pct"])
    rss_full = rss(build_design_matrix(rows, terms), rows["win_pct"])
    dof = len(rows) - 14
    f = (rss_reduced - rss_full) / 2 / (rss_full / dof)
    expected = [len(rows), 2, dof, rss_reduced, rss_full, f, f_test_p_value(f, 2, dof)]
    assert_allclose(draft_f_test(spark, moments).first(), expected, rtol=1e-9)

    no_picks_result = draft_f_test(
        spark, draft_moments(to_spark(spark, SEASONS), to_spark(spark, picks[:0]))
    ).first()
    assert (no_picks_result.df1, no_picks_result.f_value, no_picks_result.p_value) == (
        0,
        None,
        None,
    )
    assert no_picks_result.rss_full == no_picks_result.rss_reduced


def test_tradeoff_matches_coefficient_with_combined_share_held_fixed(spark):
    tradeoffs_df = regression.build_tradeoff_table(
        spark, cap_moments(to_spark(spark, SEASONS)), moved=0.01
    )
    actual = to_pandas(tradeoffs_df, "from_position", "to_position")
    x = build_design_matrix(
        SEASONS.assign(cap_rb=SEASONS["cap_rb"] + SEASONS["cap_qb"])
    )
    y = SEASONS["win_pct"]
    qb_index = 1 + SHARE_COLUMNS.index("cap_qb")
    dof = len(y) - 12
    slope = solve_least_squares(x, y)[qb_index]
    std_error = math.sqrt(np.linalg.inv(x.T @ x)[qb_index, qb_index] * rss(x, y) / dof)
    assert len(actual) == 110 and actual.loc[("QB", "RB"), "gain"] == pytest.approx(
        -slope / 100
    )
    expected = [
        slope / 100,
        std_error / 100,
        slope / std_error,
        t_test_p_value(slope / std_error, dof),
    ]
    assert_allclose(actual.loc[("RB", "QB")], expected, rtol=1e-7)


def test_diagnostics(spark):
    # Only one row has a nonzero kicker share, so it is fitted exactly and has no standardised residual.
    rows = SEASONS.assign(cap_k=np.where(SEASONS.index == 5, 0.02, 0.0))
    x = build_design_matrix(rows)
    y = rows["win_pct"].to_numpy()
    leverage = np.diag(x @ np.linalg.pinv(x))
    residual = y - x @ solve_least_squares(x, y)
    one_minus_leverage = np.where(rows.index == 5, np.nan, 1 - leverage)
    std_residual = residual / np.sqrt(rss(x, y) / (len(y) - 12) * one_minus_leverage)
    cooks_distance = std_residual**2 * leverage / 12 / one_minus_leverage
    expected = np.column_stack(
        [y, y - residual, residual, leverage, std_residual, cooks_distance]
    )
    actual = to_pandas(diagnose(to_spark(spark, rows)), "year", "team").loc[
        list(zip(rows["year"], rows["team"]))
    ]
    assert_allclose(actual, expected, atol=1e-10)


@pytest.mark.parametrize("connected", [True, False])
def test_fixed_effects_match_dummy_variable_regression(spark, connected):
    rows = (
        SEASONS
        if connected
        else SEASONS[(SEASONS["team"] < "team 3") == (SEASONS["year"] < 2018)]
    )
    rows = pd.concat([rows, rows[:1].assign(team="seen once")])
    dummies = pd.get_dummies(rows[["team", "year"]].astype(str)).to_numpy(float)
    x = rows[SHARE_COLUMNS].to_numpy()
    y = rows["win_pct"].to_numpy()
    x = x - dummies @ solve_least_squares(dummies, x)
    y = y - dummies @ solve_least_squares(dummies, y)
    scores = (
        pd.DataFrame(x * (y - x @ solve_least_squares(x, y))[:, None])
        .groupby(rows["team"].to_numpy())
        .sum()
        .to_numpy()
    )
    xtx_inv = np.linalg.inv(x.T @ x)

    actual = to_pandas(fit_fixed_effects(to_spark(spark, rows)), "term").loc[
        SHARE_COLUMNS
    ]
    assert_allclose(actual["estimate"], solve_least_squares(x, y), atol=1e-9)
    assert_allclose(
        actual["std_error"],
        np.sqrt(np.diag(xtx_inv @ scores.T @ scores @ xtx_inv)),
        rtol=1e-9,
    )
    assert (set(actual["n"]), set(actual["teams"])) == (
        {len(rows)},
        {rows["team"].nunique()},
    )


@pytest.mark.parametrize(
    "by_team, by_year", [(0.0013, 0), (0, 0.0017), (0.0013, 0.0017)]
)
def test_share_collinear_with_fixed_effects_returns_null_estimates(
    spark, by_team, by_year
):
    share = (
        SEASONS["team"].factorize()[0] * by_team + (SEASONS["year"] - 2010) * by_year
    )
    actual = to_pandas(fit_fixed_effects(to_spark(spark, SEASONS.assign(cap_k=share))))
    assert len(actual) == 11 and actual[["estimate", "std_error"]].isna().all(axis=None)


@pytest.mark.parametrize(
    "rows", [SEASONS, *DEGENERATE_CASES.values()], ids=["regular", *DEGENERATE_CASES]
)
def test_collinearity_and_subset_scores(spark, rows):
    vif_table = to_pandas(
        selection.inflation_factors(to_spark(spark, rows)), "term"
    ).astype(float)
    for term in SHARE_COLUMNS:
        x = build_design_matrix(
            rows, [other for other in SHARE_COLUMNS if other != term]
        )
        r_squared = (
            1 - rss(x, rows[term]) / rss(x[:, :1], rows[term])
            if rows[term].nunique() > 1
            else np.nan
        )
        vif = 1 / (1 - r_squared) if r_squared < 1 - 1e-9 else np.nan
        assert_allclose(vif_table.loc[term], [r_squared, vif], rtol=1e-8)

    scores = to_pandas(selection.score_subsets(to_spark(spark, rows)), "terms").astype(
        float
    )
    assert len(scores) == 2048
    for terms, actual in pd.concat([scores[::9], scores[-1:]]).iterrows():
        subset, n = [] if terms == "none" else terms.split("+"), len(rows)
        subset_rss = rss(build_design_matrix(rows, subset), rows["win_pct"])
        penalties = [2, math.log(n)] if subset_rss > 1e-9 else []
        criteria = [
            n * math.log(subset_rss / n) + penalty * (len(subset) + 1)
            for penalty in penalties
        ]
        assert subset == sorted(subset)
        assert_allclose(
            actual,
            [len(subset), subset_rss, *(criteria or [np.nan] * 2)],
            rtol=1e-8,
            atol=1e-9,
        )


def test_ridge_is_scored_on_held_out_years(spark):
    actual = to_pandas(
        selection.cross_validate_ridge(to_spark(spark, SEASONS)), "penalty_exp", "year"
    )
    assert len(actual) == 5 * 12
    for (exponent, year), row in actual.iterrows():
        train = SEASONS[SEASONS["year"] != year]
        test = SEASONS[SEASONS["year"] == year]
        penalty_rows = math.sqrt(len(train) * 10.0**exponent) * np.eye(12)[1:]
        estimates = solve_least_squares(
            np.vstack([build_design_matrix(train), penalty_rows]),
            [*train["win_pct"], *np.zeros(11)],
        )
        assert row["test_rows"] == len(test)
        assert row["mse"] == pytest.approx(
            ((test["win_pct"] - build_design_matrix(test) @ estimates) ** 2).mean(),
            rel=1e-10,
        )
        fold_scores = actual.loc[exponent]
        assert row["overall_mse"] == pytest.approx(
            np.average(fold_scores["mse"], weights=fold_scores["test_rows"])
        )


def test_ridge_returns_null_mse_for_single_year(spark):
    actual = to_pandas(
        selection.cross_validate_ridge(
            to_spark(spark, SEASONS[SEASONS["year"] == 2020])
        )
    )
    assert len(actual) == 5 and actual[["mse", "overall_mse"]].isna().all(axis=None)


@pytest.mark.parametrize(
    "case", ["regular", "few rows", "lopsided", *list(DEGENERATE_CASES)[1:]]
)
def test_lasso_satisfies_kkt_conditions(spark, case):
    rows = {
        "regular": SEASONS,
        "few rows": SEASONS[:5],
        "lopsided": OUTLIER_SEASONS,
        **DEGENERATE_CASES,
    }[case]
    has_variance = rows[SHARE_COLUMNS].nunique().to_numpy() > 1
    z = np.where(
        has_variance,
        (rows[SHARE_COLUMNS] - rows[SHARE_COLUMNS].mean())
        / rows[SHARE_COLUMNS].std(ddof=0),
        0,
    )
    path = to_pandas(selection.trace_lasso(to_spark(spark, rows)), "step", "term")
    for step in range(10):
        penalty = 0.05 / 2**step
        slopes = path.loc[step].loc[SHARE_COLUMNS, "estimate"].to_numpy()
        neg_gradient = (
            z.T @ (rows["win_pct"] - rows["win_pct"].mean() - z @ slopes) / len(rows)
        )
        assert (
            set(path.loc[step, "penalty"]) == {penalty}
            and not slopes[~has_variance].any()
        )
        assert_allclose(
            neg_gradient[slopes != 0], penalty * np.sign(slopes[slopes != 0]), atol=1e-9
        )
        assert (np.abs(neg_gradient) <= penalty + 1e-9).all()


def test_spend_curves(spark):
    rows = SEASONS.assign(
        cap_k=np.where(SEASONS.index % 3, 0.01, 0.03),
        cap_p=(SEASONS.index % 3) * 0.001,
        cap_db=0.0,
    )
    rows["win_pct"] -= 20 * (rows["cap_ol"] - 0.06) ** 2
    actual = to_pandas(spend_curves(to_spark(spark, rows)), "term").astype(float)
    assert 0.05 < actual.loc["cap_ol", "best_share"] < 0.07
    for term in SHARE_COLUMNS:
        expected = [np.nan] * 5
        if rows[term].nunique() >= 3:
            x = np.vander(rows[term], 3, increasing=True)
            y = rows["win_pct"]
            intercept, linear, quadratic = solve_least_squares(x, y)
            peak = -linear / (2 * quadratic)
            peak = (
                peak
                if quadratic < 0 and rows[term].min() <= peak <= rows[term].max()
                else np.nan
            )
            expected = [
                intercept,
                linear,
                quadratic,
                1 - rss(x, y) / rss(x[:, :1], y),
                peak,
            ]
        assert_allclose(actual.loc[term], [len(rows), *expected], rtol=1e-9)


def test_spend_curve_requires_three_numerically_distinct_shares(spark):
    pairs = [
        (0.1, 0.101),
        (0.25, 0.2501),
        (0.0, 0.3),
        (0.07, 0.071),
        (0.9, 0.900001),
        (0.013, 0.014),
    ]
    two_valued = {
        term: np.take(pair, RANDOM_BITS) for term, pair in zip(SHARE_COLUMNS, pairs)
    }
    level_index = MANY_SEASONS.index % 3
    rows = MANY_SEASONS.assign(
        **two_valued, cap_te=np.take([0, 0.1, 0.1 + 1e-11], level_index)
    )
    rows = rows.assign(cap_wr=np.take([0, 0.1, 0.10000001], level_index))
    curves = to_pandas(spend_curves(to_spark(spark, rows)), "term")
    assert curves.loc[[*two_valued, "cap_te"]].drop(columns="n").isna().all(axis=None)

    means = rows.groupby("cap_wr")["win_pct"].mean()
    slopes = np.diff(means) / np.diff(means.index)
    quadratic = (slopes[1] - slopes[0]) / 0.10000001
    assert_allclose(
        curves.loc["cap_wr", "intercept":"quadratic"],
        [means[0], slopes[0] - 0.1 * quadratic, quadratic],
    )


def test_draft_models_return_null_statistics_for_collinear_shares(spark):
    priced_picks_df = spark.sql(
        "SELECT 2020 AS year, 'team 1' AS cap_team, 'QB' AS position, 500D AS fs_val"
    )
    moments = draft_moments(to_spark(spark, LOW_VARIANCE_SEASONS), priced_picks_df)
    assert to_pandas(build_coefficient_table(spark, moments))["estimate"].isna().all()
    assert set(draft_f_test(spark, moments).first()[1:]) == {None}
