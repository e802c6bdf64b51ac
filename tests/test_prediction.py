"""Test forecasts and imputations for accuracy on held-out rows and for data leakage."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from capshare.models import forecast, pooling
from capshare.models.imputation import (
    estimate_shares,
    first_year_shares,
    missing_history_imputation,
    share_moments,
)
from capshare.models.least_squares import Fit
from capshare.models.regression import win_regression
from capshare.plans.cap.ledger import read_cap_inputs
from capshare.sources.tables import read_table
from tests.seasons import (
    SHARE_COLUMNS,
    build_design_matrix,
    solve_least_squares,
    t_test_p_value,
    team_seasons,
    to_pandas,
    to_spark,
)
from tests.support import (
    read_csv_rows,
    run_reference_sql,
    entry,
    read_inputs,
    make_records,
    write_inputs,
)


def logistic_gradient(rows: pd.DataFrame, estimates: np.ndarray) -> np.ndarray:
    home_win_prob = 1 / (1 + np.exp(-build_design_matrix(rows) @ estimates))
    return (
        build_design_matrix(rows).T
        @ (home_win_prob - rows["home_won"].to_numpy(float))
        / len(rows)
        + 1e-4 * np.r_[0, estimates[1:]]
    )


def test_season_forecast_beats_mean_baseline_without_target_leakage(spark):
    rows = team_seasons(teams=150)
    predictions = to_pandas(
        forecast.forecast_seasons(to_spark(spark, rows)), "year", "team"
    ).sort_index()
    examples = rows.merge(rows[["year", "team"]].assign(year=rows["year"] + 1))
    assert len(predictions) == (examples["year"] > 2022).sum()
    assert_allclose(
        predictions["baseline"],
        examples.loc[examples["year"] <= 2022, "win_pct"].mean(),
    )
    mse = (
        predictions[["predicted", "baseline"]]
        .sub(predictions["win_pct"], axis=0)
        .pow(2)
        .mean()
    )
    assert (
        mse["predicted"] < 0.8 * mse["baseline"]
        and predictions["predicted"].between(0, 1).all()
    )

    perturbed_rows = rows.assign(
        win_pct=rows["win_pct"].where(rows["year"] != 2023, 1.0)
    )
    perturbed_predictions = to_pandas(
        forecast.forecast_seasons(to_spark(spark, perturbed_rows)), "year", "team"
    ).sort_index()
    assert_allclose(
        perturbed_predictions.loc[2023, "predicted"],
        predictions.loc[2023, "predicted"],
        rtol=1e-9,
    )


@pytest.mark.parametrize("first_year, has_forecast", [(2021, True), (2022, False)])
def test_season_forecast_requires_at_least_one_training_year(
    spark, first_year, has_forecast
):
    predictions = to_pandas(
        forecast.forecast_seasons(
            to_spark(spark, team_seasons(teams=4, years=range(first_year, 2025)))
        )
    )
    assert len(predictions) and (
        predictions[["baseline", "predicted"]].notna() == has_forecast
    ).all(axis=None)


@pytest.mark.parametrize("noise", [0.1, 0.0], ids=["overlapping", "separable"])
def test_logistic_fit_converges(spark, noise):
    rows = team_seasons()
    rows["home_won"] = (
        rows["cap_qb"] + np.random.default_rng(2).normal(0, noise, len(rows)) > 0.1
    )
    estimates = forecast.fit_logistic(
        to_spark(spark, rows), SHARE_COLUMNS, "home_won", forecast.GAME_PENALTY
    )
    assert_allclose(logistic_gradient(rows, estimates), 0, atol=1e-12)


def test_game_model_is_not_fitted_on_single_class_training_data(spark):
    rows = team_seasons().assign(game_id="g")
    predictions_df, coefficients_df = forecast.predict_games(
        to_spark(spark, rows.assign(home_won=rows["year"] <= 2022))
    )
    assert {row.home_win_prob for row in predictions_df.collect()} == {
        None
    } and coefficients_df.isEmpty()


def test_game_model_on_sample_data(spark, samples, tmp_path):
    data_dir = f"{samples}/sf0.01"
    features = run_reference_sql("team_season_features", data_dir).to_pandas()
    games = run_reference_sql("played_games", data_dir).to_pandas().query("result != 0")
    for side in ("home", "away"):
        games = games.merge(
            features,
            left_on=["year", side],
            right_on=["year", "team"],
            suffixes=("", "_away"),
        )
    games = games.assign(
        home_won=games["result"] > 0,
        **{name: games[name] - games[f"{name}_away"] for name in SHARE_COLUMNS},
    )

    predictions = to_pandas(
        forecast.game_win_model(spark, data_dir, str(tmp_path)), "game_id"
    )
    estimates = np.array(
        [
            float(row["estimate"])
            for row in read_csv_rows(tmp_path / "results/game_win_model_coefficients")
        ]
    )
    assert_allclose(
        logistic_gradient(games[games["year"] <= 2022], estimates), 0, atol=1e-12
    )
    test = games[games["year"] > 2022]
    home_win_prob = 1 / (1 + np.exp(-build_design_matrix(test) @ estimates))
    assert len(predictions) == len(test)
    assert_allclose(
        predictions.loc[test["game_id"], "home_win_prob"], home_win_prob, rtol=1e-10
    )
    (metrics,) = read_csv_rows(tmp_path / "results/game_win_model")
    assert float(metrics["log_loss"]) == pytest.approx(
        -np.log(np.where(test["home_won"], home_win_prob, 1 - home_win_prob)).mean()
    )


def generate_signed_contracts(test_share: float | None = None) -> list[dict]:
    """Generate contracts whose first-year share correlates with annual pay, some with missing terms or history."""
    rng, rows = random.Random(0), []
    for index in range(1500):
        year = rng.randrange(2012, 2026)
        years = rng.randrange(1, 5)
        annual_pay = rng.expovariate(0.3)
        share = annual_pay / (120 + 10 * (year - 2013)) * rng.uniform(0.8, 1.2)
        share = test_share if test_share and year > 2022 else share
        history = [
            entry(year, "A", share / 2),
            entry(f"{year} ", None, share),
            entry(year, "Total", 0.9),
            None,
        ]
        terms = {
            "value": annual_pay * years,
            "years": years,
            "guaranteed": annual_pay,
            "position": f"position {year}",
        }
        invalid_terms = {
            0: {"value": math.nan},
            1: {"years": None},
            2: {"years": 0, "guaranteed": math.nan},
        }.get(index % 40, {})
        cols = {3: None, 4: []}.get(index % 7, history)
        rows.append({"year_signed": year, "cols": cols, **terms, **invalid_terms})
    return rows


def test_imputation_beats_median_baseline_without_dropping_rows(spark, tmp_path):
    contracts = generate_signed_contracts()
    predictions = missing_history_imputation(
        spark, write_inputs(tmp_path / "in", contracts=contracts), str(tmp_path)
    )
    predictions = to_pandas(predictions, "feed_row").sort_index()
    in_range_contracts = {
        index: row
        for index, row in enumerate(contracts)
        if 2013 <= row["year_signed"] <= 2024
    }
    actual = pd.Series(
        {
            index: row["cols"][1]["cap_percent"]
            for index, row in in_range_contracts.items()
            if row["cols"]
        }
    )
    is_test = np.array(
        [in_range_contracts[index]["year_signed"] > 2022 for index in actual.index]
    )

    assert list(predictions.index[predictions["role"] == "imputed"]) == [
        index for index, row in in_range_contracts.items() if row["cols"] is None
    ]
    test = predictions[predictions["role"] == "test"]
    assert (
        test["actual"].to_dict() == actual[is_test].to_dict()
        and predictions["predicted"].between(0, 1).all()
    )
    mae = (test["predicted"] - test["actual"]).abs().mean()
    assert mae < 0.4 * (actual[~is_test].median() - test["actual"]).abs().mean()
    assert float(
        read_csv_rows(tmp_path / "results/missing_history_imputation")[0]["mae"]
    ) == pytest.approx(mae)

    perturbed_df = read_table(
        spark,
        write_inputs(tmp_path / "rigged", contracts=generate_signed_contracts(0.77)),
        "contracts",
    )
    assert_allclose(
        to_pandas(estimate_shares(perturbed_df), "feed_row").sort_index()["predicted"],
        predictions["predicted"],
    )


def test_pooled_estimate_matches_mean_of_full_refits(spark, samples, tmp_path):
    data_dir = f"{samples}/sf0.001"
    contracts_df, positions_df = read_cap_inputs(spark, data_dir)
    training_moments = share_moments(first_year_shares(contracts_df))
    missing_charges_df = pooling.find_missing_charges(contracts_df, positions_df)
    charges = pooling.impute_charges(
        missing_charges_df, training_moments, imputations=3, seed=7
    ).collect()
    tables = read_inputs(data_dir)
    position_groups = {charge.position for charge in charges}
    lookup_rows = make_records(
        "contracts_data_position position_mapping",
        *((f"as {group}", group) for group in position_groups),
    )
    tables["contracts_position_mapping"] += lookup_rows

    refits = []
    for imputation in (1, 2, 3):
        imputed_contracts = [
            {
                "player": c.player,
                "otc_id": c.otc_id,
                "position": f"as {c.position}",
                "cols": [entry(c.year, c.team, c.cap_percent)],
            }
            for c in charges
            if c.imputation == imputation
        ]
        imputed_data_dir = write_inputs(
            tmp_path / str(imputation),
            **{**tables, "contracts": tables["contracts"] + imputed_contracts},
        )
        features = run_reference_sql(
            "team_season_features", imputed_data_dir
        ).to_pandas()
        refits.append(
            solve_least_squares(build_design_matrix(features), features["win_pct"])
        )

    pooled = to_pandas(
        pooling.win_regression_pooled_imputation(spark, data_dir, imputations=3, seed=7)
    )
    assert_allclose(pooled["estimate"], np.mean(refits, axis=0), atol=1e-9)
    assert_allclose(
        pooled["observed_estimate"],
        to_pandas(win_regression(spark, data_dir))["estimate"],
        atol=1e-9,
    )
    assert pooled["missing_information"].between(0, 1, inclusive="neither").all()


def test_pooling_follows_rubins_rules(spark):
    def make_fit(estimate: float) -> Fit:
        return Fit(
            n=112,
            estimates=np.full(12, estimate),
            unscaled=np.eye(12),
            rss=25.0,
            r_squared=0.5,
        )

    pooled = pooling.pool_fits(
        spark, make_fit(2.0), [make_fit(1.0), make_fit(2.0), make_fit(3.0)], 112
    ).first()
    # Within-imputation variance is 0.25. Between-imputation variance is 1, scaled by 4/3 for three imputations.
    total_variance = 0.25 + 4 / 3
    missing_info = 4 / 3 / total_variance
    dof = 1 / (missing_info**2 / 2 + 1 / (101 / 103 * 100 * (1 - missing_info)))
    t = 2 / math.sqrt(total_variance)
    assert_allclose(
        pooled[1:9],
        [
            2,
            math.sqrt(total_variance),
            t,
            t_test_p_value(t, dof),
            dof,
            missing_info,
            2,
            t_test_p_value(4, 100),
        ],
        rtol=1e-8,
    )
    assert pooled.conclusion_changes and pooled.imputations == 3
