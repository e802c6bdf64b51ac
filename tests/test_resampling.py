"""Tests for the bootstrap and permutation test against row-level NumPy resampling."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from capshare.models import resampling
from capshare.models.resampling import (
    bootstrap_intervals,
    permutation_p_values,
    permute,
)
from capshare.operators import matrix_sums
from capshare.session import configured
from tests.seasons import (
    SHARE_COLUMNS,
    build_design_matrix,
    solve_least_squares,
    team_seasons,
    to_pandas,
    to_spark,
)

SEASONS = team_seasons()


@pytest.mark.parametrize(
    "seasons",
    [SEASONS, team_seasons(teams=300, years=range(2013, 2016))],
    ids=["40", "300"],
)
def test_bootstrap_matches_resampling_teams_with_replacement(spark, seasons):
    x = build_design_matrix(seasons)
    y = seasons["win_pct"].to_numpy()
    teams = list(seasons.groupby("team").indices.values())
    rng = np.random.default_rng(5)
    resamples = (
        np.concatenate([teams[i] for i in rng.integers(len(teams), size=len(teams))])
        for _ in range(6000)
    )
    boot_coefs = np.array(
        [solve_least_squares(x[indices], y[indices]) for indices in resamples]
    )

    result = to_pandas(bootstrap_intervals(to_spark(spark, seasons), 1000, 0))
    assert_allclose(result["estimate"], solve_least_squares(x, y), atol=1e-10)
    assert_allclose(result["boot_se"], boot_coefs.std(axis=0), rtol=0.2)
    ci_errors = result[["ci_low", "ci_high"]].to_numpy().T - np.percentile(
        boot_coefs, [2.5, 97.5], axis=0
    )
    assert (np.abs(ci_errors) < boot_coefs.std(axis=0) / 2).all()


def test_bootstrap_skips_rank_deficient_resamples(spark):
    seasons = SEASONS.assign(
        cap_k=np.where(SEASONS["team"] == "team 7", SEASONS["cap_k"], 0.01)
    )
    result = to_pandas(
        bootstrap_intervals(to_spark(spark, seasons), 200, seed=0), "term"
    )
    assert np.isfinite(result).all(axis=None) and result.loc["cap_k", "boot_se"] < 10


def test_bootstrap_returns_nulls_for_rank_deficient_model(spark):
    result = to_pandas(
        bootstrap_intervals(to_spark(spark, SEASONS.assign(cap_k=0.0)), 200, seed=0),
        "term",
    )
    assert len(result) == 12 and result.isna().all(axis=None)


def test_permutation_p_values_match_shuffling_within_years(spark):
    seasons = team_seasons(teams=300, years=range(2013, 2017)).assign(cap_k=0.01)
    # Make year a confounder of win_pct and cap_p. Permuting within years must not report this as an association.
    seasons = seasons.assign(
        win_pct=seasons["win_pct"] + seasons["year"] % 4 / 20,
        cap_p=seasons["cap_p"] + seasons["year"] % 4 / 20,
    )
    terms = [term for term in SHARE_COLUMNS if term != "cap_k"]
    z = (
        (seasons[terms] - seasons[terms].mean()) / seasons[terms].std(ddof=0)
    ).to_numpy()
    wins = (
        (seasons["win_pct"] - seasons["win_pct"].mean())
        / seasons["win_pct"].std(ddof=0)
    ).to_numpy()
    permuted = np.tile(wins, (5000, 1))
    rng = np.random.default_rng(3)
    for year_indices in seasons.groupby("year").indices.values():
        permuted[:, year_indices] = rng.permuted(permuted[:, year_indices], axis=1)

    result = to_pandas(permutation_p_values(to_spark(spark, seasons), 999, 0), "term")
    assert result.loc["cap_k"].isna().all()
    assert_allclose(
        result.loc[terms, "correlation"], wins @ z / len(seasons), atol=1e-10
    )
    assert_allclose(
        result.loc[terms, "p_value"],
        (np.abs(permuted @ z) >= np.abs(wins @ z)).mean(axis=0),
        atol=0.07,
    )
    assert result.loc["cap_qb", "p_value"] == 0.001


@pytest.mark.parametrize("method", [bootstrap_intervals, permutation_p_values])
def test_results_depend_on_seed_but_not_partitioning_or_batch_size(
    spark, monkeypatch, method
):
    df = to_spark(spark, SEASONS)
    baseline, reseeded = (to_pandas(method(df, 99, seed), "term") for seed in (4, 5))
    monkeypatch.setattr(matrix_sums, "ROWS_AT_ONCE", 7)
    monkeypatch.setattr(resampling, "LEVELS_PER_PASS", 60)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned = to_pandas(method(df.repartition(5), 99, 4), "term")
    assert_allclose(baseline, repartitioned, rtol=1e-9)
    assert not np.allclose(baseline, reseeded)


@pytest.mark.parametrize("size", [1, 2, 5, 65])
def test_permute_pairs_rows_uniformly(size):
    keys = np.random.default_rng(0).integers(2**64, size=200 * size, dtype=np.uint64)
    permutations = permute(np.arange(size), size, keys)
    assert (np.sort(permutations) == np.arange(size)).all()
    pair_counts = np.bincount(
        (permutations + size * np.arange(size)).ravel(), minlength=size**2
    )
    assert np.abs(pair_counts - 200).max() < 65


def test_permute_mixes_large_group_uniformly():
    (permutation,) = permute(np.arange(100_000), 100_000, np.array([7], np.uint64))
    bin_counts = np.histogram2d(np.arange(100_000), permutation)[0]
    assert len(set(permutation)) == 100_000 and np.abs(bin_counts - 1_000).max() < 150
