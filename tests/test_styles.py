"""Tests for k-means clustering, PCA and nearest neighbour search on cap allocations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from capshare.models import styles
from capshare.operators import kmeans, neighbours
from tests.seasons import SHARE_COLUMNS, team_seasons, to_pandas, to_spark
from tests.support import read_csv_rows, run_reference_sql

SEASONS = team_seasons()[["year", "team", "win_pct", *SHARE_COLUMNS]]


def validate_and_compute_recall(
    result: pd.DataFrame, points: pd.DataFrame, k: int = 5
) -> float:
    """Validate each point's neighbour list and return the recall against the exact k nearest neighbours."""
    hits = [True]
    points = points.set_index(["year", "team"], drop=False)
    neighbours_by_key = dict(
        list(result.sort_values("place").groupby(["year", "team"]))
    )
    for key, point in zip(points.index, points[SHARE_COLUMNS].to_numpy()):
        candidates = points[points["team"] != key[1]]
        distances = pd.Series(
            np.linalg.norm(candidates[SHARE_COLUMNS].to_numpy() - point, axis=1),
            candidates.index,
        )
        matches = neighbours_by_key.get(key, result[:0])
        match_keys = list(zip(matches["other_year"], matches["other_team"]))
        assert list(matches["place"]) == list(
            range(1, min(k, len(candidates)) + 1)
        ) and len(set(match_keys)) == len(match_keys)
        assert matches["distance"].is_monotonic_increasing
        hits += list(matches["distance"] <= distances.nsmallest(k).max() + 1e-10)
        assert_allclose(
            matches["distance"],
            [distances[match_key] for match_key in match_keys],
            atol=1e-12,
        )
        assert list(matches["other_win_pct"]) == [
            points["win_pct"][match_key] for match_key in match_keys
        ]
    return np.mean(hits)


def with_duplicate_points(points: pd.DataFrame) -> pd.DataFrame:
    points = points.copy()
    points.loc[points.index % 3 == 0, SHARE_COLUMNS] = 0.0
    return points


@pytest.mark.parametrize(
    "points, leaf_points, least",
    [
        pytest.param(SEASONS, 1000, 1, id="one leaf"),
        pytest.param(SEASONS, 40, 0.95, id="many leaves"),
        pytest.param(with_duplicate_points(SEASONS), 40, 0.95, id="a third identical"),
        pytest.param(SEASONS[:13], 40, 1, id="fewer than five candidates"),
        pytest.param(SEASONS[:6], 40, 1, id="one team"),
        pytest.param(SEASONS[:0], 40, 1, id="no points"),
    ],
)
def test_nearest_neighbours_meet_minimum_recall(spark, points, leaf_points, least):
    result_df = neighbours.find_nearest_neighbours(
        to_spark(spark, points), ["year", "team"], "team", SHARE_COLUMNS, 5, leaf_points
    )
    assert validate_and_compute_recall(to_pandas(result_df), points) >= least


def test_similar_allocations_have_full_recall_on_sample_data(spark, samples):
    features = run_reference_sql(
        "team_season_features", f"{samples}/sf0.001"
    ).to_pandas()
    assert (
        validate_and_compute_recall(
            to_pandas(styles.similar_allocations(spark, f"{samples}/sf0.001")), features
        )
        == 1
    )


def test_pca_matches_svd(spark):
    _, singular_values, axes = np.linalg.svd(
        SEASONS[SHARE_COLUMNS] - SEASONS[SHARE_COLUMNS].mean(), full_matrices=False
    )
    result = to_pandas(
        styles.principal_components(to_spark(spark, SEASONS), 3), "component", "term"
    )
    assert len(result) == 33
    for i, axis in enumerate(axes[:3]):
        component = result.loc[i + 1].loc[SHARE_COLUMNS]
        assert_allclose(
            component["loading"],
            axis if axis.max() > -axis.min() else -axis,
            atol=1e-10,
        )
        assert_allclose(
            component["variance"], singular_values[i] ** 2 / (len(SEASONS) - 1)
        )
        assert_allclose(
            component["explained"], singular_values[i] ** 2 / (singular_values**2).sum()
        )


def test_pca_handles_single_row_and_identical_rows(spark):
    assert styles.principal_components(to_spark(spark, SEASONS[:1]), 3).isEmpty()
    result = to_pandas(
        styles.principal_components(to_spark(spark, SEASONS.iloc[[1, 1, 1]]), 3)
    )
    assert (
        len(result) == 33
        and set(result["variance"]) == {0}
        and result["explained"].isna().all()
    )


def test_kmeans_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    true_labels = np.minimum(SEASONS.index % 20, 3)
    df = SEASONS.copy()
    df[SHARE_COLUMNS] += 3 * np.eye(len(SHARE_COLUMNS))[true_labels]
    df = to_spark(spark, df.assign(style=true_labels))
    baseline = to_pandas(styles.assign_clusters(df, 4, seed=1), "year", "team")
    repartitioned = to_pandas(
        styles.assign_clusters(df.repartition(5), 4, seed=1), "year", "team"
    )
    assert (
        baseline["cluster"].nunique()
        == len(baseline.groupby(["style", "cluster"]))
        == 4
    )
    assert baseline["cluster"].to_dict() == repartitioned["cluster"].to_dict()


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_kmeans_assigns_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    points = SEASONS[:60].copy()
    points[SHARE_COLUMNS] = SEASONS[SHARE_COLUMNS].to_numpy()[
        np.minimum(points.index, distinct - 1)
    ]
    assert set(
        to_pandas(styles.assign_clusters(to_spark(spark, points), 4, seed=0))["cluster"]
    ) == set(range(distinct))


def test_extreme_outliers_do_not_cause_empty_clusters(spark):
    points = SEASONS.copy()
    points.loc[[3, 4], "cap_qb"] = [1e3, 1e6]
    assert (
        to_pandas(styles.assign_clusters(to_spark(spark, points), 4, seed=0))[
            "cluster"
        ].nunique()
        == 4
    )


def test_kmeans_warns_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MOST_STEPS", 2)
    with pytest.warns(UserWarning, match="still moving"):
        styles.assign_clusters(to_spark(spark, SEASONS), 4, seed=0)


def test_allocation_clusters_on_sample_data(spark, samples, tmp_path):
    features = run_reference_sql(
        "team_season_features", f"{samples}/sf0.01"
    ).to_pandas()
    result = to_pandas(
        styles.allocation_clusters(spark, f"{samples}/sf0.01", str(tmp_path))
    ).merge(features)
    centroids = result.groupby("cluster")[SHARE_COLUMNS].mean()
    distances = np.linalg.norm(
        result[SHARE_COLUMNS].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(result) == len(features) and list(centroids.index) == [0, 1, 2, 3]
    assert_allclose(
        result["distance"], distances[result.index, result["cluster"]], atol=1e-12
    )
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.97
    profiles = read_csv_rows(tmp_path / "results/allocation_clusters")
    cluster_sizes = {int(row["cluster"]): int(row["team_seasons"]) for row in profiles}
    assert cluster_sizes == result["cluster"].value_counts().to_dict()
