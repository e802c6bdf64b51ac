"""Vector index tests: high recall against brute-force search, with exact scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from capshare.llm import cells, vector_index
from capshare.llm.pruned_graph import (
    GraphConfig,
    beam_search,
    build_graph,
    robust_prune,
)
from capshare.llm.vector_index import BEAM_WIDTH, SHARD_ROWS, build_index, search_index
from tests.llm.corpus import create_test_df
from tests.support import as_tuples, assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def reference_neighbours(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        scored = sorted(
            (-float(np.dot(query, vector)), vec_id) for vec_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def test_pruning_keeps_edges_in_different_directions():
    angles = np.array([0, 0.1, 0.11, 0.12, -0.5, -0.6], np.float32)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[3, 0, 1, 1, 2, 6, 4, 5]])
    assert robust_prune(
        points, points, np.array([0]), candidates, GraphConfig(degree=3)
    ).tolist() == [[1, 4, 6]]


@pytest.mark.parametrize(
    "case",
    ["no structure", "uneven lengths", "one huge vector", "a third in one cluster"],
)
def test_recall_in_full_shard(case):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(SHARD_ROWS, 64))
    queries = rng.normal(size=(100, 64))
    if case == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (SHARD_ROWS, 1))
    if case == "one huge vector":
        vectors[5] *= 1e25
    if case == "a third in one cluster":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    actual = beam_search(
        vectors, build_graph(vectors, GraphConfig()), queries, BEAM_WIDTH
    )
    expected = np.argsort(-queries @ vectors.T)[:, :20]
    assert np.mean([np.isin(*pair).mean() for pair in zip(expected, actual)]) >= 0.9


def test_recall_across_shards_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(1_500, 16))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(create_test_df(spark, rows, SCHEMA), shard_rows=500)
    actual = as_tuples(
        search_index(index, create_test_df(spark, rows[::20], SCHEMA), 20)
    )
    expected = reference_neighbours(rows, rows[::20], 20)

    assert sorted(
        vec_id for (ids,) in index.select("ids").collect() for vec_id in ids
    ) == list(range(1_500))
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    assert all(
        math.isclose(score, vectors[query_id] @ vectors[vec_id], rel_tol=1e-12)
        for query_id, _, vec_id, score in actual
    )


def test_shard_visits_stay_bounded_as_clustered_data_grows(spark, monkeypatch):
    plans = []
    plan_visits = vector_index.plan_visits
    mean_visits = []
    monkeypatch.setattr(
        vector_index,
        "plan_visits",
        lambda *args: plans.append(plan_visits(*args)) or plans[-1],
    )
    rng = np.random.default_rng(2)
    for size in (1_500, 6_000):
        centroids = rng.normal(size=(size // 100, 16))
        rows = list(
            enumerate(
                (
                    rng.choice(centroids, size) + 0.3 * rng.normal(size=(size, 16))
                ).tolist()
            )
        )
        rows = [
            (vec_id, (vector / np.linalg.norm(vector)).tolist())
            for vec_id, vector in rows
        ]
        index, queries = (
            build_index(create_test_df(spark, rows, SCHEMA), shard_rows=200),
            rows[:: size // 50],
        )
        actual = {
            row[::2]
            for row in as_tuples(
                search_index(index, create_test_df(spark, queries, SCHEMA), 20)
            )
        }
        expected = {row[::2] for row in reference_neighbours(rows, queries, 20)}
        assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
            expected
        )
        mean_visits.append(plans[-1].join(index, "cell").count() / len(queries))
    assert max(mean_visits) <= 3 and index.count() >= 30

    full_coverage_df = search_index(
        index, create_test_df(spark, queries, SCHEMA), 20, coverage=1
    )
    assert {row[::2] for row in as_tuples(full_coverage_df)} == expected
    assert plans[-1].join(index, "cell").count() == len(queries) * index.count()


def test_two_level_index_limits_shard_visits_when_cells_exceed_fan_out(
    spark, monkeypatch
):
    plans, plan_visits = [], vector_index.plan_visits
    monkeypatch.setattr(
        vector_index,
        "plan_visits",
        lambda *args: plans.append(plan_visits(*args)) or plans[-1],
    )
    monkeypatch.setattr(cells, "_BLOCK_ROWS", 300)
    rng = np.random.default_rng(5)
    vectors = rng.choice(rng.normal(size=(60, 16)), 6_000) + 0.3 * rng.normal(
        size=(6_000, 16)
    )
    vectors[::29] = vectors[0]
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    index = build_index(create_test_df(spark, rows, SCHEMA), shard_rows=150, fan_out=7)
    queries = rows[::20]
    actual = {
        row[::2]
        for row in as_tuples(
            search_index(index, create_test_df(spark, queries, SCHEMA), 20)
        )
    }
    expected = {row[::2] for row in reference_neighbours(rows, queries, 20)}

    assert sorted(
        vec_id for (ids,) in index.select("ids").collect() for vec_id in ids
    ) == list(range(6_000))
    assert (
        index.select("centre").distinct().count() == 7
        and index.select("cell").distinct().count() > 30
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
    assert plans[-1].join(index, "cell").count() / len(queries) < index.count() / 7


def test_two_level_index_with_tiny_cells_returns_all_neighbours(spark):
    rows = list(
        enumerate(
            [
                [1.0, 0.0],
                [-1.0, 0.0],
                [0.0, 2.0],
                [0.0, -2.0],
                [3.0, 1.0],
                [1.0, 0.0],
                [-1.0, -4.0],
            ]
        )
    )
    vectors_df = create_test_df(spark, rows, SCHEMA)
    actual_df = search_index(
        build_index(vectors_df, shard_rows=1, fan_out=2), vectors_df, 20
    )
    assert_same_rows(actual_df, reference_neighbours(rows, rows, 20))


def test_small_index_breaks_ties_and_skips_invalid_vectors(spark):
    valid = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [2.0, 1.0]),
        (-9, [-1e-30, 0.0]),
        (7, [1.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    vectors_df = create_test_df(
        spark, [*valid, valid[1], (None, [9.0, 9.0]), *enumerate(invalid, 10)], SCHEMA
    )
    assert_same_rows(
        search_index(build_index(vectors_df), vectors_df, 20),
        reference_neighbours(valid, valid, 20),
    )


def test_float32_vectors_are_stored_as_float32_and_scored_as_float64(spark):
    rng = np.random.default_rng(3)
    rows = list(enumerate(rng.normal(size=(60, 6)).astype(np.float32).tolist()))
    vectors_df = create_test_df(spark, rows, "vec_id long, embedding array<float>")
    index = build_index(vectors_df)
    queries_f64 = list(enumerate(rng.normal(size=(5, 6)).tolist(), 100))
    assert [len(vectors) for (vectors,) in index.select("vectors").collect()] == [
        60 * 6 * 4
    ]
    assert_same_rows(
        search_index(index, vectors_df, 5),
        reference_neighbours(rows, rows, 5),
        tolerance=1e-13,
    )
    assert_same_rows(
        search_index(index, create_test_df(spark, queries_f64, SCHEMA), 5),
        reference_neighbours(rows, queries_f64, 5),
        1e-13,
    )


def test_beam_search_converges_to_local_optimum():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2_000, 24))
    queries = rng.normal(size=(40, 24))
    graph = build_graph(vectors, GraphConfig(degree=8, build_width=12))
    assert all(
        len(set(targets)) == len(targets)
        for targets in (edges[edges < len(vectors)] for edges in graph)
    )
    for query, beam in zip(queries, beam_search(vectors, graph, queries, 10)):
        scores = vectors @ query
        frontier = np.setdiff1d(graph[beam], [*beam, len(vectors)])
        assert len(set(beam)) == 10 and (np.diff(scores[beam]) < 1e-5).all()
        assert scores[frontier].max() < scores[beam[-1]] + 1e-5


def test_empty_index_returns_no_results(spark):
    assert search_index(
        build_index(create_test_df(spark, [], SCHEMA)),
        create_test_df(spark, [(0, [1.0])], SCHEMA),
        20,
    ).isEmpty()
