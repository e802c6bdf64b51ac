"""Ball trees produce exactly the same product quantization codes as a brute-force nearest-centroid search."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from capshare.llm import vector_codes
from capshare.llm.anchors import (
    LEAF_POINTS,
    BallTree,
    build_tree,
    entry_totals,
    assign_clusters,
    nearest_entries,
)
from capshare.llm.vector_codes import (
    QuantizationConfig,
    compress_vectors,
    decode_vectors,
    embedding_codes,
    encode_vectors,
)
from tests.llm.corpus import create_test_df
from tests.support import as_tuples, assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"
POINT = st.lists(st.integers(-4, 4), min_size=2, max_size=2)


def reference_codes(
    rows: list[tuple], shape: QuantizationConfig = QuantizationConfig()
) -> list[tuple]:
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, list(row[1])))
    scaled_vectors = np.array(
        [[math.floor(shape.scale * x) for x in vector] for _, vector, _ in rows]
    )
    codes, errors, components = [], 0, []
    for subvectors in np.hsplit(scaled_vectors, shape.parts):
        codebook = subvectors[: shape.entries].copy()
        for _ in range(shape.rounds):
            assignments = (
                ((subvectors[:, None] - codebook) ** 2).sum(axis=2).argmin(axis=1)
            )
            for cluster_id in set(assignments):
                codebook[cluster_id] = (
                    subvectors[assignments == cluster_id].sum(axis=0)
                    // (assignments == cluster_id).sum()
                )
        sq_distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
        codes = [*codes, sq_distances.argmin(axis=1)]
        errors = errors + sq_distances.min(axis=1)
        components = [*components, *codebook.flat]
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for (*_, label), error in zip(rows, errors.tolist()):
        error_by_label[label] += error
    encoded = zip(rows, zip(*codes), errors.tolist())
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in encoded
    ]


def run_embedding_codes(spark, folder, rows: list[tuple]):
    create_test_df(spark, rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return embedding_codes(spark, str(folder))


@given(
    st.lists(POINT, min_size=1, max_size=60),
    st.lists(POINT, min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_tree_assignment_matches_brute_force_including_ties(
    points, centroids, leaf_size
):
    points, centroids = np.array(points), np.array(centroids)
    tree = BallTree.from_bytes(build_tree(points, leaf_size).to_bytes())
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(
        nearest_entries(tree, centroids),
        [sq_distances.argmin(axis=1), sq_distances.min(axis=1)],
    )
    clusters = [
        points[sq_distances.argmin(axis=1) == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    assert entry_totals(tree, centroids).tolist() == [
        [*cluster.sum(axis=0), len(cluster)] for cluster in clusters
    ]


@pytest.mark.parametrize("spread", [3, 4_000, 100_000_000])
def test_each_node_is_union_of_children_and_caches_point_statistics(spread):
    rng = np.random.default_rng(3)
    points = (
        spread * rng.uniform(-1, 1, (2_000, 4)) * rng.random((2_000, 1)) ** 4
    ).astype(np.int64)
    tree, reachable_nodes = build_tree(points), [0]
    assert np.array_equal(tree.points[tree.members], points) and tree.counts[0] == len(
        points
    )
    for node in reachable_nodes:
        (start, stop), child = tree.spans[node], tree.first_child[node]
        node_points = points[(start <= tree.members) & (tree.members < stop)]
        assert [*tree.sums[node], tree.counts[node]] == [
            *node_points.sum(axis=0),
            len(node_points),
        ]
        assert (
            tree.squared_radii[node]
            == ((node_points - node_points.sum(axis=0) // len(node_points)) ** 2)
            .sum(axis=1)
            .max()
        )
        assert child or stop - start <= LEAF_POINTS
        if child:
            split = tree.spans[child, 1]
            assert tree.spans[child : child + 2].tolist() == [
                [start, split],
                [split, stop],
            ]
            reachable_nodes += [child, child + 1]
    assert sorted(reachable_nodes) == list(range(len(tree.spans)))


def test_clustered_points_are_assigned_per_node_not_individually():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-4_000, 4_000, (16, 8))
    points = centroids[rng.integers(16, size=4_000)] + rng.integers(
        -100, 100, (4_000, 8)
    )
    assignments = assign_clusters(build_tree(points), centroids)
    assert len(assignments.points) == 0 and len(assignments.balls) < 32


def test_codes_match_reference_k_means_across_multiple_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", 16 * 150)
    vectors = np.random.default_rng(1).normal(0, 0.2, (900, 16))
    vectors[::3] = vectors[0]
    vectors[1::9] = np.round(vectors[1::9] * 8) / 4096
    rows = [
        (i - 5, vector, [None, 1, 1, 2][i % 4])
        for i, vector in enumerate(vectors.tolist())
    ]
    invalid_vectors = [
        None,
        [1.0] * 15 + [None],
        [math.nan] * 16,
        [0.0] * 15 + [-math.inf],
    ]
    rows += [
        rows[1],
        (0, [0.0] * 16, 1),
        (None, [-1e-9] * 16, 3),
        *((-9, vector, 1) for vector in invalid_vectors),
    ]
    assert_same_rows(run_embedding_codes(spark, tmp_path, rows), reference_codes(rows))


def test_small_input_yields_small_codebooks_and_dimension_mismatch_warns(
    spark, tmp_path
):
    rows = [(vec_id, [vec_id / 7] * 8, None) for vec_id in range(1, 4)]
    with pytest.warns(UserWarning, match="one length"):
        codes_df = run_embedding_codes(
            spark,
            tmp_path,
            [(0, [0.5] * 16, None), (4, [], 1), *[(5, [0.5] * 3, 1)] * 5, *rows],
        )
    assert_same_rows(codes_df, reference_codes(rows))


def test_reconstruction_error_matches_reported_error_and_re_encoding_is_consistent(
    spark,
):
    vectors = np.random.default_rng(2).normal(size=(600, 6))
    embeddings_df = create_test_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    codes_df, codebooks = compress_vectors(
        embeddings_df, QuantizationConfig(parts=3, entries=200, rounds=2)
    )
    assert_same_rows(encode_vectors(embeddings_df.repartition(3), codebooks), codes_df)
    for vec_id, error, vector in as_tuples(
        codes_df.select("vec_id", "error", decode_vectors("code", codebooks))
    ):
        assert math.dist(vector, vectors[vec_id]) == pytest.approx(
            math.sqrt(error) / 4096, abs=1e-3
        )


def test_rejects_components_whose_errors_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(create_test_df(spark, [(1, [1e300] * 8, 0)], SCHEMA))


def test_empty_input_returns_no_codes(spark, tmp_path):
    assert run_embedding_codes(spark, tmp_path, []).isEmpty()
