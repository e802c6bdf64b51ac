"""Approximate nearest neighbour search with a per-point cost that is independent of the number of points.

1. Each of several trees applies a random rotation and bisects the space along each axis in turn. Points are sorted by
   tree path and split into equal-sized ranges, which assigns each point to one leaf of bounded size per tree.
2. An exact search finds each point's nearest neighbours within each of its leaves.
3. A refinement pass adds neighbours of neighbours as candidates, recovering most of those that every tree missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.operators.ordering import with_running_total, top_per_group
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize

pickle_module_by_value(__name__)

TREES, LEAF_POINTS = 8, 1_024
# Number of times a tree bisects each axis.
TREE_DEPTH = 24


def find_nearest_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    owner_col: str,
    features: Sequence[str],
    k: int,
    leaf_size: int = LEAF_POINTS,
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours among points with a different ``owner_col`` value.

    Each output row has the point's ``keys``, the neighbour's 1-based rank in ``place``, the neighbour's non-feature
    columns prefixed with ``other_``, and the exact Euclidean ``distance`` over ``features``. A point gets ``k``
    neighbours if that many exist, provided that no owner's points fill half a leaf. ``df`` must not contain nulls and
    is scanned several times; ``owner_col`` must be one of ``keys``.
    """
    output_cols = [name for name in df.columns if name not in features]
    vectors_df = df.select(*output_cols, F.array(*features).alias("at"))
    dtypes = dict(vectors_df.dtypes)
    query_cols = [*keys, "at"]
    neighbour_cols = [f"other_{name}" for name in vectors_df.columns]
    schema = ", ".join(
        f"{name} {dtypes[name.removeprefix('other_')]}"
        for name in [*query_cols, *neighbour_cols]
    )

    def search_leaf(leaf_pdf: pd.DataFrame) -> pd.DataFrame:
        query_idx, neighbour_idx = _find_neighbour_pairs(
            np.stack(leaf_pdf["at"]), pd.factorize(leaf_pdf[owner_col])[0], k
        )
        sides = leaf_pdf[query_cols].iloc[query_idx], leaf_pdf[list(dtypes)].iloc[
            neighbour_idx
        ].add_prefix("other_")
        return pd.concat([side.reset_index(drop=True) for side in sides], axis=1)

    def select_nearest(pairs_df: DataFrame) -> DataFrame:
        squared_distance = " + ".join(
            f"pow(at[{axis}] - other_at[{axis}], 2)" for axis in range(len(features))
        )
        distances_df = (
            pairs_df.repartition(*keys)
            .distinct()
            .withColumn("distance", F.expr(f"sqrt({squared_distance})"))
        )
        return top_per_group(
            distances_df,
            keys,
            ["distance", *(f"other_{name}" for name in keys)],
            k,
            "place",
        )

    leaves_df = _partition_into_leaves(vectors_df, keys, len(features), leaf_size)
    one_hop_df = materialize(
        select_nearest(
            leaves_df.groupBy("_tree", "_leaf").applyInPandas(search_leaf, schema)
        )
    )
    edges_df = one_hop_df.selectExpr(
        *query_cols, *(f"other_{name} AS via_{name}" for name in keys)
    )
    two_hop_df = join_null_safe(
        edges_df,
        one_hop_df.select(*keys, *neighbour_cols),
        {f"via_{name}": name for name in keys},
        "inner",
    )
    candidates_df = one_hop_df.select(*query_cols, *neighbour_cols).union(
        two_hop_df.where(f"{owner_col} != other_{owner_col}").select(
            *query_cols, *neighbour_cols
        )
    )
    return select_nearest(candidates_df).select(
        *keys, "place", *neighbour_cols[:-1], "distance"
    )


def _partition_into_leaves(
    vectors_df: DataFrame, keys: Sequence[str], num_dims: int, leaf_size: int
) -> DataFrame:
    """Assign each point a ``_leaf`` in every ``_tree``. A hash of the keys spreads identical points across leaves."""
    quantile_exprs = (
        f"approx_percentile(at[{axis}], array(0.1, 0.5, 0.9), 1000)"
        for axis in range(num_dims)
    )
    num_points, *axis_quantiles = vectors_df.selectExpr(
        "count(*)", *quantile_exprs
    ).first()
    p10, median, p90 = np.array(
        [quantiles or [0.0] * 3 for quantiles in axis_quantiles]
    ).T
    scale = (p90 - p10).mean() or 1.0
    rotations = np.linalg.qr(
        np.random.default_rng(0).normal(size=(TREES, num_dims, num_dims))
    ).Q

    def add_tree_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, rotation in enumerate(rotations):
                yield batch.assign(
                    _tree=tree,
                    _way=_encode_tree_paths(
                        (np.stack(batch["at"]) - median) @ rotation / scale
                    ),
                    _one=1,
                )

    paths_df = vectors_df.mapInPandas(
        add_tree_paths,
        f"{vectors_df.schema.toNullable().toDDL()}, _tree int, _way binary, _one int",
    )
    ordered_df = with_running_total(
        paths_df, ["_tree"], ["_way", F.xxhash64(*keys), *keys], "_one"
    )
    num_leaves = math.ceil(num_points / leaf_size)
    return ordered_df.selectExpr(
        *vectors_df.columns, "_tree", f"before * {num_leaves} div overall AS _leaf"
    )


def _encode_tree_paths(points: np.ndarray) -> list[bytes]:
    """Encode each point's tree path as one bit per split. The arctangent scales even outliers into [0, 1]."""
    quantised = ((np.arctan(2 * points) / np.pi + 0.5) * (2**TREE_DEPTH - 1)).astype(
        np.int32
    )
    split_bits = (
        quantised[:, None, :] >> np.arange(TREE_DEPTH, dtype=np.int32)[::-1, None] & 1
    )
    return [
        path.tobytes()
        for path in np.packbits(split_bits.reshape(len(points), -1), axis=1)
    ]


def _find_neighbour_pairs(
    points: np.ndarray, owners: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and neighbour indices of each point's ``k`` nearest neighbours with a different owner."""
    points = points - np.median(points, axis=0)
    scores = (points**2).sum(axis=1) - 2 * points @ points.T
    scores[owners[:, None] == owners] = np.inf
    nearest_idx = np.argpartition(scores, min(k, len(points)) - 1)[:, :k]
    has_different_owner = owners[:, None] != owners[nearest_idx]
    return np.nonzero(has_different_owner)[0], nearest_idx[has_different_owner]
