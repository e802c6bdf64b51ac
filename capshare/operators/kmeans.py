"""Distributed k-means whose result depends on the data and the seed, but not on partitioning.

Several runs share one aggregation per iteration, and only the centres are collected to the driver. Each iteration scans
the data, so momentum accelerates centres that move in a consistent direction, and unpromising runs are stopped early.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS, MOST_STEPS = 4, 100
# Fraction of the last update added to centres that keep moving in the same direction.
MOMENTUM = 0.75
# Stop a run early if this many more iterations at its latest rate of improvement would not reach the best run's cost.
PATIENCE = 5
# Round to this many decimals so equal points compare equal; later digits depend on summation order.
DECIMALS = 12


def assign_kmeans_clusters(
    rows: DataFrame,
    key: Sequence[str],
    feature_cols: Sequence[str],
    k: int,
    seed: int,
    tolerance: float,
) -> DataFrame:
    """Add a ``cluster`` column from the best run. A run converges once no centre moves by more than ``tolerance``.

    There are fewer than ``k`` clusters if there are fewer distinct points. ``rows`` is read once per iteration. If the
    best run has not converged after ``MOST_STEPS`` iterations, it is used with a warning.
    """
    rounded = ", ".join(
        f"rint({col} * 1e{DECIMALS}) / 1e{DECIMALS}" for col in feature_cols
    )
    points = rows.withColumn("_point", F.expr(f"array({rounded})"))
    centres = _init_centres(points, key, len(feature_cols), k, seed)
    means = centres.copy()
    velocity = np.zeros_like(centres)
    empty_counts = np.zeros(RUNS, int)
    costs = np.full(RUNS, np.inf)
    is_active, is_candidate = np.ones((2, RUNS), bool)
    for _ in range(MOST_STEPS):
        prev_means = means.copy()
        prev_costs = costs.copy()
        means[is_active], empty_counts[is_active], costs[is_active] = _update_centres(
            points, centres[is_active]
        )
        best_run = np.lexsort((costs, empty_counts, ~is_candidate))[0]
        is_candidate &= costs - PATIENCE * np.abs(prev_costs - costs) <= costs[best_run]
        is_active &= is_candidate & (
            np.linalg.norm(means - centres, axis=2).max(axis=1) > tolerance
        )
        if not is_active.any():
            break
        same_direction = ((means - centres) * velocity).sum(
            axis=(1, 2), keepdims=True
        ) > 0
        velocity = means - prev_means
        centres = np.round(means + MOMENTUM * velocity * same_direction, DECIMALS)
    if is_active[best_run]:
        warnings.warn(
            f"the clusters were still moving after {MOST_STEPS} steps", stacklevel=2
        )
    return _assign_nearest_centre(points, means[[best_run]]).select(
        *rows.columns, "cluster"
    )


def _update_centres(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Return each run's cluster means, number of empty clusters and sum of squared distances."""
    num_runs, num_clusters, num_dims = centres.shape
    mean_expr = (
        "array(" + ", ".join(f"avg(_point[{dim}])" for dim in range(num_dims)) + ")"
    )
    stats_df = (
        _assign_nearest_centre(points, centres)
        .groupBy("_run", "cluster")
        .agg(F.expr(mean_expr), F.sum("_gap"))
    )
    means = centres.copy()
    empty_counts = np.full(num_runs, num_clusters)
    costs = np.zeros(num_runs)
    for run, cluster, mean, cost in stats_df.collect():
        means[run, cluster] = np.round(mean, DECIMALS)
        empty_counts[run] -= 1
        costs[run] += cost
    return means, empty_counts, [float(f"{cost:.9e}") for cost in costs]


def _init_centres(
    points: DataFrame, key: Sequence[str], num_dims: int, k: int, seed: int
) -> np.ndarray:
    """Initialise each run with k-means++, sampling by the smallest hash-based exponential draw / squared distance."""
    centres = np.empty((RUNS, 0, num_dims))
    for step in range(k):
        exp_draw = f"-ln((shiftrightunsigned(xxhash64({seed:d}, _run, {step}, {', '.join(key)}), 12) + 1) / pow(2, 52))"
        candidates = (
            _assign_nearest_centre(points, centres).filter("_gap > 0").groupBy("_run")
        )
        if (
            len(
                samples := sorted(
                    candidates.agg(
                        F.expr(f"min_by(_point, {exp_draw} / _gap)")
                    ).collect()
                )
            )
            < RUNS
        ):
            break
        centres = np.concatenate([centres, [[point] for _, point in samples]], axis=1)
    return centres


def _assign_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Return one row per point and ``_run``, with the nearest ``cluster`` and the squared distance to it, ``_gap``."""
    _, num_clusters, num_dims = centres.shape
    # Pass the centres as one literal rather than many so the generated code stays the same across iterations.
    centres_expr = (
        f"from_json('{json.dumps(centres.tolist())}', 'array<array<array<double>>>')"
    )
    runs_df = points.selectExpr("*", f"posexplode({centres_expr}) AS (_run, _centres)")
    squared_distances = (
        " + ".join(
            f"pow(_point[{dim}] - _centres[{cluster}][{dim}], 2)"
            for dim in range(num_dims)
        )
        for cluster in range(num_clusters)
    )
    distances_df = runs_df.withColumn(
        "_gaps", F.expr(f"array({', '.join(squared_distances) or '1D'})")
    )
    return distances_df.selectExpr(
        "*",
        "array_min(_gaps) AS _gap",
        "int(array_position(_gaps, _gap)) - 1 AS cluster",
    )
