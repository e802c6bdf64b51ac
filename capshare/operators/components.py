"""Connected components by graph contraction.

In each step, every task contracts its local edges into stars, and each node is assigned the best candidate centre
across tasks. The remaining edges between centres form the next step's graph, until none are left. After the first
step, the best centre is the one with the smallest hash, which shrinks the graph by a constant factor regardless of its
shape: a long chain takes O(log n) steps, and a high-degree node only needs an aggregation. See Lacki, Mirrokni
and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize, release

pickle_module_by_value(__name__)

# Number of Arrow batches of edges contracted at a time. Bounds task memory regardless of partition size.
BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the smallest node ID in its ``component``."""
    remaining_edges = _normalise_edges(edges, src_col, dst_col)
    labels_by_step = []
    while remaining_edges is not None:
        labels, remaining_edges = _contract_graph(
            remaining_edges, step=len(labels_by_step)
        )
        labels_by_step.append(labels)
    if len(labels_by_step) == 1:
        return labels.drop("torn")

    for prev_labels in reversed(labels_by_step[1:-1]):
        labels = _propagate_labels(prev_labels, labels)
    # A component's smallest node is always a first-step centre, so only those centres need to be searched.
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    relabelled = materialize(
        join_null_safe(labels, min_nodes, ["component"]).selectExpr(
            "node", "least AS component"
        )
    )
    release(labels)
    return _propagate_labels(labels_by_step[0], relabelled)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node for each node of an in-memory graph with node IDs 0, 1, ...

    Uses union-find: link each edge's larger root to the smaller and compress paths until its endpoints share a root.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _normalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = (
        f"least({src_col}, {dst_col}) AS low",
        f"greatest({src_col}, {dst_col}) AS high",
    )
    return edges.where(f"{src_col} != {dst_col}").selectExpr(*endpoints).distinct()


def _contract_graph(edges: DataFrame, step: int) -> tuple[DataFrame, DataFrame | None]:
    """Return each node's assigned centre and the remaining edges between centres. Releases ``edges``.

    The remaining edges are None unless some node has multiple candidate centres (flagged by ``torn``).
    """
    dtype = dict(edges.dtypes)["low"]
    remaining_edges = None
    stars = materialize(
        edges.mapInPandas(
            partial(_emit_star_edges, step=step),
            f"node {dtype}, centre {dtype}, luck long",
        )
    )
    agg_exprs = (
        "min(struct(luck, centre)).centre AS component",
        "min(centre) < max(centre) AS torn",
    )
    labels = materialize(stars.groupBy("node").agg(*map(F.expr, agg_exprs)))
    if not labels.where("torn").isEmpty():
        star_edges = stars.where("node != centre")
        for col in ("node", "centre"):
            star_edges = join_null_safe(
                star_edges,
                labels.selectExpr("node", f"component AS {col}_joins"),
                {col: "node"},
            )
        remaining_edges = materialize(
            _normalise_edges(star_edges, "node_joins", "centre_joins")
        )
    release(edges, stars)
    return labels, remaining_edges


def _emit_star_edges(
    batches: Iterator[pd.DataFrame], step: int
) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoints, nodes = pd.factorize(
            pd.concat([edges["low"], edges["high"]]), sort=True
        )
        priorities = np.zeros(len(nodes), np.int64)
        if step:
            priorities = pd.util.hash_array(
                pd.util.hash_array(nodes.to_numpy()) + np.uint64(step)
            ).view(np.int64)
        order = np.argsort(priorities, kind="stable")
        centres = order[
            local_connected_components(
                *np.argsort(order)[endpoints].reshape(2, -1), len(nodes)
            )
        ]
        yield pd.DataFrame(
            {
                "node": nodes[order],
                "centre": nodes[centres],
                "luck": priorities[centres],
            }
        )


def _propagate_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Remap each label through ``next_labels``, keeping unmatched labels, and release both inputs."""
    joined_df = join_null_safe(
        labels,
        next_labels.selectExpr("node", "component AS root"),
        {"component": "node"},
    )
    updated_labels = materialize(
        joined_df.selectExpr("node", "coalesce(root, component) AS component")
    )
    release(labels, next_labels)
    return updated_labels
