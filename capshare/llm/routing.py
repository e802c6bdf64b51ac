"""Route vectors to index cells by their inner products with fitted centroids."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from capshare.llm.arrays import slices_by_size
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

_KMEANS_ITERATIONS = 10
_PRODUCTS_PER_BATCH = 1 << 21


class RoutingConfig(NamedTuple):
    """Routing settings: use the ``fewest`` nearest centroids, plus any within ``margin`` of the top cosine similarity.

    A vector near the centre of a cell stays in that cell, while one near a boundary is assigned to both sides.
    """

    fewest: int = 1
    margin: float = -1.0


def fit_centroids(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit spherical k-means on a sample, capping ``num_centroids`` at the number of distinct unit vectors.

    Centroids are initialized from sample points, so a region gets them in proportion to its share of distinct vectors.
    """
    unit_vectors = np.unique(normalize_vectors(vectors), axis=0)
    centres = unit_vectors[
        np.random.default_rng(0).permutation(len(unit_vectors))[:num_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        for rows, cells in route(unit_vectors, centres, RoutingConfig()):
            np.add.at(sums, cells, unit_vectors[rows])
        centres[sums.any(axis=1)] = normalize_vectors(sums[sums.any(axis=1)])
    return centres


def route(
    vectors: np.ndarray, centres: np.ndarray, config: RoutingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Assign vectors to cells according to ``config``, yielding paired vector and cell indices in batches."""
    for batch_slice in slices_by_size(
        np.full(len(vectors), len(centres)), _PRODUCTS_PER_BATCH
    ):
        gaps = compute_cosine_gaps(vectors[batch_slice], centres)
        nearest = (
            gaps.argmin(axis=1)[:, None]
            if config.fewest == 1
            else np.argsort(gaps)[:, : config.fewest]
        )
        np.put_along_axis(gaps, nearest, -np.inf, axis=1)
        rows, cells = np.nonzero(gaps <= config.margin)
        yield batch_slice.start + rows, cells


def count_required_cells(cell_sizes: np.ndarray, num_rows: int) -> int:
    """Return the worst-case number of cells needed to cover ``num_rows`` rows, capped at the total cell count."""
    return int(np.searchsorted(np.sort(cell_sizes).cumsum()[:-1], num_rows)) + 1


def compute_cosine_gaps(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each vector's cosine similarity to its nearest centroid minus its similarity to each centroid."""
    cosines = normalize_vectors(vectors) @ centres.T
    return cosines.max(axis=1, keepdims=True) - cosines


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
