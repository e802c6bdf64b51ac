"""Build and search the proximity graph for one shard of a vector index.

Implements the Vamana graph from Subramanya et al., "DiskANN" (2019), adapted for inner products: search and candidate
ranking use the inner product, while pruning uses the distance between normalized vectors. The two are equivalent for
unit vectors. Searches run in batches, so each step takes only a few array operations. In a graph of ``n`` nodes, the
index ``n`` is the padding value for unused slots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from capshare.llm.arrays import ragged_indices, run_bounds
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Number of searches per batch, and number of nodes each search expands per step.
_SEARCHES_AT_ONCE, _FOLLOWED_AT_ONCE = 256, 4
# Number of entry points scored to seed each search, regardless of shard size.
_ENTRY_POINTS = 256
# Points are gathered and multiplied in batches of this many bytes to fit in the CPU cache.
_GATHERED_BYTES, _CACHE_LINE = 256 << 10, 64
_FOLLOWED = 1
_LOW_HALF = 0xFFFFFFFF
_NOWHERE = np.iinfo(np.int64).max


class GraphConfig(NamedTuple):
    """Graph settings: each node has up to ``degree`` edges, selected by a search with beam width ``build_width``.

    A candidate is pruned if an already selected neighbour is ``relaxation`` times closer to it than the node is.
    """

    degree: int = 32
    build_width: int = 40
    relaxation: float = 1.2


def build_graph(vectors: np.ndarray, shape: GraphConfig) -> np.ndarray:
    """Build adjacency lists from a random graph by searching for each vector and pruning the visited nodes.

    A second pass adds reverse edges as candidates and prunes again.
    """
    (points, unit_vectors), num_nodes = _scale_to_float32(vectors), len(vectors)
    graph = np.sort(
        np.random.default_rng(0).integers(
            num_nodes, size=(num_nodes, shape.degree), dtype=np.int32
        ),
        axis=1,
    )
    graph[np.diff(graph, axis=1, prepend=-1) == 0] = num_nodes
    batches = np.array_split(np.arange(num_nodes), -(-num_nodes // _SEARCHES_AT_ONCE))
    for nodes in batches:
        _, visited = _search(points, graph, unit_vectors[nodes], shape.build_width)
        graph[nodes] = robust_prune(
            points, unit_vectors, nodes, np.hstack([visited, graph[nodes]]), shape
        )
        # Replace a random edge of each unprocessed neighbour with a reverse edge, so searches through it make progress.
        source, slot = np.nonzero(
            (graph[nodes] > nodes[-1]) & (graph[nodes] < num_nodes)
        )
        graph[graph[nodes[source], slot], nodes[source] % shape.degree] = nodes[source]
    incoming = _best_incoming_neighbours(points, graph)
    for nodes in batches:
        graph[nodes] = robust_prune(
            points,
            unit_vectors,
            nodes,
            np.hstack([graph[nodes], incoming[nodes]]),
            shape,
        )
    return graph


def beam_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of up to ``width`` approximate nearest neighbours for each query, best first."""
    (points, _), (_, unit_queries) = _scale_to_float32(vectors), _scale_to_float32(
        queries
    )
    batches = np.array_split(unit_queries, -(-len(queries) // _SEARCHES_AT_ONCE))
    return np.vstack([_search(points, graph, batch, width)[0] for batch in batches])


def full_scan(vectors: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """Return the exact neighbours that ``beam_search`` approximates, in any order, by scoring every vector."""
    (points, _), (_, unit_queries) = _scale_to_float32(vectors), _scale_to_float32(
        queries
    )
    return np.argpartition(-unit_queries @ points.T, min(width, len(points)) - 1)[
        :, :width
    ]


def robust_prune(
    points: np.ndarray,
    unit_vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    shape: GraphConfig,
) -> np.ndarray:
    """Select each node's neighbours, best first, skipping candidates much closer to an already selected neighbour.

    Candidates that survive strict pruning take priority. Otherwise all edges of a dense cluster would stay inside it.
    """
    num_nodes = len(points)
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    invalid = (
        (candidates == num_nodes)
        | (candidates == nodes[:, None])
        | (np.diff(candidates, axis=1, prepend=-1) == 0)
    )
    # Sort candidates best first and trim the invalid ones (padding, self-loops and duplicates), which sort last.
    order = np.argsort(
        np.where(
            invalid, np.inf, -_inner_products(points, candidates, unit_vectors[nodes])
        ),
        axis=1,
    )
    order = order[:, : max((~invalid).sum(axis=1).max(), 1)]
    candidates, invalid = (
        np.take_along_axis(values, order, axis=1) for values in (candidates, invalid)
    )
    # Law of cosines: for offsets a and b from the node, |a - b|^2 is |a|^2 + |b|^2 plus the cross term -2 * dot(a, b).
    cross_terms = np.empty((*candidates.shape, candidates.shape[1]), np.float32)
    for batch_slice, offsets in _gather_point_batches(unit_vectors, candidates):
        offsets -= unit_vectors[nodes[batch_slice], None]
        np.matmul(
            offsets, (-2 * offsets).transpose(0, 2, 1), out=cross_terms[batch_slice]
        )
    sq_distances = np.einsum("ijj->ij", cross_terms) / -2
    cross_terms = cross_terms.reshape(candidates.size, -1)

    edges = np.empty((len(nodes), shape.degree), np.int32)
    # Each candidate's squared distance to the nearest selected neighbour, minus its squared distance to the node.
    margins = np.where(invalid, -np.inf, np.inf).astype(np.float32)
    relaxed_thresholds = sq_distances * (shape.relaxation**-2 - 1)
    for slot in range(shape.degree):
        priorities = (margins > relaxed_thresholds).view(np.int8) + (margins > 0).view(
            np.int8
        )
        best = rows * candidates.shape[1] + priorities.argmax(axis=1)
        edges[:, slot] = np.where(
            priorities.take(best), candidates.take(best), num_nodes
        )
        np.minimum(
            margins,
            cross_terms.take(best, axis=0) + sq_distances.take(best)[:, None],
            out=margins,
        )
        margins.put(best, -np.inf)
    return edges


def _gather_point_batches(
    points: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``nodes`` with the points they index. Each batch overwrites the previous one's buffer."""
    batch_size = max(_GATHERED_BYTES // (nodes.shape[1] * points[0].nbytes), 1)
    nodes = nodes.astype(np.intp)
    buffer = _allocate_aligned((batch_size, nodes.shape[1], points.shape[1]))
    for start in range(0, len(nodes), batch_size):
        batch_slice = slice(start, start + batch_size)
        yield batch_slice, points.take(
            nodes[batch_slice], axis=0, mode="clip", out=buffer[: len(nodes) - start]
        )


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute the inner products of each query with the points indexed by its row of ``nodes``."""
    products = np.empty((*nodes.shape, 1), np.float32)
    for batch_slice, batch_points in _gather_point_batches(points, nodes):
        np.matmul(
            batch_points, queries[batch_slice, :, None], out=products[batch_slice]
        )
    return products[:, :, 0]


def _allocate_aligned(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate an uninitialized, cache-aligned float32 array, so its rows span as few cache lines as possible."""
    size = math.prod(shape)
    buffer = np.empty(size + _CACHE_LINE, np.float32)
    return buffer[-buffer.ctypes.data % _CACHE_LINE // buffer.itemsize :][
        :size
    ].reshape(shape)


def _scale_to_float32(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors scaled by a common factor to avoid overflow in products, and their unit vectors."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = (vectors / max_abs).astype(np.float32)
    relative_scales = np.clip(max_abs / np.median(max_abs), 1e-30, 1e30).astype(
        np.float32
    )
    points = np.multiply(scaled, relative_scales, out=_allocate_aligned(scaled.shape))
    return points, np.divide(
        scaled,
        np.linalg.norm(scaled, axis=1, keepdims=True),
        out=_allocate_aligned(scaled.shape),
    )


def _best_incoming_neighbours(points: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """Return up to ``degree`` incoming neighbours for each node, ranked by inner product."""
    num_nodes, degree = graph.shape
    sort_keys = _to_sortable_bits(
        (0 - _inner_products(points, graph, points)).view(np.int32)
    )
    order = np.argsort(
        (graph.astype(np.int64) << 32) + sort_keys, axis=None, kind="stable"
    )
    target, slot = ragged_indices(np.bincount(graph.ravel()))
    incoming = np.full((num_nodes + 1, degree), num_nodes, np.int32)
    incoming[target[slot < degree], slot[slot < degree]] = (
        order[slot < degree] // degree
    )
    return incoming


def _search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a batch of beam searches, expanding the best unexpanded nodes in each beam until none remain.

    Returns the final beams and the visited nodes. Finished searches are excluded from later steps.
    """
    num_nodes = len(points)
    # Spread entry points across the shard, so a cluster at its centre cannot trap every search.
    entry_points = np.linspace(
        0, num_nodes, min(max(width, _ENTRY_POINTS), num_nodes), endpoint=False
    ).astype(np.int64)
    beams = np.sort(
        _pack_beam_entries(queries @ points[entry_points].T, entry_points), axis=1
    )[:, :width].copy()
    seen = np.zeros((len(queries), num_nodes + 1), bool)
    seen[:, np.append(entry_points, num_nodes)] = True
    seen, expansions = seen.ravel(), []

    while len(frontier := np.flatnonzero(beams & _FOLLOWED == 0)):
        query_idx, rank = ragged_indices(np.bincount(frontier // beams.shape[1]))
        query_idx = query_idx[rank < _FOLLOWED_AT_ONCE]
        slots = frontier[rank < _FOLLOWED_AT_ONCE]
        beams.put(slots, beams.take(slots) | _FOLLOWED)
        expansions.append(
            query_idx << 32 | (expanded := _unpack_nodes(beams.take(slots)))
        )

        # A beam's worst score never decreases, so nodes that score below it need not be marked as seen.
        neighbours = graph.take(expanded, axis=0)
        products = _inner_products(points, neighbours, queries.take(query_idx, axis=0))
        candidate_idx = np.flatnonzero(
            products >= _unpack_products(beams[:, -1])[query_idx, None]
        )
        seen_idx = query_idx[candidate_idx // graph.shape[1]] * (
            num_nodes + 1
        ) + neighbours.take(candidate_idx)
        unseen = np.sort((seen_idx << 32 | candidate_idx)[~seen.take(seen_idx)])
        unseen = unseen[run_bounds(unseen >> 32)[:-1]]
        seen_idx = unseen >> 32
        candidate_idx = unseen & _LOW_HALF
        seen[seen_idx] = True

        new_entries = _to_padded_matrix(
            seen_idx // (num_nodes + 1),
            _pack_beam_entries(
                products.take(candidate_idx), neighbours.take(candidate_idx)
            ),
            len(beams),
            _NOWHERE,
        )
        changed = np.flatnonzero(new_entries[:, :1] != _NOWHERE)
        beams[changed] = np.sort(
            np.hstack([beams[changed], new_entries[changed]]), axis=1
        )[:, : beams.shape[1]]
    visited = np.sort(np.concatenate(expansions))
    return _unpack_nodes(beams), _to_padded_matrix(
        visited >> 32, visited.astype(np.int32), len(beams), num_nodes
    )


def _to_padded_matrix(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int, fill_value: int
) -> np.ndarray:
    """Arrange values into a matrix padded with ``fill_value``. The values must be sorted by row index."""
    row_lengths = np.bincount(row_indices, minlength=num_rows)
    matrix = np.full((num_rows, row_lengths.max()), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < row_lengths[:, None]] = values
    return matrix


def _pack_beam_entries(products: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack the inner product, node index and an unset ``_FOLLOWED`` bit into int64 entries that sort best first."""
    return (
        _to_sortable_bits((0 - products).view(np.int32)).astype(np.int64) << 32
        | nodes << 1
    )


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries & _LOW_HALF) >> 1


def _unpack_products(entries: np.ndarray) -> np.ndarray:
    return -_to_sortable_bits((entries >> 32).astype(np.int32)).view(np.float32)


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bit patterns to integers with the same sort order. The conversion is its own inverse."""
    return bits ^ bits >> 31 & 0x7FFFFFFF
