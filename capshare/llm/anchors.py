"""Ball trees for nearest-codebook-entry assignment of integer points, a whole node at a time.

Implements Moore, "The Anchors Hierarchy: Using the Triangle Inequality to Survive High Dimensional Data" (2000). The
tree is built middle-out: n points are partitioned among about sqrt(n) *anchors*, which are merged bottom-up into larger
nodes and recursively split in the same way. Each node caches the sum and count of its points.

During assignment, a node inherits its parent's candidate entries and prunes those that cannot be nearest to any
location in its ball. If one candidate remains, the whole node is assigned to it and the cached statistics stand in for
its points. An entry is pruned only if it is strictly farther, so the result matches brute-force search, including ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

import numpy as np

from capshare.llm.arrays import ragged_indices, prefix_sums, run_bounds
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

LEAF_POINTS = 16

# Inflate radii by well over the floating-point error of any comparison that uses them.
_MARGIN = 1 + 1e-9
_MAX_DISTANCE = np.iinfo(np.int64).max


class BallTree(NamedTuple):
    """Distinct ``points`` and their ``weights``, ordered so that each node covers a contiguous range in ``spans``.

    ``members`` maps each input row to its point. Node 0 is the root. A node's two children are stored consecutively
    starting at ``first_child``, which is 0 for a leaf. A node's centre is its mean, rounded down.
    """

    members: np.ndarray
    points: np.ndarray
    weights: np.ndarray
    spans: np.ndarray
    first_child: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    squared_radii: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the sizes and all fields as one array, using the smallest integer dtype that fits."""
        sizes = len(self.members), *self.points.shape, len(self.spans)
        values = np.concatenate([sizes, *(field.ravel() for field in self)])
        buffer = BytesIO()
        np.save(buffer, values.astype(np.min_scalar_type(~np.abs(values).max())))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        (n_rows, n_points, dim, n_nodes), values = np.split(
            np.load(BytesIO(data)).astype(np.int64), [4]
        )
        shapes = (
            (n_rows,),
            (n_points, dim),
            (n_points,),
            (n_nodes, 2),
            (n_nodes,),
            (n_nodes, dim),
            (n_nodes,),
            (n_nodes,),
        )
        return cls(
            *map(
                np.reshape,
                np.split(values, np.cumsum(list(map(math.prod, shapes)))),
                shapes,
            )
        )


class ClusterAssignment(NamedTuple):
    """Codebook entries for ``balls`` assigned as a whole, and for ``points`` in leaves with multiple candidates."""

    balls: np.ndarray
    ball_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


def build_tree(rows: np.ndarray, leaf_size: int = LEAF_POINTS) -> BallTree:
    """Build a tree from a non-empty integer matrix. Duplicate rows become one weighted point, so they add no cost."""
    packed_rows = np.ascontiguousarray(rows).view(f"V{rows[0].nbytes}").ravel()
    _, first_idx, members, weights = np.unique(
        packed_rows, return_index=True, return_inverse=True, return_counts=True
    )
    order, spans, first_child = _build_middle_out(
        rows[first_idx].astype(float), leaf_size
    )
    points, weights = rows[first_idx[order]], weights[order]

    cum_sums = np.pad(np.cumsum(points * weights[:, None], axis=0), [(1, 0), (0, 0)])
    sums, counts = (
        totals[spans[:, 1]] - totals[spans[:, 0]]
        for totals in (cum_sums, prefix_sums(weights))
    )
    node_idx, point_idx = _expand_spans(spans)
    sq_dists = squared_norms(
        points.take(point_idx, axis=0)
        - (sums // counts[:, None]).take(node_idx, axis=0)
    )
    sq_radii = np.maximum.reduceat(sq_dists, run_bounds(node_idx)[:-1])
    return BallTree(
        np.argsort(order)[members],
        points,
        weights,
        spans,
        first_child,
        sums,
        counts,
        sq_radii,
    )


def assign_clusters(tree: BallTree, codebook: np.ndarray) -> ClusterAssignment:
    """Assign nodes and points to their nearest entry, one tree level at a time. Ties go to the lowest index."""
    centres = tree.sums // tree.counts[:, None]
    radii = np.sqrt(tree.squared_radii) * _MARGIN
    entry_dists = np.sqrt(squared_norms(codebook[:, None] - codebook))
    nodes = np.zeros(1, np.int64)
    candidates = ~np.tril(entry_dists == 0, -1).any(axis=1)[None]
    assigned, unresolved = [], []
    while len(nodes):
        node_idx, entry = np.nonzero(candidates)
        sq_dists = np.full(candidates.shape, _MAX_DISTANCE)
        sq_dists[node_idx, entry] = squared_norms(
            centres.take(nodes[node_idx], axis=0) - codebook.take(entry, axis=0)
        )
        nearest = sq_dists.argmin(axis=1)
        # Keep an entry only if the ball intersects the hyperplane bisecting it and the entry nearest to the centre.
        candidates &= (
            sq_dists - sq_dists.min(axis=1, keepdims=True)
            <= 2 * radii[nodes, None] * entry_dists[nearest]
        )

        is_resolved = candidates.sum(axis=1) == 1
        is_internal = tree.first_child[nodes] > 0
        assigned.append((nodes[is_resolved], nearest[is_resolved]))
        unresolved.append(
            (
                nodes[~is_resolved & ~is_internal],
                candidates[~is_resolved & ~is_internal],
            )
        )
        nodes = (
            tree.first_child[nodes[~is_resolved & is_internal], None] + [0, 1]
        ).ravel()
        candidates = np.repeat(candidates[~is_resolved & is_internal], 2, axis=0)
    leaves, candidates = map(np.concatenate, zip(*unresolved))
    return ClusterAssignment(
        *map(np.concatenate, zip(*assigned)),
        *_assign_leaf_points(tree, codebook, leaves, candidates),
    )


def entry_totals(tree: BallTree, codebook: np.ndarray) -> np.ndarray:
    """Return one row per codebook entry: the sum of its assigned rows, followed by their count."""
    result = assign_clusters(tree, codebook)
    totals = np.zeros((len(codebook), codebook.shape[1] + 1), np.int64)
    weights = tree.weights[result.points, None]
    np.add.at(
        totals,
        result.ball_entries,
        np.column_stack([tree.sums[result.balls], tree.counts[result.balls]]),
    )
    np.add.at(
        totals,
        result.point_entries,
        np.hstack([tree.points[result.points] * weights, weights]),
    )
    return totals


def nearest_entries(
    tree: BallTree, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest codebook entry and the squared distance to it for each of the tree's input rows."""
    result = assign_clusters(tree, codebook)
    entries, (node_idx, point_idx) = np.empty(
        len(tree.points), np.int64
    ), _expand_spans(tree.spans[result.balls])
    entries[point_idx], entries[result.points] = (
        result.ball_entries[node_idx],
        result.point_entries,
    )
    return (
        entries[tree.members],
        squared_norms(tree.points - codebook[entries])[tree.members],
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


class _Anchors(NamedTuple):
    """Anchors of the nodes being split, one row per node. Unused slots have size 0."""

    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray


def _build_middle_out(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the point order and each node's span and first child. Each pass splits all oversized leaves."""
    order = np.arange(len(points))
    spans = np.array([[0, len(points)]])
    first_child = np.zeros(1, np.int64)
    while len(
        to_split := np.flatnonzero(
            (first_child == 0) & (spans[:, 1] - spans[:, 0] > leaf_size)
        )
    ):
        node_idx, positions = _expand_spans(spans[to_split])
        anchors, anchor_idx = _place_anchors(
            points[order[positions]], node_idx, leaf_size
        )
        starts, first_child[to_split], new_spans, new_children = _layout_subtrees(
            anchors, spans[to_split, 0], len(spans)
        )
        order[np.sort(positions)] = order[
            positions[np.argsort(starts.take(anchor_idx), kind="stable")]
        ]
        spans = np.vstack([spans, new_spans])
        first_child = np.append(first_child, new_children)
    return order, spans, first_child


def _place_anchors(
    points: np.ndarray, node_idx: np.ndarray, leaf_size: int
) -> tuple[_Anchors, np.ndarray]:
    """Choose each node's anchors by farthest-first traversal, and return them with each point's flat anchor index.

    A point whose distance to its pivot is under half that between its pivot and the new one cannot be reassigned, so
    its distance to the new pivot is not computed.
    """
    starts = run_bounds(node_idx)[:-1]
    sizes = np.bincount(node_idx)
    n_anchors = np.maximum(
        np.minimum(np.sqrt(sizes).astype(np.int64), -(-sizes // leaf_size)), 2
    )
    n_slots = n_anchors.max()

    def find_farthest_points(sq_dists: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(
            sq_dists == np.repeat(np.maximum.reduceat(sq_dists, starts), sizes)
        )
        return points[positions[np.searchsorted(positions, starts)]]

    # Pick the first pivot on the boundary, like the others. A central pivot would retain nearly all points.
    first_pivots = find_farthest_points(
        squared_norms(points - points[starts].take(node_idx, axis=0))
    )
    pivots = np.repeat(first_pivots[:, None], n_slots, axis=1)
    anchor_idx = node_idx * n_slots
    sq_dists = squared_norms(points - first_pivots.take(node_idx, axis=0))
    for slot in range(1, n_slots):
        pivots[:, slot] = find_farthest_points(sq_dists)
        thresholds = np.where(
            n_anchors[:, None] > slot,
            squared_norms(pivots - pivots[:, slot, None]) / 4,
            np.inf,
        )
        to_check = np.flatnonzero(sq_dists > thresholds.take(anchor_idx))
        new_sq_dists = squared_norms(
            points.take(to_check, axis=0)
            - pivots[:, slot].take(node_idx[to_check], axis=0)
        )
        closer = np.flatnonzero(new_sq_dists < sq_dists[to_check])
        reassigned = to_check[closer]
        anchor_idx[reassigned], sq_dists[reassigned] = (
            node_idx[reassigned] * n_slots + slot,
            new_sq_dists[closer],
        )

    radii = np.zeros((len(sizes), n_slots))
    np.maximum.at(radii.reshape(-1), anchor_idx, np.sqrt(sq_dists))
    return (
        _Anchors(
            pivots,
            radii,
            np.bincount(anchor_idx, minlength=radii.size).reshape(radii.shape),
        ),
        anchor_idx,
    )


def _iter_merges(
    anchors: _Anchors,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """In each row, repeatedly merge the pair with the smallest enclosing ball until one ball remains.

    Each step yields the active rows and, for each, the destination slot of the merge and the source slot it absorbs.
    """
    centres = anchors.pivots.copy()
    radii = np.where(anchors.sizes > 0, anchors.radii, np.inf)
    n_anchors = np.count_nonzero(anchors.sizes, axis=1)
    n_slots = radii.shape[1]

    def compute_merged_radii(row: np.ndarray, slot: np.ndarray) -> np.ndarray:
        radius = radii[row, slot, None]
        row_radii = radii[row]
        diameters = (
            np.sqrt(squared_norms(centres[row] - centres[row, slot, None]))
            + radius
            + row_radii
        )
        return np.where(
            slot[..., None] == np.arange(n_slots),
            np.inf,
            np.maximum(diameters / 2, np.maximum(radius, row_radii)),
        )

    merged_radii = compute_merged_radii(*np.indices(radii.shape))
    for step in range(1, n_slots):
        row = np.flatnonzero(n_anchors > step)
        dst, src = np.divmod(
            merged_radii[row].reshape(len(row), -1).argmin(axis=1), n_slots
        )
        yield row, dst, src
        delta = centres[row, src] - centres[row, dst]
        new_radius = merged_radii[row, dst, src]
        fraction = np.minimum(
            (new_radius - radii[row, dst])
            / np.maximum(np.sqrt(squared_norms(delta)), 1),
            1,
        )
        centres[row, dst] += fraction[:, None] * delta
        radii[row, dst], radii[row, src] = new_radius, np.inf
        merged_radii[row, src] = merged_radii[row, :, src] = np.inf
        merged_radii[row, dst] = merged_radii[row, :, dst] = compute_merged_radii(
            row, dst
        )


def _layout_subtrees(
    anchors: _Anchors, node_starts: np.ndarray, next_id: int
) -> tuple[np.ndarray, ...]:
    """Merge each row's anchors into nodes covering contiguous point ranges, numbering new nodes from ``next_id``.

    Returns each anchor's start offset, the first child of each row's node, and the new nodes' spans and first children.
    """
    sizes, (row_idx, root_slot) = anchors.sizes.copy(), np.indices(anchors.sizes.shape)
    starts = node_starts[row_idx]
    first_child = np.zeros_like(sizes)
    new_nodes = []
    for row, dst, src in _iter_merges(anchors):
        pairs = np.ravel_multi_index(
            (row[:, None], np.column_stack([dst, src])), sizes.shape
        ).ravel()
        new_nodes.append((pairs, sizes.take(pairs), first_child.take(pairs)))
        first_child[row, dst], next_id = next_id + 2 * np.arange(
            len(row)
        ), next_id + len(pairs)
        # Place the source node's points after the destination node's points.
        merge_idx, moved_slots = np.nonzero(root_slot[row] == src[:, None])
        starts[row[merge_idx], moved_slots] += sizes[row, dst][merge_idx]
        root_slot[row[merge_idx], moved_slots] = dst[merge_idx]
        sizes[row, dst] += sizes[row, src]
    first_anchors, lengths, children = map(np.concatenate, zip(*new_nodes))
    spans = np.column_stack(
        [starts.take(first_anchors), starts.take(first_anchors) + lengths]
    )
    return starts, first_child.max(axis=1), spans, children


def _expand_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    span_idx, offsets = ragged_indices(spans[:, 1] - spans[:, 0])
    return span_idx, spans[span_idx, 0] + offsets


def _assign_leaf_points(
    tree: BallTree, codebook: np.ndarray, leaves: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves' point indices and each point's nearest entry among its leaf's remaining candidates."""
    leaf_idx, points = _expand_spans(tree.spans[leaves])
    entries = np.zeros(len(points), np.int64)
    min_dists = np.full(len(points), _MAX_DISTANCE)
    for entry in np.flatnonzero(candidates.any(axis=0)):
        to_check = np.flatnonzero(candidates[:, entry].take(leaf_idx))
        # Omit the point's squared norm from the squared distance, since it is the same for every entry.
        dists = codebook[entry] @ codebook[entry] - tree.points.take(
            points[to_check], axis=0
        ) @ (2 * codebook[entry])
        closer = np.flatnonzero(dists < min_dists[to_check])
        entries[to_check[closer]], min_dists[to_check[closer]] = entry, dists[closer]
    return points, entries
