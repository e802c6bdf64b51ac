"""Vectorised Viterbi decoding of a character lattice under an n-gram model, for many strings at once.

A path's *state* is its most recently emitted symbols. After enough consecutive unambiguous characters, all paths share
the same state, so the lattice splits into independent *spans* that are decoded in parallel.

A long span would dominate the number of sequential steps, so it is split into *segments*, and the *frontier* (every
state with its cost) is propagated from each segment to the next. Relative costs quickly become independent of the
initial frontier. All segments are therefore first decoded speculatively from a guessed frontier, then recomputed from
their predecessors' output until every frontier has been derived from the exact one before it (Maleki, Musuvathi and
Mytkowicz, "Parallelizing Dynamic Programming Through Rank Convergence", 2014). Ties are broken by the lowest previous
state and then the first option, so the segment size affects run time but never the resulting path.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from capshare.llm.arrays import ragged_indices, prefix_sums, run_bounds, slices_by_size
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A model holds the cost of every n-gram of ``ORDER`` symbols, each ``BITS`` bits. A boundary resets to start state 0.
BITS, ORDER, BOUNDARY = 5, 4, 0
NUM_STATES = 1 << BITS * (ORDER - 1)
# Sentinel symbol for an option that drops its character.
NO_SYMBOL = -1
SEGMENT_LENGTH = 64

_COST_BITS = 28
# Target size of a batch of segments, as the estimated number of paths summed over all steps.
_PATHS_AT_ONCE = 200_000
# After this many passes over a batch, a segment waits for its exact frontier instead of starting from a guess.
_SPECULATIVE_PASSES = 2


class Lattice(NamedTuple):
    """A lattice where ``kinds`` gives each character's class. A class has ``options``, each with a symbol and a cost."""

    kinds: np.ndarray
    options: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


def decode_best_path(
    lattice: Lattice, model: np.ndarray, segment_length: int = SEGMENT_LENGTH
) -> np.ndarray:
    """Return the option chosen at each character on the minimum-cost path.

    The last character must be an unambiguous boundary, and a character with only one option must emit a symbol.
    """
    segments = _split_into_segments(_split_at_boundaries(lattice), segment_length)
    cumulative_paths = prefix_sums(
        (lattice.options.astype(np.int16) ** (ORDER - 1))[lattice.kinds]
    )
    weights = (
        cumulative_paths[segments.starts + segments.sizes]
        - cumulative_paths[segments.starts]
    )
    _resolve_boundary_states(lattice, model, segments, weights)
    best_options = np.zeros(len(lattice.kinds), np.int8)
    for batch in slices_by_size(weights, _PATHS_AT_ONCE):
        _backtrack(lattice, model, segments.take(batch), best_options)
    return best_options


class _Segments(NamedTuple):
    """Character ranges with the entry and exit states of the best path, which are -1 until resolved."""

    starts: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray
    exits: np.ndarray

    def take(self, indices: slice | np.ndarray) -> _Segments:
        return _Segments(*(field[indices] for field in self))


class _ViterbiStep(NamedTuple):
    """The best path to each state after consuming one more character, sorted by ``segment`` and ``state``.

    ``option`` is the option taken, ``origin`` is the backpointer into the previous step, and ``done`` marks paths that
    have reached the end of their segment.
    """

    segment: np.ndarray
    state: np.ndarray
    cost: np.ndarray
    option: np.ndarray
    origin: np.ndarray
    done: np.ndarray


class _SegmentTransition(NamedTuple):
    """A segment's exit frontier, as (state, cost) pairs, and the entry state that leads to each exit state."""

    frontier: bytes
    sources: np.ndarray

    def source_of(self, state: int) -> int:
        return self.sources[
            np.frombuffer(self.frontier, np.int32)[::2].searchsorted(state)
        ]


def _split_at_boundaries(lattice: Lattice) -> _Segments:
    unambiguous = (lattice.options == 1)[lattice.kinds]
    symbols = lattice.symbols[:, 0].astype(np.int16)[lattice.kinds]
    # Track whether all paths share the same state before each character, and if so which state.
    known = np.ones(len(unambiguous) + 1, bool)
    states = np.zeros(len(unambiguous) + 1, np.int16)
    for _ in range(ORDER - 1):
        known[1:] = unambiguous & (known[:-1] | (symbols == BOUNDARY))
        states[1:] = (states[:-1] << BITS | symbols) * (symbols != BOUNDARY)
    starts = np.flatnonzero(known[:-1] & ~known[1:])
    stops = np.flatnonzero(~known[:-1] & known[1:]) + 1
    return _Segments(
        starts,
        stops - starts,
        states[starts].astype(np.int64),
        states[stops].astype(np.int64),
    )


def _split_into_segments(spans: _Segments, size: int) -> _Segments:
    span_idx, segment_idx = ragged_indices(-(-spans.sizes // size))
    starts, sizes, entries, exits = spans.take(span_idx)
    remaining = sizes - segment_idx * size
    entries[segment_idx > 0], exits[remaining > size] = -1, -1
    return _Segments(
        starts + segment_idx * size, np.minimum(remaining, size), entries, exits
    )


def _run_forward_pass(
    lattice: Lattice,
    model: np.ndarray,
    segments: _Segments,
    segment: np.ndarray,
    state: np.ndarray,
    cost: np.ndarray,
) -> Iterator[_ViterbiStep]:
    """Yield one Viterbi step per character offset. The initial paths must be sorted by segment and state."""
    active = np.arange(len(segment))
    for offset in range(segments.sizes.max()):
        kind = lattice.kinds[segments.starts[segment[active]] + offset]
        path, option = ragged_indices(lattice.options[kind])
        kind, backpointer = kind[path], active[path]
        segment = segment[backpointer]
        symbol = lattice.symbols[kind, option]
        ngram = state[backpointer] << BITS | np.maximum(symbol, 0)
        cost = (
            cost[backpointer]
            + lattice.costs[kind, option]
            + model[ngram] * (symbol != NO_SYMBOL)
        )
        state = np.where(
            symbol == NO_SYMBOL,
            state[backpointer],
            ngram % NUM_STATES * (symbol != BOUNDARY),
        )

        group_key = segment * NUM_STATES + state
        order = np.argsort(group_key << _COST_BITS | cost, kind="stable")
        best = order[np.diff(group_key[order], prepend=-1) > 0]
        segment = segment[best]
        state = state[best]
        cost = cost[best]
        done = segments.sizes[segment] == offset + 1
        yield _ViterbiStep(
            segment,
            state,
            cost,
            option[best].astype(np.int8),
            backpointer[best].astype(np.int32),
            done,
        )
        active = np.flatnonzero(~done)


def _backtrack(
    lattice: Lattice, model: np.ndarray, segments: _Segments, best_options: np.ndarray
) -> None:
    """Fill ``best_options`` in place with the best path between each segment's entry and exit states."""
    segment_ids = np.arange(len(segments.starts))
    steps = []
    for step in _run_forward_pass(
        lattice,
        model,
        segments,
        segment_ids,
        segments.entries,
        np.zeros_like(segment_ids),
    ):
        completed = np.flatnonzero(
            step.done & (step.state == segments.exits[step.segment])
        )
        steps.append(
            (
                step.option,
                step.origin,
                completed,
                segments.starts[step.segment[completed]],
            )
        )
    paths = starts = np.empty(0, np.int64)
    for offset, (option, backpointer, completed, completed_starts) in reversed(
        list(enumerate(steps))
    ):
        paths = np.append(paths, completed)
        starts = np.append(starts, completed_starts)
        best_options[starts + offset], paths = option[paths], backpointer[paths]


def _resolve_boundary_states(
    lattice: Lattice, model: np.ndarray, segments: _Segments, weights: np.ndarray
) -> None:
    """Update ``segments`` in place with the best path's states between consecutive segments of a span."""
    unresolved = np.flatnonzero((segments.entries < 0) | (segments.exits < 0))
    transitions = []
    for batch in slices_by_size(weights[unresolved], _PATHS_AT_ONCE):
        initial_frontier = (
            transitions[-1].frontier
            if transitions
            else _encode_single_state_frontier(0)
        )
        transitions += _propagate_frontiers(
            lattice, model, segments.take(unresolved[batch]), initial_frontier
        )
    for idx, transition in zip(unresolved[::-1], transitions[::-1]):
        if segments.entries[idx] < 0:
            segments.entries[idx] = segments.exits[idx - 1] = transition.source_of(
                segments.exits[idx]
            )


def _propagate_frontiers(
    lattice: Lattice, model: np.ndarray, segments: _Segments, initial_frontier: bytes
) -> list[_SegmentTransition]:
    """Return the exact transitions of consecutive segments, memoised by segment content and entry frontier."""
    texts = [
        lattice.kinds[start : start + size].tobytes()
        for start, size in zip(segments.starts, segments.sizes)
    ]
    cache: dict[tuple[bytes, bytes], _SegmentTransition] = {}
    guesses = dict.fromkeys(texts, _encode_single_state_frontier(0))
    for pass_idx in count():
        transitions, pending, frontier = [], {}, initial_frontier
        for idx, (text, entry) in enumerate(zip(texts, segments.entries.tolist())):
            frontier = frontier if entry < 0 else _encode_single_state_frontier(entry)
            if transition := cache.get((text, frontier)):
                transitions.append(transition)
                frontier = transition.frontier
            elif frontier:
                pending[text, frontier] = idx
                frontier = guesses[text] if pass_idx < _SPECULATIVE_PASSES else None
        if not pending:
            return transitions
        computed = _compute_transitions(
            lattice,
            model,
            segments.take(list(pending.values())),
            [frontier for _, frontier in pending],
        )
        for (text, frontier), transition in zip(pending, computed):
            cache[text, frontier], guesses[text] = transition, transition.frontier


def _compute_transitions(
    lattice: Lattice, model: np.ndarray, segments: _Segments, frontiers: list[bytes]
) -> Iterator[_SegmentTransition]:
    state, cost = (
        np.frombuffer(b"".join(frontiers), np.int32).reshape(-1, 2).T.astype(np.int64)
    )
    segment, _ = ragged_indices(
        np.array(
            [
                len(frontier) // len(_encode_single_state_frontier(0))
                for frontier in frontiers
            ]
        )
    )
    entry_state, final_paths = state, []
    for step in _run_forward_pass(lattice, model, segments, segment, state, cost):
        entry_state = entry_state[step.origin]
        final_paths.append(
            np.column_stack(
                [
                    field[step.done]
                    for field in (step.segment, step.state, step.cost, entry_state)
                ]
            )
        )
    final_paths = np.concatenate(final_paths)
    final_paths = final_paths[np.argsort(final_paths[:, 0], kind="stable")].astype(
        np.int32
    )

    # A state only affects the cost of the next few symbols, so one that trails the best by more than this can be pruned.
    prune_threshold = (ORDER - 1) * int(model.max())
    for start, stop in pairwise(run_bounds(final_paths[:, 0])):
        segment_paths = final_paths[start:stop]
        segment_paths[:, 2] -= segment_paths[:, 2].min()
        segment_paths = segment_paths[segment_paths[:, 2] <= prune_threshold]
        yield _SegmentTransition(
            segment_paths[:, 1:3].tobytes(), segment_paths[:, 3].astype(np.int16)
        )


def _encode_single_state_frontier(state: int) -> bytes:
    return np.array([state, 0], np.int32).tobytes()
