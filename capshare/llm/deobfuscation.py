"""Restore words that were obfuscated to evade filters: ``1d10t``, ``i d i o t``, ``i.d.i.o.t``, ``idiooot``.

Obfuscation is modeled as a noisy channel. Each character has a few candidate decodings: itself, a lookalike letter, or
deletion if it repeats its neighbor or separates letters. The Viterbi algorithm finds the path through these candidates
that minimizes the combined channel and language model cost. The language model is a character 4-gram model trained on
the unobfuscated words of the whole corpus. It has a fixed alphabet and therefore a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.llm.arrays import (
    code_points,
    ragged_indices,
    list_sums,
    prefix_sums,
    text_slices,
    to_lists,
)
from capshare.llm.budget import map_batches, slice_bytes
from capshare.llm.terms import Terms, chunk_vocabulary, split_on_spaces
from capshare.llm.viterbi import (
    BITS,
    BOUNDARY,
    NO_SYMBOL,
    ORDER,
    SEGMENT_LENGTH,
    NUM_STATES,
    Lattice,
    decode_best_path,
)
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Leetspeak: the letters that each character may stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Minimum number of consecutive single characters to treat as a possible spaced-out word.
MIN_SPACED_RUN = 3
# Bytes of array memory per byte of text, for both n-gram counting and decoding.
EXPANSION = 40

# The alphabet: word boundary, a to z, any digit, any other ASCII character, and three buckets for non-ASCII.
_DIGIT, _MARK, _FOREIGN = 27, 28, 29
# Weight of a context's own counts when interpolating with the next lower-order model.
_INTERPOLATION_WEIGHT = 0.9
# Costs are integers in units of 1/16 nat. The channel costs are defined below.
_COST_UNITS_PER_NAT = 16
_LOOKALIKE_COST = 2 * _COST_UNITS_PER_NAT
_SEPARATOR_COST = _COST_UNITS_PER_NAT
_DOUBLING_COST = 5 * _COST_UNITS_PER_NAT
_STRETCHING_COST = _COST_UNITS_PER_NAT // 2


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train on ``text`` and return each symbol's cost given the previous three. Empty input gives uniform costs."""
    partial_counts = map_batches(
        docs.select("text"), _count_ngrams, "gram int, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(NUM_STATES << BITS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    counts = counts.reshape([1 << BITS] * ORDER)

    probs = 1 / (1 << BITS)
    for backoff in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(backoff)))
        context_counts = ngram_counts.sum(axis=-1, keepdims=True)
        probs = np.where(
            context_counts > 0,
            _INTERPOLATION_WEIGHT * ngram_counts / np.maximum(context_counts, 1)
            + (1 - _INTERPOLATION_WEIGHT) * probs,
            probs,
        )
    return np.rint(-_COST_UNITS_PER_NAT * np.log(probs)).astype(np.int16).ravel()


def deobfuscate_terms(
    texts: pa.Array, model: np.ndarray, segment_length: int = SEGMENT_LENGTH
) -> Terms:
    """Split each text on spaces and return the most likely lowercase decoding of each term, whatever its length."""
    terms = _join_spaced_characters(split_on_spaces(texts))
    decoded = (
        _decode(pc.utf8_lower(terms.vocabulary[chunk]), model, segment_length)
        for chunk in chunk_vocabulary(terms.vocabulary)
    )
    return terms._replace(vocabulary=pa.concat_arrays([terms.vocabulary[:0], *decoded]))


def join_terms(terms: Terms) -> pa.Array:
    return pc.binary_join(
        to_lists(terms.vocabulary.take(terms.codes), terms.bounds), " "
    )


def _to_symbols(characters: np.ndarray) -> np.ndarray:
    table = np.full(129, _MARK, np.int8)
    table[list(b" \n")] = BOUNDARY
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[ord("0") : ord("9") + 1] = _DIGIT
    symbols = table[np.minimum(characters, 128)]
    is_non_ascii = characters >= 128
    symbols[is_non_ascii] = _FOREIGN + characters[is_non_ascii] % 3
    return symbols


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_STATES << BITS, np.int64)
    for batch in text_slices(batches, slice_bytes(EXPANSION)):
        terms = split_on_spaces(batch["text"])
        is_plain = pc.match_substring_regex(
            terms.vocabulary, r"^[[:punct:]]*([^[:punct:]\d]+|\d*)[[:punct:]]*$"
        )
        words = terms.vocabulary.filter(is_plain)
        frequencies = terms.counts()[np.asarray(is_plain)]
        for chunk in chunk_vocabulary(words):
            np.add.at(
                counts, *_extract_weighted_ngrams(words[chunk], frequencies[chunk])
            )
    observed = np.flatnonzero(counts)
    yield pa.record_batch(
        {"gram": observed.astype(np.int32), "count": counts[observed]}
    )


def _extract_weighted_ngrams(
    words: pa.Array, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-grams of ``words`` and their weights, taken from the word frequencies."""
    characters, offsets = code_points(
        pc.binary_join_element_wise(" " * (ORDER - 1), pc.utf8_lower(words), " ", "")
    )
    symbols = _to_symbols(characters).astype(np.int32)
    weights = np.repeat(frequencies, np.diff(offsets))
    weights[offsets[:-1, None] + np.arange(ORDER - 1)] = 0
    return sum(np.roll(symbols, lag) << BITS * lag for lag in range(ORDER)), weights


def _join_spaced_characters(terms: Terms) -> Terms:
    """Merge each run of single characters into one term, keeping the spaces. Each may have trailing punctuation."""
    is_single_char = (
        np.asarray(pc.utf8_length(pc.ascii_rtrim(terms.vocabulary, ".,;:?!"))) <= 1
    )
    is_single_char = is_single_char[terms.codes]
    is_run_start = np.ones(len(is_single_char) + 1, bool)
    is_run_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_run_start[terms.bounds] = True
    run_offsets = np.flatnonzero(is_run_start)
    spaced_runs = np.flatnonzero(np.diff(run_offsets) >= MIN_SPACED_RUN)
    if not len(spaced_runs):
        return terms

    starts = run_offsets[spaced_runs]
    lengths = run_offsets[spaced_runs + 1] - run_offsets[spaced_runs]
    run_idx, positions = ragged_indices(lengths)
    merged_terms = pc.binary_join(
        to_lists(
            terms.vocabulary.take(terms.codes[starts[run_idx] + positions]),
            prefix_sums(lengths),
        ),
        " ",
    )
    codes = terms.codes.copy()
    codes[starts] = len(terms.vocabulary) + np.arange(len(starts))
    removed_idx = (starts[run_idx] + positions)[positions > 0]
    offsets = terms.bounds - np.searchsorted(removed_idx, terms.bounds)
    return Terms(
        pa.concat_arrays([terms.vocabulary, merged_terms]),
        np.delete(codes, removed_idx),
        offsets,
    )


def _build_lookalike_table() -> np.ndarray:
    """Build a table whose row ``c`` lists the lookalikes of ``c``, from column 1. The last row covers all non-ASCII."""
    table = np.zeros((129, 2 + max(map(len, LOOKALIKES.values()))), np.int32)
    for character, letters in LOOKALIKES.items():
        table[ord(character), 1 : 1 + len(letters)] = list(letters.encode())
    return table


def _compute_lattice_options(
    characters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's number of candidates and its deletion cost, which is 0 if it cannot be deleted.

    Strings with no letters, such as numbers, are left unchanged.
    """
    symbols = _to_symbols(characters)
    is_letter = (symbols > BOUNDARY) & (symbols < _DIGIT) | (symbols >= _FOREIGN)
    in_word = np.repeat(list_sums(is_letter, offsets) > 0, np.diff(offsets)) & (
        characters != ord("\n")
    )
    num_candidates = (
        1
        + np.count_nonzero(_build_lookalike_table(), axis=1).astype(np.int8)[
            np.minimum(characters, 128)
        ]
        * in_word
    )

    is_letter_like = is_letter | (num_candidates > 1)
    is_repeat = is_letter_like & (characters == np.roll(characters, 1))
    deletion_costs = np.zeros(len(characters), np.int16)
    deletion_costs[is_repeat] = _DOUBLING_COST
    deletion_costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        _STRETCHING_COST
    )
    deletion_costs[
        in_word
        & ~is_letter
        & (symbols != _DIGIT)
        & np.roll(is_letter_like, 1)
        & np.roll(is_letter_like, -1)
    ] = _SEPARATOR_COST
    return num_candidates, deletion_costs


def _decode(strings: pa.Array, model: np.ndarray, segment_length: int) -> pa.Array:
    # Append a newline to each string as its boundary symbol; the strings cannot otherwise contain one.
    characters, offsets = code_points(pc.binary_join_element_wise(strings, "", "\n"))
    num_candidates, deletion_costs = _compute_lattice_options(characters, offsets)
    best_path = decode_best_path(
        _group_by_options(characters, num_candidates, deletion_costs),
        model,
        segment_length,
    )

    edit_positions = np.flatnonzero(best_path)
    decoded_chars = characters.copy()
    is_changed = np.zeros(len(strings), bool)
    decoded_chars[edit_positions] = _build_lookalike_table()[
        np.minimum(characters[edit_positions], 128), best_path[edit_positions]
    ]
    is_changed[np.searchsorted(offsets, edit_positions, side="right") - 1] = True
    output_chars = decoded_chars[
        np.repeat(is_changed, np.diff(offsets)) & (best_path < num_candidates)
    ]
    replacements = output_chars.tobytes().decode("utf-32-le").split("\n")[:-1]
    return pc.replace_with_mask(
        strings, is_changed, pa.array(replacements, strings.type)
    )


def _group_by_options(
    characters: np.ndarray, num_candidates: np.ndarray, deletion_costs: np.ndarray
) -> Lattice:
    """Build a lattice that groups characters with the same options, ordered as identity, lookalikes, then deletion."""
    group_keys = (
        np.where(num_candidates > 1, characters, _to_symbols(characters))
        | deletion_costs << 7
    )
    representatives = np.full(group_keys.max() + 1, -1)
    representatives[group_keys] = np.arange(len(group_keys), dtype=np.int32)
    group_ids = (np.cumsum(representatives >= 0) - 1).astype(np.int16)[group_keys]
    characters, num_candidates, deletion_costs = (
        values[representatives[representatives >= 0]]
        for values in (characters, num_candidates, deletion_costs)
    )

    candidates = _build_lookalike_table()[np.minimum(characters, 128)]
    candidates[:, 0], option_idx = characters, np.arange(candidates.shape[1])
    is_deletion = option_idx == num_candidates[:, None]
    costs = np.where(
        is_deletion, deletion_costs[:, None], _LOOKALIKE_COST * (option_idx > 0)
    )
    return Lattice(
        group_ids,
        num_candidates + (deletion_costs > 0),
        np.where(is_deletion, NO_SYMBOL, _to_symbols(candidates)),
        costs,
    )
