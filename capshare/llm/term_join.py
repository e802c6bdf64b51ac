"""Join each text's term frequencies to an arbitrarily large lookup table with one row per term.

A plain join would shuffle a row for every term of every text, and a frequent term would skew all its rows into one
task. Instead, a bounded head of the table (its most frequent terms) is broadcast and joined map-side. Only the tail is
shuffled, in a join that adaptive query execution can split if a frequent term was too long for the head.

A term's values are a short list, or a sparse map when there are many dimensions and each term uses only a few.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.llm.arrays import (
    ragged_indices,
    from_lists,
    list_sums,
    slices_by_size,
    sum_by_key,
    to_lists,
    to_maps,
)
from capshare.llm.budget import map_slices
from capshare.llm.tables import collect_most_frequent
from capshare.llm.terms import Terms
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize

pickle_module_by_value(__name__)

# Limits on the broadcast head: number of terms, bytes per term, and total number of values.
HEAD_TERMS = 400_000
HEAD_TERM_BYTES = 48
HEAD_VALUES = 4_000_000
# Approximate number of map values that a task expands at a time.
_VALUES_AT_ONCE = 1 << 18


def sum_term_values(
    rows: DataFrame,
    tokenize: Callable[[pa.Array], Terms],
    term_table: DataFrame,
    width: int,
    head_terms: int = HEAD_TERMS,
) -> DataFrame:
    """Return each row's ``key`` with the element-wise ``totals`` of the values of all terms in its ``text``.

    ``term_table`` must be materialized, with a ``term``, its ``frequency`` and a list of ``width`` integer ``values``.
    Unmatched terms contribute nothing. Keys may be null or duplicated. ``head_terms`` affects only performance.
    """
    head_table = collect_most_frequent(
        _filter_short_terms(term_table), min(head_terms, HEAD_VALUES // width)
    )
    columns = np.pad(
        from_lists(head_table["values"].combine_chunks())[0].reshape(-1, width).T,
        [(0, 0), (0, 1)],
    )
    head_joined = _join_head(
        rows,
        tokenize,
        _ListHead(head_table["term"].combine_chunks(), columns),
        "array<long>",
    )

    sum_exprs = (
        F.sum(F.col("times") * F.col("values")[i]).alias(f"tail_{i}")
        for i in range(width)
    )
    tail_totals = (
        head_joined.select("row", F.inline("tail"))
        .join(term_table, "term")
        .groupBy("row")
        .agg(*sum_exprs)
    )
    totals = (F.col("head")[i] + F.zeroifnull(f"tail_{i}") for i in range(width))
    return head_joined.join(tail_totals, "row", "left").select(
        "key", F.array(*totals).alias("totals")
    )


def sum_term_maps(
    rows: DataFrame,
    tokenize: Callable[[pa.Array], Terms],
    term_table: DataFrame,
    head_terms: int = HEAD_TERMS,
) -> DataFrame:
    """Like ``sum_term_values``, but ``values`` and ``totals`` are maps from small non-negative indices to integers.

    The query plan is the same for any number of dimensions, and the cost scales with the entries present. Zero totals
    may be omitted.
    """
    size_expr = f"sum(greatest(size(values) * {head_terms / HEAD_VALUES}D, 1))"
    head_table = collect_most_frequent(
        _filter_short_terms(term_table), head_terms, size_expr
    )
    head_joined = _join_head(rows, tokenize, _MapHead.of(head_table), "map<int, long>")

    tail_joined = head_joined.select("row", F.inline("tail")).join(term_table, "term")
    exploded = tail_joined.selectExpr(
        "row", "times", "explode(values) AS (place, value)"
    )
    sums = exploded.groupBy("row", "place").agg(F.expr("sum(times * value) AS total"))
    tail_totals = sums.groupBy("row").agg(
        F.expr("map_from_entries(collect_list(struct(place, total))) AS rest")
    )
    merge_expr = "map_zip_with(head, rest, (place, one, other) -> coalesce(one + other, one, other))"
    return head_joined.join(tail_totals, "row", "left").selectExpr(
        "key", f"coalesce({merge_expr}, head) AS totals"
    )


class _ListHead(NamedTuple):
    """Head terms and their values, one column per list index. Each column ends with a zero for unmatched terms."""

    terms: pa.Array
    columns: np.ndarray

    def totals(self, tokens: Terms, head_indices: np.ndarray) -> pa.Array:
        sums = np.stack(
            [
                list_sums(column[head_indices][tokens.codes], tokens.bounds)
                for column in self.columns
            ],
            axis=1,
        )
        return to_lists(sums.ravel(), np.arange(len(sums) + 1) * len(self.columns))


class _MapHead(NamedTuple):
    """Head terms, with their map keys (``places``) and ``values`` as ragged arrays that share the same offsets."""

    terms: pa.Array
    places: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, head_table: pa.Table) -> _MapHead:
        maps = head_table["values"].combine_chunks()
        offsets = maps.offsets.to_numpy() if len(maps) else np.zeros(1, np.int32)
        return cls(
            head_table["term"].combine_chunks(),
            maps.keys.to_numpy(),
            maps.items.to_numpy(),
            offsets,
        )

    def totals(self, tokens: Terms, head_indices: np.ndarray) -> pa.Array:
        text_indices, codes, counts = _count_term_frequencies(tokens, head_indices >= 0)
        starts = self.bounds[head_indices[codes]]
        width = int(self.places.max(initial=0)) + 1
        sizes = self.bounds[head_indices[codes] + 1] - starts
        partial_sums = [(text_indices[:0], counts[:0])]
        # Each chunk is summed into one dense row per text, so those rows count towards the chunk size.
        for chunk in slices_by_size(
            sizes + width * np.diff(text_indices, append=text_indices[-1:]),
            _VALUES_AT_ONCE,
        ):
            (pair_indices, positions), first_text, last_text = (
                ragged_indices(sizes[chunk]),
                text_indices[chunk][0],
                text_indices[chunk][-1],
            )
            entries = starts[chunk][pair_indices] + positions
            sums = np.zeros((last_text - first_text + 1) * width, np.int64)
            flat_indices = ((text_indices[chunk] - first_text) * width)[
                pair_indices
            ] + self.places[entries]
            np.add.at(
                sums, flat_indices, counts[chunk][pair_indices] * self.values[entries]
            )
            partial_sums.append(
                (first_text * width + np.flatnonzero(sums), sums[sums != 0])
            )
        flat_indices, sums = sum_by_key(*map(np.concatenate, zip(*partial_sums)))
        offsets = np.searchsorted(flat_indices, width * np.arange(len(tokens.bounds)))
        return to_maps((flat_indices % width).astype(np.int32), sums, offsets)


def _filter_short_terms(term_table: DataFrame) -> DataFrame:
    return term_table.filter(F.octet_length("term") <= HEAD_TERM_BYTES).select(
        "term", "frequency", "values"
    )


def _join_head(
    rows: DataFrame,
    tokenize: Callable[[pa.Array], Terms],
    head: _ListHead | _MapHead,
    kind: str,
) -> DataFrame:
    """Materialize each ``key`` with a ``row`` id, the totals of its ``head`` terms, and its unmatched ``tail`` terms."""
    head_broadcast = rows.sparkSession.sparkContext.broadcast(tuple(head))
    head_type = type(head)

    def join_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = tokenize(batch["text"])
        local_head = head_type(*head_broadcast.value)
        # Map each term to its index in the head, or -1. Head terms absent from the batch share an extra trailing slot.
        head_codes = (
            pc.index_in(local_head.terms, tokens.vocabulary)
            .fill_null(len(tokens.vocabulary))
            .to_numpy()
        )
        head_indices = np.full(len(tokens.vocabulary) + 1, -1)
        head_indices[head_codes] = np.arange(len(head_codes))

        text_indices, tail_codes, counts = _count_term_frequencies(
            tokens, head_indices < 0
        )
        tail_entries = pa.StructArray.from_arrays(
            [tokens.vocabulary.take(tail_codes), counts], ["term", "times"]
        )
        tail = to_lists(
            tail_entries, np.searchsorted(text_indices, np.arange(len(batch) + 1))
        )
        return pa.record_batch(
            {
                "key": batch["key"],
                "head": local_head.totals(tokens, head_indices),
                "tail": tail,
            }
        )

    schema = f"key {dict(rows.dtypes)['key']}, head {kind}, tail array<struct<term: string, times: long>>"
    # Row ids are only used after materialization, so it is safe for a retried task to generate different ones.
    head_joined = map_slices(rows.select("key", "text"), join_batch, schema)
    return materialize(head_joined.withColumn("row", F.monotonically_increasing_id()))


def _count_term_frequencies(
    tokens: Terms, term_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted (text index, term code) pairs and their counts for the terms selected by ``term_mask``."""
    positions = np.flatnonzero(term_mask[tokens.codes])
    text_indices = np.repeat(
        np.arange(len(tokens.bounds) - 1),
        np.diff(np.searchsorted(positions, tokens.bounds)),
    )
    packed_pairs, counts = np.unique(
        text_indices << 32 | tokens.codes[positions], return_counts=True
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts
