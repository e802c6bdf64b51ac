"""Detect benchmark items in training documents, including edited or paraphrased copies.

Texts are compared as word sequences (character sequences for scripts without spaces), ignoring case and punctuation.
Documents are joined to items on rare n-grams, the *seeds*. The candidate items are then sent to the tasks that scan
those documents, and the passage around each seed is aligned with its item using the Smith-Waterman algorithm, which
tolerates substitutions, insertions and deletions. The passage is wide enough that no alignment through the seed can
reach its boundary. Any copy that retains a seed is therefore found, with the same score as a full-document alignment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.alignment import MAX_MATCH_LENGTH_RATIO, MATCH, align_pairs
from capshare.llm.arrays import (
    ragged_indices,
    from_bytes,
    from_lists,
    list_bounds,
    owners,
    prefix_sums,
    slices_by_size,
    take_lists,
    text_slices,
)
from capshare.llm.budget import Batches, slice_bytes
from capshare.llm.in_place import map_joined, without_listed
from capshare.llm.seeds import (
    EXPANSION,
    MatchCriteria,
    hash_items,
    find_seed_hits,
    hash_words,
)
from capshare.llm.tables import read_corpus, spread_and_materialize
from capshare.operators.joins import join_null_safe
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize

pickle_module_by_value(__name__)

# The row key includes the text hash because ids may be null or duplicated.
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
# Approximate chunk size in words, both for packing a document's candidate items into rows and for extracting passages.
_WORDS_AT_ONCE = 1 << 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains a copy of the item.

    The best alignment spans the document's words from ``start_word`` up to ``end_word``; ties go to the earliest.
    ``similarity`` is its ``score`` divided by that of an exact copy. Null texts and texts without words never match,
    nor do items that are just common phrases: below the minimum match length, with no rare n-gram. Texts of any length
    are searched in full, using about 15 times their size in memory. Rows with the same id, including null, are treated
    as one. Other columns are ignored, and the result is empty if either input is empty.
    """
    item_ids = benchmark.selectExpr("item_id", "xxhash64(text) AS item").distinct()
    matches = join_null_safe(
        _find_matches(docs, benchmark, criteria), item_ids, ["item"], "inner"
    )
    best_match_expr = F.expr(
        "min(struct(-score, start_word, end_word, score, similarity)) AS best"
    )
    best_matches = matches.groupBy("doc_id", "item_id").agg(best_match_expr)
    return best_matches.select(
        "doc_id",
        "item_id",
        "best.score",
        "best.similarity",
        "best.start_word",
        "best.end_word",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Each is checked on its own text, even if ids are null or duplicated."""
    contaminated = materialize(
        _find_matches(docs, benchmark, criteria).select(*_ROW_KEY_COLUMNS).distinct()
    )
    return without_listed(
        _select_with_row_key(docs, "struct(*) AS row"), contaminated, _ROW_KEY_COLUMNS
    ).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain an exact or edited copy of a benchmark item, with the item and matched span."""
    docs = spread_and_materialize(read_corpus(spark, data_dir, "documents"), "doc_id")
    return find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))


def find_candidate_pairs(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the alignment candidates: each document and ``item`` that share a seed, with the item's ``words``.

    ``stretches`` holds the indices of the document's item-length windows in which the seeds start.
    """
    items = materialize(
        hash_items(
            benchmark.selectExpr("xxhash64(text) AS item", "text").distinct(), criteria
        )
    )
    hits = find_seed_hits(_select_with_row_key(docs, "text"), items, criteria)
    pairs = hits.groupBy(*_ROW_KEY_COLUMNS, "item").agg(
        F.expr("sort_array(collect_set(word DIV size)) AS stretches")
    )
    return join_null_safe(pairs, items, ["item"], "inner")


def _select_with_row_key(docs: DataFrame, content: str) -> DataFrame:
    return docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", content)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return the best alignment for each document passage that contains a copy of an ``item``."""
    chunk_id = F.expr(
        f"sum(size) OVER (PARTITION BY {', '.join(_ROW_KEY_COLUMNS)} ORDER BY item) DIV {_WORDS_AT_ONCE}"
    )
    chunks = (
        find_candidate_pairs(docs, benchmark, criteria)
        .withColumn("part", chunk_id)
        .groupBy(*_ROW_KEY_COLUMNS, "part")
    )
    candidates = materialize(
        chunks.agg(
            F.expr("collect_list(struct(item, words, bar, stretches)) AS items")
        ).drop("part")
    )
    texts = _select_with_row_key(docs, "text")
    match_ddl = (
        "item long, score long, similarity double, start_word long, end_word long"
    )
    return map_joined(
        texts,
        candidates,
        _ROW_KEY_COLUMNS,
        "inner",
        _align_passages,
        f"{texts.select(*_ROW_KEY_COLUMNS).schema.toDDL()}, {match_ddl}",
    )


def _align_passages(batches: Batches) -> Batches:
    for batch in text_slices(batches, slice_bytes(EXPANSION)):
        (doc_words, doc_offsets), pairs = (
            hash_words(batch["text"]),
            batch["items"].flatten(),
        )
        item_words, item_offsets = from_bytes(pairs.field("words"), np.uint64)
        pair_idx, starts, ends = _find_candidate_passages(
            *from_lists(pairs.field("stretches")), np.diff(item_offsets)
        )
        doc_idx, item_lengths = (
            owners(list_bounds(batch["items"]))[pair_idx],
            np.diff(item_offsets)[pair_idx],
        )
        passage_lengths = np.minimum(ends, np.diff(doc_offsets)[doc_idx]) - starts
        min_scores = MATCH * np.minimum(
            pairs.field("bar").to_numpy()[pair_idx], item_lengths
        )

        for chunk in slices_by_size(passage_lengths + item_lengths, _WORDS_AT_ONCE):
            passage_idx, word_idx = ragged_indices(passage_lengths[chunk])
            passages = doc_words[
                (doc_offsets[doc_idx[chunk]] + starts[chunk])[passage_idx] + word_idx
            ], prefix_sums(passage_lengths[chunk])
            scores, match_starts, match_ends = align_pairs(
                *take_lists(item_words, item_offsets, pair_idx[chunk]), *passages
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(doc_idx[chunk])
                        for name in _ROW_KEY_COLUMNS
                    },
                    "item": pairs.field("item").take(pair_idx[chunk]),
                    "score": scores,
                    "similarity": scores / (MATCH * item_lengths[chunk]),
                    "start_word": starts[chunk] + match_starts,
                    "end_word": starts[chunk] + match_ends,
                }
            ).filter(scores >= min_scores[chunk])


def _find_candidate_passages(
    seed_windows: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pair index, start word and end word of each candidate passage, merging passages that overlap."""
    pair_idx = owners(offsets)
    starts = np.maximum(seed_windows - MAX_MATCH_LENGTH_RATIO, 0) * sizes[pair_idx]
    ends = (seed_windows + 1 + MAX_MATCH_LENGTH_RATIO) * sizes[pair_idx]
    is_disjoint = (pair_idx[1:] != pair_idx[:-1]) | (starts[1:] > ends[:-1])
    is_first = np.append(True, is_disjoint)
    is_last = np.append(is_disjoint, True)
    return pair_idx[is_first], starts[is_first], ends[is_last]
