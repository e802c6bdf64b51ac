"""Language identification by words, backing off to character n-grams.

A word that any language was seen to use costs each language its negative log frequency there, or a fixed penalty where
it was not seen. Any other word costs the mean of the same over its known character n-grams, at the greatest length at
which it has any. A text is given the language in which its words cost least. See Jauhiainen, Linden and Jauhiainen,
"HeLI, a Word-Based Backoff Method for Language Identification" (2016).

The model is two tables with every word and n-gram of the training texts. Neither is pruned or has to fit in memory.
Only differences between languages matter, so a term holds its *saving* against the penalty, and only for the languages
that use it. Neither the tables nor the plan grow with the number of languages that do not.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.arrays import from_bytes, owners, sum_by_key, to_bytes
from capshare.llm.budget import map_slices
from capshare.llm.tables import in_fold, read_documents
from capshare.llm.term_join import HEAD_TERMS, sum_term_maps
from capshare.llm.terms import Terms, split_into_words
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize

pickle_module_by_value(__name__)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# A label column with more distinct values than this is unlikely to hold languages, and is rejected.
MAX_LANGUAGES = 2_000
# Scores are fixed-point integers at this scale, so that sums do not depend on aggregation order.
_COST_UNITS_PER_NAT = 1_000
# A term unseen in a language is treated as this many times rarer than any term observed in any language.
_UNSEEN_RARITY = 10
# Bytes of array memory per input byte when counting all n-grams of the words.
_NGRAM_EXPANSION = 256

# ``place`` is a slot index: the 1-based language index, plus length * stride for an n-gram, where stride is the number
# of languages plus one. The slot before the first language counts the terms themselves.
_COUNTS_SCHEMA = "term string, place int, count long"


@dataclass(frozen=True)
class WordScores:
    """The languages, and a word table whose ``values`` map 0 to 1 and each 1-based language index to its score."""

    languages: Sequence[str]
    table: DataFrame


def identify_languages(
    docs: DataFrame, label: Column, head_terms: int = HEAD_TERMS
) -> DataFrame:
    """Train on rows with a non-null ``label``, and return ``doc_id``, ``lang_pred`` and ``score`` for every row.

    A prediction depends only on the text. Its confidence ``score``, from 0 to 1, grows with the margin over the other
    languages and with the square root of the word count. Ties are broken by most training rows, then by name.
    A text that is null or has no letters gets ``und`` with score 0, as does every text if no rows are labelled. Rows
    with null or duplicate ids are preserved, other columns are ignored, and empty input returns an empty result. Texts
    are never truncated, and scoring one takes about 20 times its size in memory.
    """
    model = compute_word_scores(
        docs.select("text", label.cast("string").alias("label")), head_terms
    )
    if model is None:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    totals = sum_term_maps(
        docs.selectExpr("doc_id AS key", "text"),
        split_into_words,
        model.table,
        head_terms,
    )
    scores_expr = (
        "map_filter(totals, (place, saving) -> place > 0 AND saving > 0) AS savings"
    )
    totals = totals.selectExpr(
        "key AS doc_id", "try_element_at(totals, 0) AS words", scores_expr
    )
    totals = totals.withColumn(
        "most", F.expr("coalesce(array_max(map_values(savings)), 0)")
    )

    best_idx = F.expr(
        "coalesce(array_min(map_keys(map_filter(savings, (place, saving) -> saving = most))), 1)"
    )
    temperature = f"({_COST_UNITS_PER_NAT} * sqrt(words))"
    unscored_mass = (
        f"({len(model.languages)} - size(savings)) * exp(-most / {temperature})"
    )
    softmax_denominator = f"aggregate(map_values(savings), {unscored_mass}, (sum, saving) -> sum + exp((saving - most) / {temperature}))"
    return totals.select(
        "doc_id",
        F.when(F.col("words") > 0, F.lit(list(model.languages))[best_idx - 1])
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.expr(f"if(words > 0, 1 / {softmax_denominator}, 0D) AS score"),
    )


def compute_word_scores(
    texts: DataFrame, head_terms: int = HEAD_TERMS
) -> WordScores | None:
    """Score every word in ``text``, training on the rows with a ``label``. Return None if no rows are labelled."""
    label_counts = texts.filter("label IS NOT NULL").groupBy("label").count()
    languages = [
        row.label
        for row in label_counts.orderBy(F.desc("count"), "label").take(
            MAX_LANGUAGES + 1
        )
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels have more than {MAX_LANGUAGES} values")
    if not languages:
        return None
    stride = len(languages) + 1

    words = _aggregate_term_counts(
        map_slices(texts, partial(_count_words, languages=languages), _COUNTS_SCHEMA)
    )
    known_words = words.filter("size(counts) > 0")
    oov_words = words.filter("size(counts) = 0")
    word_counts = known_words.selectExpr(
        "term AS text", "explode(counts) AS (place, count)"
    )
    ngrams = _aggregate_term_counts(
        map_slices(
            word_counts,
            partial(_count_ngrams, stride=stride),
            _COUNTS_SCHEMA,
            _NGRAM_EXPANSION,
        )
    )
    scores_expr = _build_scores_expr(known_words.union(ngrams), stride)

    def score_terms(term_counts: DataFrame, count_slot_expr: str) -> DataFrame:
        return term_counts.selectExpr(
            "term",
            "frequency",
            f"map_concat(map({count_slot_expr}, 1L), {scores_expr}) AS values",
        )

    oov_texts = oov_words.selectExpr("struct(term, frequency) AS key", "term AS text")
    ngram_totals = sum_term_maps(
        oov_texts,
        _extract_ngrams,
        score_terms(ngrams, f"length(term) * {stride}"),
        head_terms,
    )
    return WordScores(
        languages,
        score_terms(known_words, "0").union(
            materialize(_back_off(ngram_totals, stride))
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% of the documents and flagging the rest as ``held_out``."""
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        read_documents(spark, data_dir), F.when(~held_out, F.col("lang"))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _aggregate_term_counts(partial_counts: DataFrame) -> DataFrame:
    """Materialize each ``term`` with its ``frequency`` in all texts and its per-slot ``counts`` in labelled texts."""
    totals = partial_counts.groupBy("term", "place").agg(F.sum("count").alias("count"))
    counts = F.expr(
        "map_from_entries(collect_list(struct(place, count)) FILTER (WHERE place > 0)) AS counts"
    )
    return materialize(
        totals.groupBy("term").agg(F.sum("count").alias("frequency"), counts)
    )


def _build_scores_expr(term_counts: DataFrame, stride: int) -> str:
    """Build a SQL expression that converts a row's ``counts`` to scores. Runs one job to collect per-slot totals."""
    slot_totals = (
        term_counts.selectExpr("explode(counts) AS (place, count)")
        .groupBy("place")
        .sum("count")
        .toArrow()
    )
    totals = np.ones((MAX_NGRAM_LENGTH + 1, stride))
    totals.put(*(column.to_numpy() for column in slot_totals.columns))
    singleton_scores = np.log(
        _UNSEEN_RARITY * totals.max(axis=1, keepdims=True) / totals
    )
    literals = ", ".join(f"{nats!r}D" for nats in singleton_scores.ravel().tolist())
    return f"transform_values(counts, (place, times) -> floor((array({literals})[place] + ln(times)) * {_COST_UNITS_PER_NAT}))"


def _back_off(ngram_totals: DataFrame, stride: int) -> DataFrame:
    """Average each word's scores over its longest known n-grams. A word with no known n-grams scores zero."""
    with_count_slot = ngram_totals.withColumn(
        "own", F.expr(f"int(array_max(map_keys(totals)) div {stride} * {stride})")
    )
    longest_totals = "map_filter(totals, (place, total) -> place >= own)"
    means = (
        f"transform_values({longest_totals}, (place, total) -> total div totals[own])"
    )
    values = f"if(own IS NULL, map(0, 1L), transform_keys({means}, (place, mean) -> place - own)) AS values"
    return with_count_slot.selectExpr("key.*", values)


def _count_words(batch: pa.RecordBatch, languages: Sequence[str]) -> pa.RecordBatch:
    words = split_into_words(batch["text"])
    slots = (
        pc.index_in(batch["label"], pa.array(languages)).fill_null(-1).to_numpy() + 1
    )
    packed_keys = words.codes.astype(np.int64) << 32 | np.repeat(
        slots, np.diff(words.bounds)
    )
    return _build_counts_batch(
        words.vocabulary, *np.unique(packed_keys, return_counts=True)
    )


def _count_ngrams(batch: pa.RecordBatch, stride: int) -> pa.RecordBatch:
    ngrams = _extract_ngrams(batch["text"])
    word_idx = owners(ngrams.bounds)
    lengths = pc.utf8_length(ngrams.vocabulary).to_numpy()
    packed_keys = (
        ngrams.codes.astype(np.int64) << 32
        | lengths[ngrams.codes] * stride + batch["place"].to_numpy()[word_idx]
    )
    return _build_counts_batch(
        ngrams.vocabulary, *sum_by_key(packed_keys, batch["count"].to_numpy()[word_idx])
    )


def _build_counts_batch(
    terms: pa.Array, packed_keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of counts from keys with the term index in the high 32 bits and the slot in the low 32 bits."""
    return pa.record_batch(
        {
            "term": terms.take(packed_keys >> 32),
            "place": packed_keys.astype(np.int32),
            "count": counts,
        }
    )


def _extract_ngrams(words: pa.Array) -> Terms:
    """Extract the character n-grams of each word, padded with a space on both sides. Space unigrams are excluded."""
    data, word_bounds = from_bytes(
        pc.binary_join_element_wise("", words, "", " "), np.uint8
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_to_word = owners(np.searchsorted(char_offsets, word_bounds))
    ngrams, ngram_to_word = [], []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        # N-grams that start ``length`` characters apart are contiguous, so they form a zero-copy string column.
        for first_char in range(min(length, len(char_to_word))):
            starts = np.arange(first_char, len(char_to_word) - length + 1, length)
            within_word = char_to_word[starts] == char_to_word[starts + length - 1]
            if length == 1:
                within_word &= data[char_offsets[starts]] != ord(" ")
            ngrams.append(
                to_bytes(data, char_offsets[first_char::length], pa.string()).filter(
                    within_word
                )
            )
            ngram_to_word.append(char_to_word[starts[within_word]])
    ngram_to_word = np.concatenate(ngram_to_word)
    order = np.argsort(ngram_to_word, kind="stable")
    return Terms.of(
        pa.concat_arrays(ngrams).take(order),
        np.searchsorted(ngram_to_word[order], np.arange(len(words) + 1)),
    )
