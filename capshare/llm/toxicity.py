"""Toxicity scoring on deobfuscated text.

The classifier is a noisy-OR over word, prefix and suffix features (``cues``): each feature independently makes a text
toxic with some probability. Clean text therefore neither dilutes an insult nor accumulates into one, at any length.
Some words are harmless in isolation but abusive when repeated, so features are binned into frequency *levels*: one for
presence, and others for recurring at increasing term frequencies. Each level is weighted as a separate feature.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.arrays import (
    code_points,
    ragged_indices,
    extend_hashes,
    find_sorted,
    from_bytes,
    owners,
    prefix_sums,
    run_bounds,
    take_lists,
    to_bytes,
)
from capshare.llm.budget import map_slices, map_texts
from capshare.llm.deobfuscation import (
    EXPANSION,
    deobfuscate_terms,
    join_terms,
    train_character_model,
)
from capshare.llm.samples import TRAINING_ROWS, sample_labelled_documents
from capshare.llm.tables import in_fold, read_corpus, read_documents
from capshare.llm.terms import (
    Terms,
    chunk_vocabulary,
    split_into_words,
    split_short_strings,
)
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import temporary_table

pickle_module_by_value(__name__)

THRESHOLD = 0.5

# Bytes of array memory per byte of text when counting all features of all words.
_FEATURE_EXPANSION = 128
# Prefix and suffix lengths used as features. An affix longer than its word represents the whole word.
_BEGINNINGS, _ENDINGS = (4, 5, 6, 8, 16), (5, 7)
# A repeated feature gains one level for each of these relative term frequencies that it reaches.
_FREQUENCY_THRESHOLDS = (1 / 512, 1 / 128, 1 / 32)
# The bits of a feature hash that store its frequency level.
_LEVEL_MASK = np.uint64(3)
# G-test critical value (p = 0.001) for a feature's association with toxicity.
_MIN_G_STATISTIC = 10.83
# Pseudocount of clean texts added to every feature, so weights of rarely needed features shrink to zero.
_PRIOR_CLEAN = 2.0
_EM_ITERATIONS = 300


class ToxicityModel(NamedTuple):
    """Noisy-OR model: ``P(clean) = exp(-background - sum of feature weights)``. ``cues`` are sorted feature hashes."""

    characters: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    background: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Train the character model on all texts, and the classifier on at most ``training_rows`` labelled texts.

    Examples are sampled by a hash of ``doc_id``. ``labels.toxic`` is 1 or 0, and duplicate ids use their maximum label
    and text. Null ids, labels and texts are ignored. Without toxic examples, the model rejects nothing.
    """
    char_model = train_character_model(docs)
    sample = sample_labelled_documents(docs, labels, "toxic", training_rows)
    with temporary_table(
        sample.withColumn("text", deobfuscate_text("text", char_model))
    ) as examples:
        num_docs, num_toxic = examples.agg(F.count("*"), F.count_if("label")).first()
        selected = _select_features(examples, num_docs, num_toxic)
        features, doc_freqs = (
            selected["cue"].to_numpy().view(np.uint64),
            selected["holders"].to_numpy(),
        )
        features, doc_freqs = np.sort(features), doc_freqs[np.argsort(features)]

        def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
            text_idx, feature_idx = _find_present_features(
                split_into_words(batch["text"]), features
            )
            packed = to_bytes(
                feature_idx.astype(np.int32),
                np.searchsorted(text_idx, np.arange(len(batch) + 1)),
            )
            return pa.record_batch({"luck": batch["luck"], "places": packed})

        positives = map_slices(
            examples.filter("label"),
            extract_features,
            "luck long, places binary",
            _FEATURE_EXPANSION,
        ).toArrow()
    feature_idx, offsets = from_bytes(positives.sort_by("luck")["places"], np.int32)
    weights, background = _fit_noisy_or(
        owners(offsets), feature_idx, doc_freqs, num_toxic, num_docs
    )
    return ToxicityModel(char_model, features, weights, background)


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Null or empty texts get the baseline score, which is below 0.5.

    Each text is decoded and scored whole, regardless of length. A text longer than a slice needs about 10x its size in
    memory, and up to 40x if it has no spaces.
    """
    return map_texts(text, partial(_score_texts, model=model), "double", EXPANSION)


def deobfuscate_text(text: Column | str, char_model: np.ndarray) -> Column:
    """Return the text as it is scored: deobfuscated, lowercased and single-spaced. Null becomes an empty string."""
    return map_texts(
        text,
        lambda texts: join_terms(deobfuscate_terms(texts, char_model)),
        "string",
        EXPANSION,
    )


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` scores below the threshold. A score equal to it counts as toxic.

    Rows are scored independently with no shuffle, so ids, duplicates and other columns do not affect the result. Empty
    input gives empty output.
    """
    return docs.filter(score_toxicity("text", model) < THRESHOLD)


def document_toxicity(
    spark: SparkSession, data_dir: str, *, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Score every document for toxicity. Labels in the ``held_out`` fold (one fifth) are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out), training_rows
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        score_toxicity("text", model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    terms = deobfuscate_terms(texts, model.characters)
    text_idx, feature_idx = _find_present_features(
        terms.refine(split_short_strings(terms.vocabulary)), model.cues
    )
    return pa.array(
        -np.expm1(
            -model.background
            - np.bincount(text_idx, model.weights[feature_idx], len(texts))
        )
    )


def _select_features(examples: DataFrame, num_docs: int, num_toxic: int) -> pa.Table:
    """Select features positively associated with toxicity by a G-test, with their document frequency (``holders``)."""
    counts = map_slices(
        examples,
        _count_features,
        "cue long, holders long, bad long",
        _FEATURE_EXPANSION,
    )
    counts = counts.groupBy("cue").agg(
        F.sum("holders").alias("holders"), F.sum("bad").alias("bad")
    )

    def sum_xlogx(*cells: Column | int) -> Column:
        return sum(
            F.lit(cell) * F.log(F.greatest(F.lit(cell), F.lit(1))) for cell in cells
        )

    doc_freq = F.col("holders")
    toxic_freq = F.col("bad")
    joint = sum_xlogx(
        toxic_freq,
        doc_freq - toxic_freq,
        num_toxic - toxic_freq,
        num_docs - num_toxic - doc_freq + toxic_freq,
    )
    g = 2 * (
        joint
        - sum_xlogx(doc_freq, num_docs - doc_freq)
        - sum_xlogx(num_toxic, num_docs - num_toxic)
        + sum_xlogx(num_docs)
    )
    return counts.filter(
        (toxic_freq * num_docs > doc_freq * num_toxic) & (g >= _MIN_G_STATISTIC)
    ).toArrow()


def _count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_into_words(batch["text"])
    hashes = _hash_word_features(words.vocabulary)
    text_idx, binned = _bin_features_by_frequency(
        words, hashes.ravel(), np.arange(len(hashes) + 1) * hashes.shape[1]
    )
    features, doc_freqs = np.unique(binned, return_counts=True)
    toxic_freqs = np.bincount(
        np.searchsorted(features, binned[np.asarray(batch["label"])[text_idx]]),
        minlength=len(features),
    )
    return pa.record_batch(
        {"cue": features.view(np.int64), "holders": doc_freqs, "bad": toxic_freqs}
    )


def _hash_word_features(words: pa.Array) -> np.ndarray:
    """Return one row per word with its prefix and suffix hashes, at the lowest frequency level."""
    chars, offsets = code_points(pc.binary_join_element_wise("", words, "", " "))
    chars = chars.astype(np.uint64)
    left_pad = offsets[:-1]
    right_pad = offsets[1:] - 1
    columns = []
    for lengths, start, step in ((_BEGINNINGS, left_pad, 1), (_ENDINGS, right_pad, -1)):
        hashes = np.full(len(words), step % 3 << 32, np.uint64)
        for length in range(1, max(lengths) + 1):
            hashes = extend_hashes(
                hashes, chars[np.clip(start + step * length, left_pad, right_pad)]
            )
            if length in lengths:
                columns.append(hashes)
    return np.stack(columns, axis=1) & ~_LEVEL_MASK


def _find_present_features(
    words: Terms, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature index) arrays for the features present in each text, ordered by text."""
    base_hashes = pa.array(features & ~_LEVEL_MASK)
    hashes = [features[:0]]
    counts = np.empty(len(words.vocabulary), np.int64)
    for chunk in chunk_vocabulary(words.vocabulary):
        candidates = _hash_word_features(words.vocabulary[chunk])
        is_selected = np.asarray(pc.is_in(candidates.ravel(), base_hashes)).reshape(
            candidates.shape
        )
        hashes.append(candidates[is_selected])
        counts[chunk] = is_selected.sum(axis=1)
    text_idx, binned = _bin_features_by_frequency(
        words, np.concatenate(hashes), prefix_sums(counts)
    )
    feature_idx = find_sorted(features, binned)
    return text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]


def _bin_features_by_frequency(
    words: Terms, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given each vocabulary word's feature hashes, return (text index, hash with level) for every level reached."""
    features, codes = np.unique(hashes, return_inverse=True)
    text_idx, feature_idx, counts = _count_features_per_text(
        words, codes.astype(np.int32), offsets
    )
    pair_idx, level = ragged_indices(
        1
        + (counts > 1)
        * np.digitize(counts / np.diff(words.bounds)[text_idx], _FREQUENCY_THRESHOLDS)
    )
    return text_idx[pair_idx], features[feature_idx[pair_idx]] | level.view(np.uint64)


def _count_features_per_text(
    words: Terms, features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, feature index, count) arrays. Words are counted before being expanded into features."""
    positions = np.flatnonzero((np.diff(offsets) > 0)[words.codes])
    text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
    pairs, counts = np.unique(
        text_idx << 32 | words.codes[positions], return_counts=True
    )
    feature_idx, offsets = take_lists(features, offsets, pairs & 0xFFFFFFFF)
    pairs = np.repeat(pairs >> 32 << 32, np.diff(offsets)) | feature_idx
    order = np.argsort(pairs)
    starts = run_bounds(pairs[order])[:-1]
    pairs = pairs[order[starts]]
    counts = np.add.reduceat(np.repeat(counts, np.diff(offsets))[order], starts)
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32), counts


def _fit_noisy_or(
    text_idx: np.ndarray,
    feature_idx: np.ndarray,
    doc_freqs: np.ndarray,
    num_toxic: int,
    num_docs: int,
) -> tuple[np.ndarray, float]:
    """Fit weights by expectation maximisation on the toxic texts' features. Clean texts contribute only counts."""
    weights = np.full(len(doc_freqs), 0.1)
    background = 0.01
    for _ in range(_EM_ITERATIONS):
        inverse_probs = 1 / -np.expm1(
            -background - np.bincount(text_idx, weights[feature_idx], num_toxic)
        )
        weights *= np.bincount(feature_idx, inverse_probs[text_idx], len(weights)) / (
            doc_freqs + _PRIOR_CLEAN
        )
        background = float(
            np.clip(
                background * inverse_probs.sum() / (num_docs + _PRIOR_CLEAN), 1e-6, 0.5
            )
        )
    return weights, background
