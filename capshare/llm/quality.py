"""Score document quality from passages, using only document-level labels.

A document may be good apart from one low-quality section, which its label does not locate. Each document is therefore
treated as a bag of passages (multiple-instance learning). Passages are featurized and encoded, gated attention learns
which ones determine the label, and the attention-weighted encoding is scored. The weights also explain each passage's
contribution to the score.

Feature extraction, encoding and scoring run within the input partitions, with no shuffle. Only the features of a
bounded sample are collected to the driver, to fit a network of roughly ten thousand weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.arrays import (
    byte_lengths,
    from_bytes,
    owners,
    prefix_sums,
    slices_by_size,
    to_bytes,
)
from capshare.llm.attention import AttentionNetwork, TrainingConfig, fit_network
from capshare.llm.budget import map_slices, map_texts, slice_bytes
from capshare.llm.passages import NUM_FEATURES, split_passages, extract_features
from capshare.llm.samples import TRAINING_ROWS, sample_labelled_documents
from capshare.llm.saved_models import load_model, save_model
from capshare.llm.tables import in_fold, read_corpus, read_documents
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import temporary_table
from capshare.sources.tables import InputError

pickle_module_by_value(__name__)

TRAINING_PASSAGES = 150_000
THRESHOLD = 0.7

_FEATURE_EXPANSION = 64


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    training_passages: int = TRAINING_PASSAGES,
    schedule: TrainingConfig = TrainingConfig(),
) -> AttentionNetwork:
    """Train on at most ``training_rows`` whole documents, with at most ``training_passages`` passages in total.

    Documents are sampled by a hash of ``doc_id``, so the model does not depend on partitioning.
    ``labels.quality`` is 1 or 0. Duplicate ids use their maximum label and text. Null ids, labels and texts are
    ignored. Unless both classes are present, every text gets the same score, which is 0.5 for empty tables.
    """
    sample = sample_labelled_documents(docs, labels, "quality", training_rows)
    with temporary_table(
        map_slices(
            sample, _featurize_bags, "luck long, label boolean, size long, bag binary"
        )
    ) as bags:
        eligible = bags.filter(F.col("size") <= training_passages)
        sizes = eligible.select("luck", "size").toArrow().sort_by("luck")
        overflow_hashes = sizes["luck"].filter(
            sizes["size"].to_numpy().cumsum() > training_passages
        )
        selected = (
            eligible.filter(F.col("luck") < overflow_hashes[0].as_py())
            if len(overflow_hashes)
            else eligible
        )
        collected = selected.toArrow().sort_by("luck")
    instances, bounds = from_bytes(collected["bag"], np.uint8)
    return fit_network(
        instances.reshape(-1, NUM_FEATURES),
        bounds // NUM_FEATURES,
        collected["label"].to_numpy(),
        schedule,
    )


def quality(text: Column | str, model: AttentionNetwork) -> Column:
    """Return the probability that a text is of good quality. A null or empty text is scored as one empty passage.

    Texts are never truncated. One that is larger than a slice needs twice its size in memory.
    """

    def score(texts: pa.Array) -> pa.Array:
        passages, bounds = split_passages(texts)
        return pa.array(model.score(_encode_passages(passages, model), bounds))

    return map_texts(text, score, "double")


def compute_passage_attention(docs: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Explain document scores with one row per passage, spanning code points ``start`` to ``end`` (exclusive).

    ``attention`` sums to 1 for each row of ``docs``, and ``score`` is the passage's standalone score.
    """

    def compute_attention(batch: pa.RecordBatch) -> pa.RecordBatch:
        passages, bounds = split_passages(batch["text"])
        encodings = _encode_passages(passages, model)
        doc_idx = owners(bounds)
        char_offsets = prefix_sums(pc.utf8_length(passages).to_numpy())
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": char_offsets[:-1] - char_offsets[bounds[doc_idx]],
                "end": char_offsets[1:] - char_offsets[bounds[doc_idx]],
                "attention": model.attend(encodings, bounds),
                "score": model.chances(encodings),
            }
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_slices(
        texts,
        compute_attention,
        "doc_id long, start long, end long, attention double, score double",
    )


def find_top_passages(docs: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and the ``passage`` with the highest ``attention`` (first on ties)."""

    def select_top_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        passages, bounds = split_passages(batch["text"])
        encodings = _encode_passages(passages, model)
        attention = model.attend(encodings, bounds)
        top_idx = np.lexsort((-attention, owners(bounds)))[bounds[:-1]]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": model.score(encodings, bounds),
                "attention": attention[top_idx],
                "passage": passages.take(top_idx),
            }
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_slices(
        texts,
        select_top_passages,
        "doc_id long, score double, attention double, passage string",
    )


def filter_by_quality(
    docs: DataFrame, model: AttentionNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at or above ``threshold``, unchanged.

    Rows are scored independently, so ids, duplicates and other columns have no effect. Empty input gives empty output.
    """
    return docs.filter(quality("text", model) >= threshold)


def document_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    training_rows: int = TRAINING_ROWS,
    training_passages: int = TRAINING_PASSAGES,
) -> DataFrame:
    """Score every document for quality. A quarter of them are marked ``held_out`` and excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(docs, labels, training_rows, training_passages)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality("text", model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(
    spark: SparkSession, data_dir: str, *, model_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter documents by quality using a saved model, so later deliveries need no labels.

    Args:
        model_dir: the model directory. If it has no model, one is trained on this dataset's labels and saved there.
    """
    return filter_by_quality(
        read_documents(spark, data_dir),
        _load_or_train_model(spark, data_dir, model_dir),
        threshold,
    )


def rejection_reasons(
    spark: SparkSession, data_dir: str, *, model_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """List the documents that ``good_documents`` drops, each with its highest-attention passage."""
    scored = find_top_passages(
        read_documents(spark, data_dir),
        _load_or_train_model(spark, data_dir, model_dir),
    )
    return scored.filter(F.col("score") < threshold)


def _load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> AttentionNetwork:
    if model := load_model(spark, AttentionNetwork, model_dir):
        return model
    model = train_quality_model(
        read_documents(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    if not model.scorer.any():
        raise InputError(
            f"{data_dir} needs labelled documents of both good and bad quality for a model to be kept"
        )
    save_model(spark, model, model_dir)
    return model


def _iter_feature_batches(passages: pa.Array) -> Iterator[np.ndarray]:
    batch_slices = slices_by_size(
        byte_lengths(passages) + NUM_FEATURES, slice_bytes(_FEATURE_EXPANSION)
    )
    return (extract_features(passages[batch_slice]) for batch_slice in batch_slices)


def _encode_passages(passages: pa.Array, model: AttentionNetwork) -> np.ndarray:
    return np.vstack(
        [model.encode(features) for features in _iter_feature_batches(passages)],
        dtype=float,
    )


def _featurize_bags(batch: pa.RecordBatch) -> pa.RecordBatch:
    passages, bounds = split_passages(batch["text"])
    bags = to_bytes(
        np.vstack(list(_iter_feature_batches(passages))), bounds * NUM_FEATURES
    )
    return pa.record_batch(
        {
            "luck": batch["luck"],
            "label": batch["label"],
            "size": np.diff(bounds),
            "bag": bags,
        }
    )
