"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.operators.joins import broadcast_if_small
from capshare.sources.scratch import materialize

TRAINING_ROWS = 20_000


def sample_by_hash(df: DataFrame, key: str, limit: int, row_count: int) -> DataFrame:
    """Sample the ``limit`` rows with the smallest key hashes out of ``row_count``, adding the hash as ``luck``."""
    # Pre-filter to about twice the limit, so each task does not send its full top-N to the final merge task.
    fraction = min(1.0, (2 * limit + 100) / max(row_count, 1))
    candidates = df.withColumn("luck", F.xxhash64(key)).filter(
        F.col("luck") <= (2 * fraction - 1) * 2.0**63
    )
    return candidates.orderBy("luck", key).limit(limit)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents by id hash, returning the hash (``luck``), boolean ``label`` and full ``text``.

    ``label_column`` holds 1 or 0. Duplicate ids use their maximum label and text. Null ids, labels and texts are
    ignored.
    """
    doc_labels = (
        labels.filter(F.isnotnull(label_column))
        .groupBy("doc_id")
        .agg((F.max(label_column).cast("int") > 0).alias("label"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        sample_by_hash(doc_labels, "doc_id", limit, doc_labels.count())
    )
    texts = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(broadcast_if_small(sampled_labels), "doc_id")
    )
    return (
        texts.groupBy("doc_id", "luck", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )
