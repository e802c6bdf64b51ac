"""Count the tokens in each document without encoding whole documents.

Each distinct pre-token in the corpus is encoded once. A document's count is then the sum, over its pre-tokens, of
frequency times token count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.arrays import byte_lengths, text_slices, to_lists
from capshare.llm.tables import read_documents
from capshare.llm.term_join import HEAD_TERMS, sum_term_values
from capshare.llm.tokenizer import (
    WORD_BPE,
    get_encoder,
    load_tokenizer,
    split_into_pre_tokens,
)
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize

pickle_module_by_value(__name__)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, head_terms: int = HEAD_TERMS
) -> DataFrame:
    """Return each row's ``doc_id`` with the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of its ``text``.

    No special tokens are added, and a special token inside a text counts as one. A null text is treated as empty.
    Rows with null or duplicate ids are kept, other columns are ignored, and empty input gives an empty result.
    Texts are never truncated, and each needs roughly 20 times its size in memory.
    """
    texts = docs.selectExpr("doc_id AS key", "text")
    totals = sum_term_values(
        texts,
        split_into_pre_tokens,
        compute_pre_token_sizes(docs, tokenizer_file),
        2,
        head_terms,
    )
    return totals.selectExpr(
        "key AS doc_id", "totals[0] AS n_bytes", "totals[1] AS n_tokens"
    )


def compute_pre_token_sizes(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Materialize each pre-token (``term``) with its ``frequency`` and its byte and token counts (``values``)."""
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_file)

    def add_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = get_encoder(tokenizer)
            sizes = np.stack(
                [
                    byte_lengths(batch["term"]),
                    np.diff(encoder.encode_each(batch["term"])[1]),
                ],
                axis=1,
            )
            yield batch.append_column(
                "values", to_lists(sizes.ravel(), 2 * np.arange(len(batch) + 1))
            )

    partial_counts = docs.select("text").mapInArrow(
        _count_pre_tokens, "term string, frequency long"
    )
    term_frequencies = partial_counts.groupBy("term").agg(
        F.sum("frequency").alias("frequency")
    )
    return materialize(
        term_frequencies.mapInArrow(
            add_sizes, "term string, frequency long, values array<long>"
        )
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str = WORD_BPE,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's tokens and flag the documents that exceed the model's context length."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        terms = split_into_pre_tokens(batch["text"])
        yield pa.record_batch({"term": terms.vocabulary, "frequency": terms.counts()})
