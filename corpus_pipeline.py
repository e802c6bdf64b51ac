"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory containing the labels and
benchmark tables. Every stage except the last preserves its input columns. See each stage's module in ``capshare.llm``
for how it handles null, empty and duplicate rows. All stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.decontamination import remove_contaminated
from capshare.llm.jaccard_join import remove_near_duplicates
from capshare.llm.packing import pack_documents, with_crc32
from capshare.llm.secret_scan import find_secrets, redact
from capshare.llm.tables import read_corpus, spread_and_materialize
from capshare.llm.toxicity import train_toxicity_model, remove_toxic
from capshare.session import build_session
from capshare.sources.sinks import export_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    docs = spread_and_materialize(docs, "doc_id")
    return remove_toxic(
        docs, train_toxicity_model(docs, read_corpus(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return remove_near_duplicates(spread_and_materialize(docs, "doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return remove_contaminated(
        spread_and_materialize(docs, "doc_id"), read_corpus(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets other than common example values. Keep all documents and update ``n_chars`` for modified text."""
    docs = spread_and_materialize(docs, "doc_id")
    return redact(
        docs,
        find_secrets(docs).filter(F.col("verdict") != "example"),
        length_column="n_chars",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning each chunk with its token ids and position in a sequence."""
    return with_crc32(pack_documents(spread_and_materialize(docs, "doc_id")))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet under its stage's name and read back."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = export_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        metavar="DIR",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="gets one table per stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
