"""End-to-end tests that run the jobs on the sample tables with their default settings."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from capshare.cli import main
from capshare.llm.__main__ import JOBS
from capshare.llm.tokenizer import BYTE_BPE, WORD_BPE
from tests.llm.corpus import tokenizer
from tests.llm.test_fill_in_middle import reference_example, sha256
from tests.llm.test_jaccard_join import reference_components
from tests.llm.test_vector_codes import reference_codes
from tests.llm.test_vector_index import reference_neighbours
from tests.seasons import to_pandas
from tests.support import as_tuples, assert_same_rows


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="module")
def docs(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id")


def assign_folds(doc_ids: pd.Index, num_folds: int) -> np.ndarray:
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


def test_token_counts(spark, data_dir, docs):
    counts = map(len, tokenizer(WORD_BPE).encode_batch_fast(list(docs["text"])))
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(docs["text"].items(), counts)
    ]
    assert_same_rows(JOBS["document_token_counts"](spark, data_dir), expected)


@pytest.mark.usefixtures("spark")
def test_packing_via_cli(data_dir, docs, tmp_path):
    assert (
        main(
            [
                "packing_plan",
                "--input",
                data_dir,
                "--output",
                str(tmp_path),
                "--show",
                "0",
            ],
            JOBS,
        )
        == 0
    )
    pieces = pd.read_parquet(tmp_path / "packing_plan")
    encoded = tokenizer(BYTE_BPE).encode_batch_fast(list(docs["text"]))
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(docs.index, encoded)
    }
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert all(
        zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        == piece.ids_crc32
        for piece in pieces.itertuples()
    )
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.99 * 1024


def test_languages(spark, data_dir, docs):
    predictions = to_pandas(JOBS["document_languages"](spark, data_dir), "doc_id").loc[
        docs.index
    ]
    assert (predictions["held_out"] == (assign_folds(docs.index, 4) == 2)).all()
    assert (predictions["lang_pred"] == docs["lang"])[
        predictions["held_out"]
    ].mean() > 0.98


def test_toxicity(spark, samples):
    labels = pd.read_parquet(f"{samples}/sf0.1/labels.parquet").set_index("doc_id")
    predictions = to_pandas(
        JOBS["document_toxicity"](spark, f"{samples}/sf0.1"), "doc_id"
    )
    assert (predictions["held_out"] == (assign_folds(predictions.index, 5) == 0)).all()
    rejection_rates = (
        predictions[predictions["held_out"]]
        .join(labels, how="inner")
        .groupby("toxic")["predicted"]
        .mean()
    )
    assert rejection_rates[0] < 0.02 and rejection_rates[1] > 0.8


def test_quality(spark, samples):
    labels = pd.read_parquet(f"{samples}/sf0.1/labels.parquet").set_index("doc_id")
    predictions = to_pandas(
        JOBS["document_quality"](spark, f"{samples}/sf0.1"), "doc_id"
    )
    assert (predictions["held_out"] == (assign_folds(predictions.index, 4) == 2)).all()
    assert (
        predictions["predicted"] == (predictions["score"] >= 0.7)
    ).all() and predictions["score"].between(0, 1).all()
    acceptance_rates = (
        predictions[predictions["held_out"]]
        .join(labels, how="inner")
        .groupby("quality")["predicted"]
        .mean()
    )
    assert acceptance_rates[0] < 0.05 and acceptance_rates[1] > 0.98


def test_infilling(spark, data_dir, docs):
    expected = [
        (*reference_example(doc_id, text)[:-1], sha256(text))
        for doc_id, text in docs["text"].items()
    ]
    assert_same_rows(JOBS["infilling_digests"](spark, data_dir), expected)


def test_embedding_codes(spark, data_dir):
    rows = as_tuples(
        pq.read_table(
            f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
        )
    )
    assert_same_rows(JOBS["embedding_codes"](spark, data_dir), reference_codes(rows))


def test_near_duplicates(spark, samples):
    texts = (
        pd.read_parquet(f"{samples}/sf0.001/documents.parquet")
        .set_index("doc_id")["text"]
        .to_dict()
    )
    job = JOBS["near_duplicate_components"]
    expected = reference_components(texts, 5, 75)
    assert_same_rows(job(spark, f"{samples}/sf0.001"), [row[:3] for row in expected])
    assert_same_rows(job(spark, f"{samples}/sf0.001", count_links=True), expected)


def test_contamination(spark, data_dir, docs):
    items = pd.read_parquet(f"{data_dir}/benchmark.parquet").set_index("item_id")[
        "text"
    ]
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs["text"].items()
        for item_id, item in items.items()
        if item in text
    }
    actual = {
        row[:2] for row in as_tuples(JOBS["benchmark_contamination"](spark, data_dir))
    }
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) < 1.5 * len(exact_matches)
    )


def test_nearest_embeddings(spark, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet")
    rows = [
        (vec_id, vector.astype(float))
        for vec_id, vector in zip(embeddings["vec_id"], embeddings["embedding"])
    ]
    expected = {
        row[::2]
        for row in reference_neighbours(
            rows, [row for row in rows if row[0] % 20 == 0], 20
        )
    }
    actual = [
        row[::2] for row in as_tuples(JOBS["nearest_embeddings"](spark, data_dir))
    ]
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) > 0.95 * len(expected)


def test_archived_pages(spark, data_dir):
    payloads = (
        pd.read_parquet(f"{data_dir}/pages.parquet")
        .set_index("page_id")["html"]
        .str.encode("utf-8")
    )
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(
        JOBS["archived_pages"](spark, data_dir).drop("record_type", "refers_to"),
        expected,
    )
