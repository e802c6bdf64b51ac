"""Test that fill-in-the-middle examples match a string-slicing reference and round-trip to the original text."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from capshare.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_documents,
)
from capshare.llm.piece_table import PieceTable
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_test_df,
    long_text,
    generate_text,
)
from tests.support import assert_same_rows, get_executed_plan

LONG_SENTINEL_CONFIG = InfillingConfig(7, 60, 50, "«prefix»", "«middle»", "«süffix»")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_example(
    doc_id: int | None, text: str | None, recipe: InfillingConfig = InfillingConfig()
) -> tuple:
    text, digest = text or "", sha256(
        f"{recipe.seed}:{'' if doc_id is None else doc_id}"
    )
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    hash_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in recipe.sentinels)
        or hash_values[2] % 100 >= recipe.percent
    ):
        return doc_id, len(units), "plain", None, None, sha256(text), text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = pieces = [
        "".join(piece) for piece in (units[:start], units[start:end], units[end:])
    ]
    tagged_pieces = dict(zip("pms", map(str.__add__, recipe.sentinels, pieces)))
    form = "spm" if hash_values[3] % 100 < recipe.spm_percent else "psm"
    output = "".join(tagged_pieces[letter] for letter in form)
    assert prefix + middle + suffix == text
    return doc_id, len(units), form, len(prefix), len(middle), sha256(output), output


def test_piece_table_splits_and_permutes_without_copying_text():
    texts = pa.array(["skipped", "abcdef", None, "né"])[1:]
    original = PieceTable.of(texts)
    permutations = np.array([[1, 2, 0], [2, 1, 0], [0, 2, 1]])
    pieces = (
        original.split(np.array([[2], [0], [1]]))
        .append(b"|", np.zeros((3, 1)), np.ones((3, 1)))
        .permute(permutations)
    )
    assert pieces.texts().to_pylist() == ["cdef|ab", "|", "n|é"]
    assert pieces.digests().to_pylist() == [
        sha256(text) for text in ["cdef|ab", "|", "n|é"]
    ]
    assert pieces.unpermute(permutations).first(2).texts().to_pylist() == [
        "abcdef",
        "",
        "né",
    ]
    assert pieces.buffers[0] is original.buffers[0] and original.buffers[0].readonly


@pytest.mark.parametrize(
    "recipe",
    [InfillingConfig(), LONG_SENTINEL_CONFIG],
    ids=["standard", "long sentinels"],
)
def test_examples_match_reference_and_round_trip(spark, recipe):
    rng = random.Random(0)
    fragments = [*"<>PSM«»é😀 \n@[`{", "<P", "S>", "«prefix", "word"]
    texts = [
        *EDGE_CASE_TEXTS * 5,
        *(generate_text(rng, 30) for _ in range(100)),
        long_text(),
        "a <M> b",
        "«middle»",
        "<p><s>",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(500)]
    docs = [
        *enumerate(texts, -3),
        (7, texts[10]),
        (7, "another text"),
        (None, "no id"),
        (None, None),
    ]

    expected = [reference_example(*doc, recipe) for doc in docs]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and any(
        row[4] == 0 for row in expected
    )
    examples_df = fill_in_middle(create_test_df(spark, docs), recipe)
    assert_same_rows(examples_df, expected)
    restored_df = restore_documents(examples_df, recipe).select(
        "doc_id", "text", "restored_sha256"
    )
    assert_same_rows(
        restored_df, [(doc_id, text or "", sha256(text or "")) for doc_id, text in docs]
    )


def test_malformed_example_restores_to_null(spark):
    # Synthetic examples, deliberately corrupted.
    malformed_rows = [
        ("psm", "<P>a<S>c"),
        ("spm", "<P>a<S>c<M>b"),
        ("psm", "x<P>a<S>c<M>b"),
        ("psm", ""),
        ("plain", None),
    ]
    malformed_rows += [("reversed", "cba"), (None, "abc")]
    restored_df = restore_documents(
        create_test_df(
            spark,
            [("spm", "<S>c<P>a<M>b"), *malformed_rows],
            "form string, text string",
        )
    )
    expected = [
        ("spm", "abc", sha256("abc")),
        *((form, None, None) for form, _ in malformed_rows),
    ]
    assert set(CONFLICTING_COLUMNS) < set(restored_df.columns)
    assert_same_rows(restored_df.select("form", "text", "restored_sha256"), expected)


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("", "<M>", "<S>"), ("|P|", "|M|", "|S|")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillingConfig(1, 90, 20, *sentinels)


def test_avoids_shuffle_and_handles_empty_input(spark):
    docs_df = spark.range(10).selectExpr("id AS doc_id", "'some text' AS text")
    assert "Exchange" not in get_executed_plan(
        restore_documents(fill_in_middle(docs_df))
    )
    assert restore_documents(fill_in_middle(create_test_df(spark, []))).isEmpty()
