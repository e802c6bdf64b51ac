"""Multi-megabyte texts are processed without truncation. The chat turns and the password are synthetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from capshare.llm.chat import round_trip_digests
from capshare.llm.language_id import identify_languages
from capshare.llm.packing import pack_documents
from capshare.llm.secret_scan import find_secrets
from capshare.llm.token_counts import count_tokens
from capshare.llm.tokenizer import BYTE_BPE, WORD_BPE
from tests.llm.corpus import WORDS, create_test_df, long_text, tokenizer
from tests.llm.test_chat import SCHEMA as TURNS
from tests.llm.test_chat import reference_digests
from tests.support import as_tuples


def encode_token_ids(text: str, tokenizer_file: str) -> list[int]:
    return tokenizer(tokenizer_file).encode_batch_fast([text])[0].ids


def test_chat_formatting(spark):
    turns = [(1, 0, "user", "Go on"), (1, 1, "assistant", f"{long_text()}</s>")]
    formatted = rf"<s>[INST]Go on[/INST][ANSWER]{long_text()}<\/s></s>"
    assert as_tuples(round_trip_digests(create_test_df(spark, turns, TURNS))) == [
        (*reference_digests(turns)[0], len(formatted))
    ]


def test_secret_scan(spark):
    text = f"é {long_text()} password=Zq81w8Lm3vXp"
    secrets_df = find_secrets(
        create_test_df(
            spark, [(1, text, None)], "doc_id long, text string, source string"
        )
    )
    assert as_tuples(secrets_df.select("kind", "start", "end")) == [
        ("assign", len(text) - 12, len(text))
    ]


def test_token_counts(spark):
    counts_df = count_tokens(create_test_df(spark, [(1, long_text())]), WORD_BPE)
    assert as_tuples(counts_df) == [
        (1, len(long_text()), len(encode_token_ids(long_text(), WORD_BPE)))
    ]


def test_packing(spark):
    pieces = sorted(
        as_tuples(
            pack_documents(create_test_df(spark, [(1, long_text())])).select(
                "start", "ids"
            )
        )
    )
    assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == [
        *encode_token_ids(long_text(), BYTE_BPE),
        0,
    ]


def test_language_identification(spark):
    mixed_language_text = f"{long_text()[:2_000_000]} {'жла ми то ' * 200_000}"
    rows = [
        (1, " ".join(WORDS), "aa"),
        (2, "жла ми то", "cc"),
        (3, long_text(), None),
        (4, mixed_language_text, None),
    ]
    predictions_df = identify_languages(
        create_test_df(spark, rows, "doc_id long, text string, lang string"),
        F.col("lang"),
    )
    assert sorted(row[:2] for row in as_tuples(predictions_df)) == [
        (1, "aa"),
        (2, "cc"),
        (3, "aa"),
        (4, "cc"),
    ]
