"""Encoding distinct pre-tokens gives the same token IDs and counts as tokenizing the full texts."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from capshare.llm.token_counts import count_tokens
from capshare.llm.tokenizer import (
    BYTE_BPE,
    WORD_BPE,
    Encoder,
    get_encoder,
    load_tokenizer,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, tokenizer
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r.,'~^|<>!1aZsé日\u0301\u00a0\u2028\x85\x1fİΣ😀ก",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def both_ways(file: str) -> tuple[Tokenizer, Encoder]:
    return tokenizer(file), Encoder(tokenizer(file).to_str())


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_pre_tokenization_preserves_token_ids(file, texts):
    reference_tokenizer, encoder = both_ways(file)
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize(
    "head_terms", [0, 300], ids=["all joined by shuffle", "frequent terms in the tasks"]
)
def test_counts_match_reference_on_edge_case_long_and_duplicate_rows(spark, head_terms):
    rng = random.Random(0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 30_000),
                *(generate_text(rng, 40) for _ in range(30)),
            ]
        )
    )
    rows += [rows[-1], rows[-1], (3, "another text"), (None, "no id")]
    reference_tokenizer = both_ways(WORD_BPE)[0]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "").ids),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(create_test_df(spark, rows), WORD_BPE, head_terms), expected
    )


def test_reused_encoder_returns_same_ids_when_cache_is_full(spark, monkeypatch):
    monkeypatch.setattr("capshare.llm.tokenizer.REMEMBERED_BYTES", 5_000)
    loaded_tokenizer = load_tokenizer(spark, BYTE_BPE)
    rng = random.Random(1)
    assert (
        get_encoder(loaded_tokenizer)
        is get_encoder(loaded_tokenizer)
        is not get_encoder(loaded_tokenizer, special_strings_as_text=True)
    )
    for text in (generate_text(rng, 150) for _ in range(10)):
        assert (
            get_encoder(loaded_tokenizer).encode(pa.array([text]))[0].tolist()
            == both_ways(BYTE_BPE)[0].encode(text).ids
        )


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(create_test_df(spark, []), WORD_BPE).isEmpty()


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "across.json")
    )
    with pytest.raises(ValueError, match="independently"):
        load_tokenizer(spark, str(tmp_path / "across.json"))
