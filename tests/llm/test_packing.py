"""Every token of every document is packed exactly once, and the sequences need little padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from capshare.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
    with_crc32,
)
from capshare.llm.tokenizer import BYTE_BPE
from capshare.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, tokenizer


@given(st.lists(st.integers(1, 20)))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, int), 20))))
        == expected
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    seq_length = 96
    reference_tokenizer = tokenizer(BYTE_BPE)
    exact_fit = " the" * (2 * seq_length - 1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                exact_fit,
                *(generate_text(rng, rng.randint(1, 60)) for _ in range(600)),
            ]
        )
    )
    rows += [rows[-1], (None, "no id")]
    pieces_df = materialize(
        with_crc32(
            pack_documents(
                create_test_df(spark, rows), length=seq_length, group_bytes=80_000
            )
        )
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, seq_length, pad_id=-1).collect()
    }

    actual = Counter()
    for piece in pieces_df.collect():
        ids = sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(np.array(ids, "<u4")) == piece.ids_crc32
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids] += 1
    encoded = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 0])
        for doc_id, text in rows
    ]
    expected = (
        (doc_id, start, len(ids), *ids[start : start + seq_length])
        for doc_id, ids in encoded
        for start in range(0, len(ids), seq_length)
    )
    assert actual == Counter(expected)

    for sequence in sequences.values():
        num_tokens = sum(sequence.piece_lengths)
        assert num_tokens <= seq_length and sequence.input_ids[num_tokens:] == [-1] * (
            seq_length - num_tokens
        ) * (num_tokens.bit_count() > 1)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert sum(len(ids) for _, ids in encoded) > 0.96 * seq_length * len(sequences)


def test_duplicate_rows_are_distributed_across_groups(spark):
    pieces_df = pack_documents(
        create_test_df(spark, [(7, "the same row")] * 2_000), group_bytes=16_000
    )
    group_sizes = Counter(row.sequence_id >> 32 for row in pieces_df.collect())
    assert group_sizes.total() == 2_000 and max(group_sizes.values()) < 300


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(create_test_df(spark, []))).isEmpty()
