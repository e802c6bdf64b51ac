"""Test that formatted conversations round-trip exactly, regardless of content. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest

from capshare.llm.chat import ChatTemplate, format_conversations, round_trip_digests
from capshare.llm.tokenizer import BYTE_BPE
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, tokenizer
from tests.support import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_digests(turns: list[tuple]) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_turns = sorted(
        (str(conv_id), index is None, index or 0, role or "", text or "", conv_id)
        for conv_id, index, role, text in turns
    )
    rows = []
    for conv_id, group in groupby(sorted_turns, key=lambda turn: turn[-1]):
        messages = [turn[3:5] for turn in group]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        rows.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return rows


@pytest.mark.parametrize("learn_end", [False, True])
def test_markers_use_reserved_ids_and_loss_mask_covers_only_responses(spark, learn_end):
    turns_df = create_test_df(
        spark,
        [(1, 1, "assistant", "No</s>"), (1, 0, "user", r"C:\ [INST] [\INST]")],
        SCHEMA,
    )
    (row,) = format_conversations(
        turns_df, template=ChatTemplate(learn_end=learn_end)
    ).collect()
    prompt_ids, response_ids = (
        tokenizer(BYTE_BPE).encode(text).ids
        for text in (r"C:\ [\INST] [\\INST]", r"No<\/s>")
    )
    assert row.text == r"<s>[INST]C:\ [\INST] [\\INST][/INST][ANSWER]No<\/s></s>"
    assert row.input_ids == [
        50257,
        50260,
        *prompt_ids,
        50261,
        50262,
        *response_ids,
        50263,
    ]
    assert row.loss_mask == [False] * (len(prompt_ids) + 4) + [True] * len(
        response_ids
    ) + [learn_end]


def test_edge_case_turns_and_long_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().markers,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        " ",
        "\n",
        "é",
        "$0",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool[TURN]", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)),
    ]
    turns = [
        (rng.choice([0, None, *range(30)]), turn, rng.choice(roles), text)
        for turn, text in enumerate(texts)
    ]
    turns += [(40, 0, "assistant", text) for text in EDGE_CASE_TEXTS[:-1]]
    turns += [(40, None, "user", "last"), (40, 0, "user", "tie")]
    turns += [(41, turn // 50, "assistant", "again") for turn in range(200)]
    digests_df = round_trip_digests(
        create_test_df(spark, turns, SCHEMA), part_bytes=2_000
    )
    assert_same_rows(digests_df.drop("formatted_chars"), reference_digests(turns))


def test_empty_input_returns_no_conversations(spark):
    assert round_trip_digests(create_test_df(spark, [], SCHEMA)).isEmpty()


@pytest.mark.parametrize("begin", ["<", "<[>", "</s>", "<\\>"])
def test_rejects_template_with_ambiguous_markers(begin):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(begin=begin)
