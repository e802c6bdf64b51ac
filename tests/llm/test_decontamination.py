"""Test seed-based contamination detection against brute-force alignment of every document and benchmark item."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from capshare.llm import decontamination, seeds
from capshare.llm.alignment import align_pairs, smith_waterman
from capshare.llm.arrays import from_lists
from capshare.llm.decontamination import (
    find_candidate_pairs,
    find_contamination,
    remove_contaminated,
)
from capshare.llm.seeds import MatchCriteria
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    apply_random_edits,
    create_test_df,
    long_text,
    generate_text,
)
from tests.support import as_tuples, assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_score(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def reference_matches(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Align every document with every item and return (doc_id, item_id, score) for each match."""
    return [
        (doc_id, item_id, score)
        for doc_id, text in docs
        for item_id, item in items
        if (score := reference_score(item.split(), text.split()))
        >= 2 * max(8, min(len(item.split()) / 2, 13))
    ]


def find_matches(spark, docs: list[tuple], items: list[tuple]) -> list[tuple]:
    return [
        row[:3]
        for row in as_tuples(
            find_contamination(
                create_test_df(spark, docs), create_test_df(spark, items, ITEMS_SCHEMA)
            )
        )
    ]


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 3), max_size=15)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_batched_alignment_matches_individual_alignment(pairs):
    items, passages = (
        from_lists(pa.array(side, pa.list_(pa.int64()))) for side in zip(*pairs)
    )
    for (item, passage), alignment in zip(
        pairs, align_pairs(*items, *passages).T, strict=True
    ):
        assert tuple(alignment) == smith_waterman(np.array(item), np.array(passage))


def test_flags_only_contaminated_documents(spark):
    rng = random.Random(0)
    items = list(enumerate(generate_text(rng, rng.randint(15, 50)) for _ in range(8)))
    injected = [
        apply_random_edits(rng, text, num_edits)
        for _, text in items
        for num_edits in (0, 3, 6)
    ]
    injected += [
        items[0][1].upper().replace(" ", "!! "),
        " ".join(items[1][1].split()[:5]),
        "",
        "",
        "",
        "of it is",
    ]
    docs = [
        (doc_id, f"{generate_text(rng, 40)} {text} {generate_text(rng, 20)}")
        for doc_id, text in enumerate(injected)
    ]
    docs += [
        docs[0],
        (None, items[2][1]),
        (99, f"{items[3][1]} and {items[3][1]}"),
        (98, "of it is " * 2_000),
    ]
    docs += enumerate(EDGE_CASE_TEXTS, 100)
    items += [
        items[0],
        (None, items[4][1]),
        (20, None),
        (21, ""),
        (22, "two words"),
        (23, "of it is"),
    ]
    long_doc = (200, f"{long_text()} {items[5][1]}")

    matches = as_tuples(
        find_contamination(
            create_test_df(spark, [*docs, long_doc]),
            create_test_df(spark, items, ITEMS_SCHEMA),
        )
    )
    expected = {(200, 5, 2 * len(items[5][1].split()), 1.0)}
    for doc_id, text in docs:
        for item_id, item in ((item_id, item.split()) for item_id, item in items[:10]):
            score = reference_score(item, re.findall(r"\w+", (text or "").lower()))
            if score >= 2 * max(8, min(len(item) / 2, 13)):
                expected.add((doc_id, item_id, score, score / 2 / len(item)))
    assert len(expected) > 25
    assert_same_rows([row[:4] for row in matches], expected)
    spans = {row[0]: row[4:] for row in matches}
    assert (
        spans[0] == (40, 40 + len(items[0][1].split()))
        and spans[99][0] == 0
        and spans[200][0] == 700_000
    )


def test_detects_item_present_in_most_documents(spark):
    rng = random.Random(1)
    item = generate_text(rng, 12)
    docs_df = create_test_df(
        spark,
        [
            (doc_id, f"{generate_text(rng, 3)} {item * (doc_id > 9)}")
            for doc_id in range(100)
        ],
    )
    matches_df = find_contamination(
        docs_df, create_test_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert_same_rows(
        matches_df.select("doc_id"), [(doc_id,) for doc_id in range(10, 100)]
    )


@pytest.mark.parametrize("other_words", [0, 50_000])
def test_shared_passage_matches_every_item_containing_it(
    spark, monkeypatch, other_words
):
    rng = random.Random(2)
    passage = generate_text(rng, 40)
    items = [(item_id, f"{passage} {generate_text(rng, 10)}") for item_id in range(40)]
    injected = [
        passage,
        apply_random_edits(rng, passage, 5),
        items[7][1],
        " ".join(passage.split()[:6]),
        "",
    ]
    docs = [
        (doc_id, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
        for doc_id, text in enumerate(injected)
    ]

    expected = reference_matches(docs, items)
    assert len(expected) == 3 * 40
    docs.append((99, "filler " * other_words))
    assert_same_rows(find_matches(spark, docs, items), expected)
    monkeypatch.setattr(decontamination, "_WORDS_AT_ONCE", 350)
    monkeypatch.setattr(seeds, "_PAIRS_PER_LOT", 30)
    assert_same_rows(find_matches(spark, docs, items), expected)


def test_detects_partial_and_edited_copies_of_frequent_word_items(spark):
    rng, frequent_words = random.Random(3), WORDS[:30]
    items = [(item_id, generate_text(rng, 40, frequent_words)) for item_id in range(3)]
    injected = []
    for words in (item.split() for _, item in items):
        injected += [words[start : start + 13] for start in range(28)]
        for trigram_start in range(38):
            # Replace every third word so that only one trigram stays intact.
            edit_positions = {
                *range(trigram_start - 1, -1, -3),
                *range(trigram_start + 3, 40, 3),
            }
            injected.append(
                [
                    "changed" if i in edit_positions else word
                    for i, word in enumerate(words)
                ]
            )
    texts = (
        " ".join(
            [
                generate_text(rng, 20, frequent_words),
                *words,
                generate_text(rng, 20, frequent_words),
            ]
        )
        for words in injected
    )
    docs = list(enumerate([*texts, generate_text(rng, 500, frequent_words)]))

    expected = reference_matches(docs, items)
    assert len(expected) == len(injected)
    assert_same_rows(find_matches(spark, docs, items), expected)


def test_short_item_matches_only_if_complete_and_rare(spark):
    items = [(1, "amber quartz lantern fjord"), (2, "of it is")]
    docs = [
        (1, "an amber quartz lantern fjord"),
        (2, "an amber quartz lantern"),
        (3, "of it is " * 2_000),
    ]
    assert find_matches(spark, docs, items) == [(1, 1, 8)]


@pytest.mark.parametrize(
    "phrase",
    ["of the following", "of the following claims about it is most likely to be true"],
)
def test_boilerplate_phrase_produces_no_candidate_pairs(spark, phrase):
    rng = random.Random(4)
    items_df = create_test_df(
        spark,
        [
            (item_id, f"which {phrase} {generate_text(rng, 30, WORDS[:500])}")
            for item_id in range(200)
        ],
        ITEMS_SCHEMA,
    )
    doc_vocab = sorted(set(WORDS) - set(WORDS[:500]))
    texts = (
        f"{generate_text(rng, 20, doc_vocab)} one {phrase} {generate_text(rng, 20, doc_vocab)}"
        for _ in range(500)
    )
    docs_df = create_test_df(spark, enumerate(texts))
    assert find_candidate_pairs(docs_df, items_df).isEmpty()
    assert (
        find_candidate_pairs(
            docs_df.filter("doc_id < 30"), items_df, MatchCriteria(rare_share=1)
        ).count()
        == 30 * 200
    )


def test_detects_all_exact_ngram_matches_without_rare_short_seeds(spark):
    rng, vocab = random.Random(5), ["yes", "no"]
    item = generate_text(rng, 40, vocab).split()
    ngrams = {" ".join(item[start : start + 13]) for start in range(28)}
    docs = list(
        enumerate([*ngrams, *(generate_text(rng, 400, vocab) for _ in range(500))])
    )
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(ngram in text for ngram in ngrams)
    }
    assert len(exact_match_ids) < len(docs)
    assert exact_match_ids <= {
        row[0] for row in find_matches(spark, docs, [(1, " ".join(item))])
    }


def test_recall_on_edited_text_with_zipf_word_distribution(spark):
    rng = random.Random(6)
    zipf_words = [
        word for rank, word in enumerate(WORDS, 1) for _ in range(2_000 // rank)
    ]
    items = [
        (item_id, generate_text(rng, rng.randint(12, 50), zipf_words))
        for item_id in range(8)
    ]
    # Inject 60 copies of each item, with up to half of the words edited.
    injected = [
        apply_random_edits(rng, text, len(text.split()) * (i % 6) // 10)
        for _, text in items
        for i in range(60)
    ]
    docs = list(
        enumerate(
            f"{generate_text(rng, 20, zipf_words)} {text} {generate_text(rng, 20, zipf_words)}"
            for text in injected
        )
    )
    expected = {
        row for doc in docs for row in reference_matches([doc], [items[doc[0] // 60]])
    }
    matches = set(
        find_matches(
            spark,
            [
                *docs,
                *((-i, generate_text(rng, 2_000, zipf_words)) for i in range(1, 300)),
            ],
            items,
        )
    )
    assert (
        len(expected) > 300
        and len(matches & expected) >= 0.98 * len(expected)
        and matches <= expected
    )


def test_detects_heavily_duplicated_paraphrase(spark):
    rng = random.Random(7)
    item = generate_text(rng, 40)
    paraphrase = " ".join(
        "changed" if i % 5 == 0 else word for i, word in enumerate(item.split())
    )
    docs = [(doc_id, f"{generate_text(rng, 10)} {paraphrase}") for doc_id in range(300)]
    assert len(find_matches(spark, docs, [(1, item)])) == len(docs)


def test_long_insertions_do_not_truncate_alignment(spark):
    rng = random.Random(8)
    items = [(1, generate_text(rng, 100))]
    words = items[0][1].split()
    # Keep one trigram intact at either end and pad the rest with insertions to 2.5 times its length.
    padded_words = [f"{word} {'put ' * (1 + i % 2)}" for i, word in enumerate(words)]
    copies = [
        " ".join([*words[:3], *padded_words[3:]]),
        " ".join([*padded_words[:-3], *words[-3:]]),
    ]
    docs = list(
        enumerate(
            f"{generate_text(rng, offset)} {copy} {generate_text(rng, 99)}"
            for copy in copies
            for offset in (0, 199, 458)
        )
    )
    assert len(expected := reference_matches(docs, items)) == len(docs)
    assert_same_rows(find_matches(spark, docs, items), expected)


def test_detects_unsegmented_and_one_or_two_word_items(spark):
    # Synthetic exam question.
    question = (
        "一辆火车从甲地开往乙地每小时行驶八十千米三小时后到达请问两地相距多少千米"
    )
    items = [(1, question + "？"), (2, "amber fjord"), (3, "Quartzlantern")]
    docs = [
        (1, f"今天的作业：{question}？请回答。"),
        (2, question.replace("火车", "汽车")),
        (3, question[:10] + "的车票很贵"),
    ]
    docs += [
        (4, "an amber fjord"),
        (5, "the quartzlantern, lit"),
        (6, "amber, not a fjord"),
    ]
    assert_same_rows(
        find_matches(spark, docs, items), [(1, 1, 72), (2, 1, 69), (4, 2, 4), (5, 3, 2)]
    )


def test_keeps_clean_rows_sharing_an_id_with_contaminated_rows(spark):
    rng = random.Random(9)
    item = generate_text(rng, 20)
    clean_rows = [
        (None, generate_text(rng, 30)),
        (1, generate_text(rng, 30)),
        (None, None),
    ]
    docs_df = create_test_df(spark, [*clean_rows, (None, item), (1, item), (1, item)])
    clean_df = remove_contaminated(
        docs_df, create_test_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        create_test_df(spark, enumerate(EDGE_CASE_TEXTS)),
        create_test_df(spark, [], ITEMS_SCHEMA),
    ).isEmpty()
