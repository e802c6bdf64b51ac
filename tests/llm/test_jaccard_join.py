"""Test that the Jaccard similarity join finds exactly the same links as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from capshare.llm import jaccard_join
from capshare.llm.jaccard_join import jaccard_components
from capshare.llm.shingles import similar_pairs
from capshare.operators.components import local_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_test_df,
    long_text,
    generate_text,
)
from tests.support import assert_same_rows

SETS = st.lists(
    st.sets(st.sampled_from([-(2**63), -1, 0, 1, 2, 64, 65, 128, 2**40]), min_size=1),
    min_size=1,
)


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def reference_components(
    texts: dict[int, str | None], n: int, percent: int
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {
            ()
        }

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left_id, right_id in combinations(shingles, 2):
        if is_similar(shingles[left_id], shingles[right_id], percent):
            degrees[left_id], degrees[right_id] = (
                degrees[left_id] + 1,
                degrees[right_id] + 1,
            )
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def generate_corpus() -> dict[int, str | None]:
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É b c",
        "é b c",
        "a B\tc",
        " A b c ",
        "a b c d e",
        "a\u00a0b c",
        "a a a a a a a",
    ]
    for num_words in (12, 30, 80, 200, 5_000):
        original = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + num_words // 25))
            for _ in range(8)
        ]
    repeated_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 60)
    chain_words = generate_text(rng, 150).split()
    texts += [repeated_text] * 30 + [
        apply_random_edits(rng, repeated_text, rng.randint(1, 3)) for _ in range(60)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 40))}" for _ in range(40)
    ]
    # Consecutive windows have a Jaccard similarity of exactly 75%, as do the last two texts (12 of 16 shingles).
    texts += [" ".join(chain_words[i : i + 39]) for i in range(0, 80, 5)] + [
        " ".join(chain_words[-size:]) for size in (16, 20)
    ]
    texts += [generate_text(rng, rng.randint(5, 14), ["a", "b"]) for _ in range(60)]
    return dict(zip(rng.sample(range(-(2**60), 2**60), len(texts)), texts))


@given(SETS, SETS, st.integers(1, 100))
def test_bitmap_filter_has_no_false_negatives(left, right, percent):
    actual = similar_pairs(
        *([np.array(sorted(hashes)) for hashes in sets] for sets in (left, right)),
        percent,
    )
    pairs = product(enumerate(left), enumerate(right))
    assert list(zip(*actual)) == [
        (i, j)
        for (i, left_set), (j, right_set) in pairs
        if is_similar(left_set, right_set, percent)
    ]


@given(SETS, st.none() | SETS, st.integers(1, 100))
def test_skipping_connected_sets_preserves_components(left, right, percent):
    tiles = [
        sets and [np.array(sorted(hashes)) for hashes in sets] for sets in (left, right)
    ]
    offset = len(left) * bool(right)
    num_nodes = len(left + (right or []))
    pairs = (
        similar_pairs(*tiles, percent, labels)
        for labels in (None, np.arange(num_nodes))
    )
    assert np.array_equal(
        *(
            local_connected_components(src, dst + offset, num_nodes)
            for src, dst in pairs
        )
    )


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize("n, percent, tile_sets", [(5, 75, 8), (2, 50, 256)])
def test_components_and_link_counts_match_brute_force(
    spark, n, percent, tile_sets, count_links
):
    texts = generate_corpus()
    rows = [
        *texts.items(),
        *list(texts.items())[-3:],
        (list(texts)[-5], None),
        (None, "a b c d e"),
    ]
    components_df = jaccard_components(
        create_test_df(spark, rows), n, percent, tile_sets, count_links
    )
    assert_same_rows(
        components_df,
        [row[: 3 + count_links] for row in reference_components(texts, n, percent)],
    )


@pytest.mark.parametrize(
    "changed_words", [1, 5], ids=["all linked", "linked through the original"]
)
def test_tile_comparisons_scale_linearly_with_near_duplicates(
    spark, monkeypatch, changed_words
):
    comparison_counts = []
    original_compare = jaccard_join._compare

    def count_and_compare(tiles_df, tile_pairs_df, *args, **kwargs):
        comparison_counts[-1] += tiles_df.count() + tile_pairs_df.count()
        return original_compare(tiles_df, tile_pairs_df, *args, **kwargs)

    def make_near_duplicate(doc_id: int, num_edits: int) -> str:
        edit_positions = rng.sample(range(len(original_words)), num_edits)
        return " ".join(
            f"own{doc_id}" if i in edit_positions else word
            for i, word in enumerate(original_words)
        )

    monkeypatch.setattr(jaccard_join, "_compare", count_and_compare)
    rng = random.Random(1)
    original_words = generate_text(rng, 200).split()
    for num_copies in (500, 2_000):
        comparison_counts.append(0)
        docs = [
            (doc_id, make_near_duplicate(doc_id, changed_words * (doc_id != 77)))
            for doc_id in range(num_copies)
        ]
        components_df = jaccard_components(create_test_df(spark, docs), tile_sets=16)
        assert_same_rows(
            components_df.groupBy("component_id").count(), [(0, num_copies)]
        )
    assert (
        comparison_counts[1] < 4.5 * comparison_counts[0]
        and comparison_counts[1] < 4 * 2_000 / 16
    )


def test_multi_megabyte_texts_are_compared_without_truncation(spark):
    text = long_text()
    same_prefix_text = f"{text[: len(text) * 2 // 3]} {text[: len(text) // 3][::-1]}"
    components_df = jaccard_components(
        create_test_df(
            spark,
            [(1, text), (2, f"another start {text[1_000:]}"), (3, same_prefix_text)],
        )
    )
    assert_same_rows(
        components_df.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3)]
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(create_test_df(spark, [])).isEmpty()
