"""Totals do not depend on which terms use a map-side join and which use a shuffle join."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from capshare.llm import term_join
from capshare.llm.term_join import HEAD_TERM_BYTES, sum_term_maps
from capshare.llm.terms import split_on_spaces
from capshare.sources.scratch import materialize
from tests.llm.corpus import create_test_df


@pytest.mark.parametrize("head_terms", [0, 20, 1_000])
def test_sum_term_maps_is_independent_of_head_term_count(
    spark, monkeypatch, head_terms
):
    monkeypatch.setattr(term_join, "_VALUES_AT_ONCE", 400)
    rng = random.Random(0)
    terms = [*(f"t{i}" for i in range(60)), "x" * (HEAD_TERM_BYTES + 1)]
    map_keys = {term: rng.sample(range(150), rng.randrange(20)) for term in terms}
    term_maps = {
        term: {map_key: rng.randint(1, 99) for map_key in map_keys[term]}
        for term in terms
    }
    lookup_table = [(term, i + 1, term_maps[term]) for i, term in enumerate(terms)]
    lookup_table = materialize(
        spark.createDataFrame(
            lookup_table, "term string, frequency long, values map<int, long>"
        )
    )
    texts = [
        None,
        "",
        "other",
        *(
            " ".join(rng.choices([*terms, "other"], k=size))
            for size in (1, 2, 3, 9, 400)
        ),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (3, texts[4])]

    def reference_totals(text: str | None) -> Counter:
        return sum(
            (Counter(term_maps.get(term, {})) for term in (text or "").split()),
            Counter(),
        )

    actual = sum_term_maps(
        create_test_df(spark, rows, "key long, text string"),
        split_on_spaces,
        lookup_table,
        head_terms,
    ).collect()
    expected = Counter(
        (key, frozenset(reference_totals(text).items())) for key, text in rows
    )
    assert (
        Counter((key, frozenset(totals.items())) for key, totals in actual) == expected
    )
