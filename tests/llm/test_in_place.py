"""Test that in-place (map-side) joins match regular joins and shuffle no text when broadcast joins are disabled."""

from __future__ import annotations

import random

import pytest

from capshare.llm import in_place
from capshare.llm.decontamination import remove_contaminated
from capshare.llm.in_place import map_joined, only_listed, without_listed
from capshare.llm.jaccard_join import remove_near_duplicates
from capshare.llm.secret_scan import find_secrets, redact
from capshare.llm.warc import read_urls, write_archive
from capshare.operators.joins import join_null_safe
from capshare.session import configured
from capshare.sources.scratch import materialize
from tests.llm.corpus import create_test_df
from tests.support import assert_same_rows, get_executed_plan, shuffled_bytes

KEYS = ["one", "other"]


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return a skewed table of many row groups (a third of rows share a key) and a lookup with duplicate and null keys."""
    path = str(tmp_path_factory.mktemp("with space") / "rows")
    key_exprs = (
        "nullif(if(id % 3 = 0, 1, id % 9000), 5) AS one",
        "nullif(id % 6, 1) AS other",
    )
    source_df = spark.range(0, 20_000, 1, 3).selectExpr(
        *key_exprs, "sha1(string(id)) AS text", "0 AS _metadata"
    )
    source_df.write.option("parquet.block.size", 20_000).parquet(path)
    notes_df = spark.range(12_000).selectExpr(
        "id DIV 2 * (id % 5 DIV 2) AS id", "array(struct(id)) AS note"
    )
    lookup_df = materialize(
        notes_df.filter("id % 3 > 0 OR note[0].id < 3").selectExpr(*key_exprs, "note")
    )
    return spark.read.parquet(path), lookup_df


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return 4 MB of texts, each made of a few long random words so that hashes are negligible in size."""
    rng = random.Random(0)
    return [
        " ".join("".join(rng.choices("ghijklmnopqrstuv", k=1_000)) for _ in range(20))
        for _ in range(200)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_in_place_join_matches_regular_join_regardless_of_input_splits(
    spark, tables, monkeypatch, how
):
    monkeypatch.setattr(in_place, "_ROW_GROUP_BYTES", 10_000)
    expected_df = join_null_safe(*tables, KEYS, how)
    joined_df = map_joined(*tables, KEYS, how, iter, expected_df.schema)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert "Exchange" not in get_executed_plan(joined_df)
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


@pytest.mark.parametrize("keep, how", [(only_listed, "semi"), (without_listed, "anti")])
def test_filters_match_semi_and_anti_joins_including_fallback(
    tables, monkeypatch, keep, how
):
    (source_df, lookup_df), expected = (
        tables,
        join_null_safe(*tables, KEYS, how).toArrow(),
    )
    assert "Exchange" not in get_executed_plan(
        filtered_df := keep(source_df, lookup_df, KEYS)
    )
    assert_same_rows(filtered_df, expected)
    assert_same_rows(keep(source_df.repartition(2), lookup_df, KEYS), expected)
    monkeypatch.setattr(in_place, "tasks_can_reach", lambda *_: False)
    assert_same_rows(keep(source_df, lookup_df, KEYS), expected)


def test_corpus_filters_do_not_shuffle_text(spark, texts):
    # The password is a dummy value.
    rows = [
        (doc_id, f"{text} password=Zq{doc_id:04}w8Lm3vXp", "a site")
        for doc_id, text in enumerate(texts + texts[:50])
    ]
    docs_df = materialize(
        create_test_df(
            spark, [*rows, rows[0]], "doc_id long, text string, source string"
        )
    )
    benchmark_df = create_test_df(spark, [(1, texts[7])], "item_id long, text string")
    with shuffled_bytes(spark) as shuffle_sizes:
        docs_df = remove_contaminated(remove_near_duplicates(docs_df), benchmark_df)
        actual = (
            redact(docs_df, find_secrets(docs_df)).select("doc_id", "text").toArrow()
        )
    assert sum(shuffle_sizes) < sum(map(len, texts)) / 4
    assert_same_rows(
        actual,
        [
            (doc_id, f"{text} password=[SECRET]")
            for doc_id, text in enumerate(texts)
            if doc_id != 7
        ],
    )


def test_archive_with_mostly_revisit_records_does_not_shuffle_payloads(
    spark, texts, tmp_path
):
    rows = [
        (page_id, f"https://example.com/{page_id}", texts[page_id % 60])
        for page_id in range(300)
    ]
    pages_df = materialize(
        create_test_df(spark, rows, "page_id long, url string, html string")
    )
    with shuffled_bytes(spark) as shuffle_sizes:
        write_archive(pages_df, str(tmp_path))
        actual = (
            read_urls(pages_df, str(tmp_path))
            .selectExpr("page_id", "refers_to", "string(payload)")
            .toArrow()
        )
    assert sum(shuffle_sizes) < sum(map(len, texts)) / 8
    assert_same_rows(
        actual,
        [
            (page_id, 240 + page_id % 60 if page_id < 240 else None, html)
            for page_id, _, html in rows
        ],
    )
