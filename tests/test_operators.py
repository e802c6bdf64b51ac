"""Test the generic operators on multi-partition data against simple single-machine reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from capshare.operators.components import connected_components
from capshare.operators.edit_distance import join_within_distance
from capshare.operators.html_tables import extract_table_cells
from capshare.operators.joins import (
    join_null_safe,
    join_on_non_null_key,
    broadcast_if_small,
)
from capshare.operators.ordering import (
    describe_exactly,
    number_rows,
    rank_descending,
    with_running_total,
)
from capshare.operators.reshape import collapse_copies, restore_copies
from capshare.operators.shares import remainder_by, sum_by, with_group_count
from capshare.operators.skew import find_hot_keys
from capshare.session import configured
from tests.support import as_tuples, assert_same_rows, get_executed_plan


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE coalescing, which would merge small inputs into one partition and hide partition boundary bugs."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_rows_with_ties() -> list[tuple]:
    """Return (group, id, value) rows with large, null and single-row groups. A third of the rows tie on one value."""
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), n, rng.choice([0, n % 17, -n]) / 4)
        for n in range(600)
    ]
    return [*rows, ("alone", 600, 1.0)]


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [5],
        [*range(-30_000, 90_000, 37), *range(2**62, 2**62 + 200), -(2**63), 2**63 - 1],
    ],
    ids=["none", "one", "wide gaps"],
)
def test_rows_are_numbered_in_key_order(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "key bigint").repartition(3)
    assert_same_rows(number_rows(df, "key", "n"), enumerate(sorted(keys)))


def test_running_totals_continue_across_range_partitions(spark):
    df = spark.createDataFrame(make_rows_with_ties(), "g string, id int, value double")
    window = "sum(id) OVER (PARTITION BY g {})"
    expected_df = df.selectExpr(
        "*",
        window.format(""),
        window.format("ORDER BY value DESC, id") + " - id AS before",
    )
    assert_same_rows(
        with_running_total(df, ["g"], [F.desc("value"), "id"], "id"), expected_df
    )


def test_ties_share_rank_across_range_partitions(spark):
    rows = make_rows_with_ties()
    df = spark.createDataFrame(rows, "g string, id int, value double")
    ranked_df = rank_descending(df, ["g"], F.col("value"), "id", "rank")
    assert_same_rows(
        ranked_df,
        [(g, n, v, 1 + sum(g == h and w > v for h, _, w in rows)) for g, n, v in rows],
    )


def test_quantiles_are_exact(spark):
    rows = make_rows_with_ties()
    quantiles = {"p10": 0.1, "median": 0.5, "p99": 0.99}
    groups = {g: [value for h, _, value in rows if h == g] for g, _, _ in rows}
    expected = [
        (g, len(v), np.mean(v), *np.quantile(v, [0, *quantiles.values(), 1]))
        for g, v in groups.items()
    ]
    actual_df = describe_exactly(
        spark.createDataFrame(rows, "g string, id int, value double"),
        ["g"],
        "value",
        quantiles,
    )
    assert_same_rows(actual_df, expected)


def test_sums_skip_null_keys_and_null_values(spark):
    df = spark.createDataFrame(
        [("a", 0.75), ("a", 0.5), ("a", None), ("b", None), (None, 1.0)],
        "g string, x double",
    )
    assert_same_rows(sum_by(df, ["g"], "x"), [("a", 1.25), ("b", 0.0)])
    assert_same_rows(remainder_by(df, ["g"], "x"), [("a", -0.25), ("b", 1.0)])


@pytest.mark.parametrize("hot_keys", [[], [-7], [None], [None, 3]])
def test_hot_key_handling_preserves_group_counts(spark, hot_keys):
    rows = [(key, value) for key in (None, 1, 2, 3) for value in (1, 1, 2, None)]
    rows += [(key, n % 30 or None) for key in hot_keys for n in range(100)]
    df = spark.createDataFrame(rows, "key bigint, value int")
    is_hot_key = find_hot_keys(df, "key", min_rows=50)
    assert set(hot_keys) - {None} == (
        set()
        if is_hot_key is None
        else {row.key for row in df.filter(is_hot_key).collect()}
    )
    counts = Counter(key for key, value in rows if None not in (key, value))
    assert_same_rows(
        with_group_count(df, ["key"], "value", "n", is_hot_key),
        [(*row, counts.get(row[0])) for row in rows],
    )


def test_collapsed_duplicates_are_restored_in_blocks(spark):
    df = spark.createDataFrame([("a",)] * 25 + [(None,)] * 10 + [("b",)], "x string")
    expected = [
        (x, n) for x, count in {"a": 25, None: 10, "b": 1}.items() for n in range(count)
    ]
    assert_same_rows(restore_copies(collapse_copies(df), block=10), expected)


def test_null_safe_join_matches_nulls_and_fans_out_on_duplicate_keys(spark):
    df = spark.createDataFrame([("a",), (None,), ("A",)], "label string")
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3)], "key string, target int"
    )
    assert_same_rows(
        join_null_safe(df, lookup_df, {"label": "key"}),
        [("a", 1), ("a", 2), (None, 3), ("A", None)],
    )


@pytest.mark.parametrize("lookup_rows, is_broadcast", [(50, True), (50_000, False)])
def test_null_safe_join_respects_auto_broadcast_threshold(
    spark, lookup_rows, is_broadcast
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = join_null_safe(spark.range(100), spark.range(lookup_rows), ["id"])
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("max_bytes, is_broadcast", [(10_000, True), (1_000, False)])
def test_broadcast_if_small_respects_max_bytes(spark, max_bytes, is_broadcast):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_null_safe(
            spark.range(100), broadcast_if_small(spark.range(100), max_bytes), ["id"]
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast


def test_null_key_rows_bypass_join(spark):
    left_df = spark.sql("VALUES (1), (2), (NULL) t(key)")
    right_df = spark.sql("VALUES (1, 'a'), (NULL, 'b') t(key, found)")
    assert_same_rows(
        join_on_non_null_key(left_df, right_df, "key"),
        [(1, "a"), (2, None), (None, None)],
    )


@pytest.mark.parametrize("kind, tasks", [(int, "1"), (int, "8"), (str, "3")])
def test_connected_components_on_chain_star_and_pair_graphs(spark, kind, tasks):
    nodes = [kind(node) for node in random.Random(0).sample(range(-500, 500), 400)]
    chain = nodes[:200]
    star = nodes[200:380]
    pairs = [nodes[n : n + 2] for n in range(380, 400, 2)]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
        (kind(999), None),
    ]
    edges_df = spark.createDataFrame(
        edges, "a {0}, b {0}".format("bigint" if kind is int else "string")
    )
    expected = [
        (node, min(component))
        for component in [chain, star, *pairs]
        for node in component
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": tasks}):
        assert_same_rows(connected_components(edges_df, "a", "b"), expected)


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    return min(
        edits(one[1:], other[1:]) + (one[0] != other[0]),
        edits(one[1:], other) + 1,
        edits(one, other[1:]) + 1,
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    words = [
        "".join(letters)
        for size in range(8)
        for letters in itertools.product("ab", repeat=size)
    ]
    left_df = spark.createDataFrame(
        [(1, word) for word in [*words, None]], "block int, one string"
    )
    right_df = spark.createDataFrame(
        [(1, word) for word in [*words, None]] + [(2, "abc")], "block int, other string"
    )
    actual_df = (
        join_within_distance(left_df, right_df, ["block"], "one", "other", limit)
        .drop("block")
        .distinct()
    )
    expected = [
        (a, b, edits(a, b))
        for a, b in itertools.product(words[1:], repeat=2)
        if edits(a, b) <= limit
    ]
    assert_same_rows(actual_df, expected)


# The HTML pages are synthetic, and some are deliberately malformed.
@pytest.mark.parametrize(
    "html, cells",
    [
        (
            "<table><tr><th>A<th><th>A<th>A<tr><td>1<td>2<td>3<td>4<td>5",
            [("A", "1"), (None, "2"), ("A.1", "3"), ("A.2", "4"), (None, "5")],
        ),
        (
            "<TABLE\n><thead><TR><TH>A</TH></TR></thead><tr><td title='x>y'> a\n\t<b>b</b>&nbsp;</td></tr>",
            [("A", "a b")],
        ),
        (
            "<table><tr><th>A<tr><td>&amp;lt; &lt;i&gt; &quot; &copy; 1 < 2<tr><tr><td> </table>",
            [("A", '&lt; <i> " &copy; 1 < 2'), ("A", None)],
        ),
        (
            "<tablet><table><track><tr><td>A</td></tr></table><table><tr><th>B<tr><td>1</table>",
            [],
        ),
        (
            "<table><tr><th>A<tr><td>" + "<b>x</b>" * 50_000 + "</table>",
            [("A", "x" * 50_000)],
        ),
        ("<table <tr <td", []),
        ("", []),
    ],
    ids=[
        "headers",
        "attributes",
        "entities",
        "first table only",
        "long cell",
        "unclosed tags",
        "empty",
    ],
)
def test_extracts_html_table_cells(spark, html, cells):
    actual_df = extract_table_cells(
        spark.createDataFrame([(1, html)], "id int, html string"), "id", "html"
    )
    assert [row[3:] for row in sorted(as_tuples(actual_df))] == cells
