"""Select rare seed n-grams as join keys between documents and benchmark items, and find them in the corpus.

Every position in every item starts a three-word seed, which is extended one word at a time until it is *rare* in the
corpus, or long enough that any text containing it is a match anyway. Common phrases therefore produce no candidate
pairs, however many documents and items contain them, and every verbatim span that qualifies as a match contains a
seed.

Rarity is measured over the whole corpus, but counts only background occurrences (the ``strays`` column): those outside
passages that overlap a single item enough to match it. Otherwise the most widely leaked items would get the longest
seeds, and their edited copies would be missed.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.llm.arrays import (
    ragged_indices,
    extend_hashes,
    from_bytes,
    list_sums,
    owners,
    run_bounds,
    to_bytes,
)
from capshare.llm.budget import Batches, map_batches, map_slices
from capshare.llm.sieve import (
    build_bloom_filter,
    lookup_buckets,
    broadcast_hash_buckets,
    filter_ngrams,
    probe_bloom_filter,
)
from capshare.llm.terms import Terms, hash_terms, split_on_spaces, split_short_strings
from capshare.operators.joins import join_null_safe
from capshare.operators.skew import HOT_KEYS
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize, temporary_table

pickle_module_by_value(__name__)

SEED_WORDS = 3
# Bytes of array memory per byte of text when every character is a word.
EXPANSION = 32
# Scripts written without spaces. Each character is aligned as its own token and counts as half a word.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")

_UNSPACED_PATTERN = (
    "[" + "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS) + "]"
)
# Salt any seed that would produce more (occurrence, item) pairs than this.
_PAIRS_PER_LOT = 100_000


class MatchCriteria(NamedTuple):
    """Match and rarity thresholds. An alignment's *effective length* is that of an exact copy with the same score.

    It must reach ``share`` of the item's words or ``enough_words``, and at least ``fewest_words``; shorter items must
    match in full. An n-gram is rare with at most ``rare_count`` background occurrences, or ``rare_share`` of the corpus
    word count if that is larger. A ``rare_share`` of 1 makes every trigram a seed, at the cost of running an alignment
    for every common phrase.
    """

    share: float = 0.5
    enough_words: int = 13
    fewest_words: int = 8
    rare_count: int = 20
    rare_share: float = 1e-8


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes as a ragged array, ignoring case and punctuation."""
    words = _tokenize_words(texts)
    return hash_terms(words.vocabulary)[words.codes], words.bounds


def hash_items(texts: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return each non-empty ``item`` with its hashed ``words``, word count (``size``) and match threshold (``bar``)."""

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize_words(batch["text"])
        sizes = np.diff(words.bounds)
        is_unspaced = np.asarray(
            pc.match_substring_regex(words.vocabulary, _UNSPACED_PATTERN)
        )
        tokens_per_word = sizes / np.maximum(
            sizes - list_sums(is_unspaced[words.codes], words.bounds) / 2, 0.5
        )
        threshold = np.clip(
            criteria.share * sizes,
            criteria.fewest_words * tokens_per_word,
            criteria.enough_words * tokens_per_word,
        )
        hashes = to_bytes(hash_terms(words.vocabulary)[words.codes], words.bounds)
        return pa.record_batch(
            {"item": batch["item"], "words": hashes, "size": sizes, "bar": threshold}
        ).filter(sizes > 0)

    return map_slices(
        texts, hash_batch, "item long, words binary, size long, bar double", EXPANSION
    )


def find_seed_hits(
    texts: DataFrame, items: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return each seed hit: the input columns except ``text``, the ``word`` offset, the ``item`` and its ``size``."""
    min_size, max_threshold, total_words = items.agg(
        F.min("size"), F.max("bar"), F.sum("size")
    ).first()
    lengths = range(min(min_size or SEED_WORDS, SEED_WORDS), SEED_WORDS + 1)
    max_candidates = (total_words or 0) * math.ceil(max_threshold or 0)
    with temporary_table(
        map_batches(items, _generate_candidates, _CANDIDATE_SCHEMA)
    ) as candidates:
        with temporary_table(
            _count_in_corpus(texts, candidates, lengths, max_candidates)
        ) as counts:
            seeds = materialize(
                _select_shortest_rare_seeds(candidates, counts, criteria)
            )

    # The filter holds each seed prefix, to keep extending, and the seed hash's bitwise complement, as an end marker.
    bloom_filter = build_bloom_filter(
        seeds.selectExpr("explode(array_append(beginnings, ~hash)) AS hash"),
        max_candidates,
    )

    def find_hits(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_hashes, offsets = hash_words(batch["text"])
        _, *matches = zip(
            *filter_ngrams(bloom_filter.value, word_hashes, offsets, lengths)
        )
        text_indices, positions, hashes = map(np.concatenate, matches)
        seed_indices = probe_bloom_filter(bloom_filter.value, ~hashes)
        hits = (
            batch.drop_columns("text")
            .take(text_indices[seed_indices])
            .append_column("word", (positions - offsets[text_indices])[seed_indices])
        )
        return hits.append_column("hash", hashes[seed_indices].view(np.int64))

    schema = f"{texts.drop('text').schema.toDDL()}, word long, hash long"
    return _join_salted(
        map_slices(texts, find_hits, schema, EXPANSION), seeds.drop("beginnings")
    )


_CANDIDATE_SCHEMA = (
    "item long, size long, enough long, place long, length long, hash long"
)


def _tokenize_words(texts: pa.Array) -> Terms:
    tokens = split_on_spaces(texts)
    spaced_vocabulary = pc.replace_substring_regex(
        tokens.vocabulary, rf"{_UNSPACED_PATTERN}\pM*", r" \0 "
    )
    return tokens.refine(split_short_strings(spaced_vocabulary, r"\pL\pN"))


def _generate_candidates(batches: Batches) -> Batches:
    """Yield the n-grams at each position of each item, from the minimum seed length to the match length (``enough``)."""
    for batch in batches:
        word_hashes, offsets = from_bytes(batch["words"], np.uint64)
        sizes = np.diff(offsets)
        match_lengths = np.maximum(np.ceil(batch["bar"]), SEED_WORDS).astype(np.int64)
        (item_indices, positions), hashes = ragged_indices(sizes), np.zeros(
            len(word_hashes), np.uint64
        )
        for length in range(1, match_lengths.max() + 1):
            is_valid = (positions + length <= sizes[item_indices]) & (
                length <= match_lengths[item_indices]
            )
            item_indices = item_indices[is_valid]
            positions = positions[is_valid]
            hashes = extend_hashes(
                hashes[is_valid],
                word_hashes[offsets[item_indices] + positions + length - 1],
            )
            yield pa.record_batch(
                {
                    "item": batch["item"].take(item_indices),
                    "size": sizes[item_indices],
                    "enough": match_lengths[item_indices],
                    "place": positions,
                    "length": np.full(len(item_indices), length),
                    "hash": hashes.view(np.int64),
                }
            ).filter(length >= np.minimum(sizes[item_indices], SEED_WORDS))


def _count_in_corpus(
    texts: DataFrame, candidates: DataFrame, lengths: range, max_candidates: int
) -> DataFrame:
    """Count ``occurrences`` and ``strays`` per candidate ``hash``. The row for hash 0 holds the corpus word count."""
    bloom_filter = build_bloom_filter(candidates, max_candidates)
    # A trigram's tag packs the largest match length among its items with the high 32 bits of that item's id.
    trigrams = candidates.filter(F.col("length") == SEED_WORDS)
    tag_buckets = broadcast_hash_buckets(
        trigrams,
        "max(shiftleft(enough, 32) | shiftrightunsigned(item, 32))",
        max_candidates,
    )

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        word_hashes, offsets = hash_words(batch["text"])
        ngrams_by_length = {
            length: arrays
            for length, *arrays in filter_ngrams(
                bloom_filter.value, word_hashes, offsets, lengths
            )
        }
        starts, ends = _find_likely_matches(
            *ngrams_by_length[SEED_WORDS], tag_buckets.value
        )
        _, positions, hashes = map(np.concatenate, zip(*ngrams_by_length.values()))
        is_background = np.searchsorted(
            starts, positions, side="right"
        ) == np.searchsorted(ends, positions, side="right")
        hashes, inverse, occurrences = np.unique(
            hashes.view(np.int64), return_inverse=True, return_counts=True
        )
        return pa.record_batch(
            {
                "hash": np.append(hashes, 0),
                "occurrences": np.append(occurrences, len(word_hashes)),
                "strays": np.bincount(
                    inverse[is_background], minlength=len(hashes) + 1
                ),
            }
        )

    counts = map_slices(
        texts.select("text"),
        count_ngrams,
        "hash long, occurrences long, strays long",
        EXPANSION,
    )
    return counts.groupBy("hash").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("strays").alias("strays")
    )


def _find_likely_matches(
    texts: np.ndarray, places: np.ndarray, trigrams: np.ndarray, tag_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted starts and ends of same-item trigram chains that cover the match length. Repeats count once."""
    tags = lookup_buckets(tag_buckets, trigrams).view(np.int64)
    order = np.argsort(tags, kind="stable")
    texts = texts[order]
    places = places[order]
    trigrams = trigrams[order]
    tags = tags[order]
    gaps = np.diff(places, prepend=0)
    match_lengths = tags >> 32
    is_chain_start = (
        (np.diff(tags, prepend=-1) != 0)
        | (np.diff(texts, prepend=-1) != 0)
        | (gaps > match_lengths)
    )
    offsets = run_bounds(is_chain_start.cumsum())
    chain_ids = owners(offsets)
    words_covered = np.where(is_chain_start, SEED_WORDS, np.minimum(gaps, SEED_WORDS))
    _, unique_indices = np.unique(
        extend_hashes(trigrams, chain_ids.view(np.uint64)), return_index=True
    )
    is_match = (
        np.bincount(
            chain_ids[unique_indices], words_covered[unique_indices], len(offsets) - 1
        )
        >= match_lengths[offsets[:-1]]
    )
    return (
        np.sort(places[offsets[:-1]][is_match]),
        np.sort(places[offsets[1:] - 1][is_match]) + SEED_WORDS,
    )


def _select_shortest_rare_seeds(
    candidates: DataFrame, counts: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return the seed for each position that has one, with its ``occurrences`` and prefix hashes (``beginnings``)."""
    total_words = counts.filter("hash = 0").agg(F.sum("occurrences")).first()[0] or 0
    rarity_limit = max(
        criteria.rare_count, math.floor(criteria.rare_share * total_words)
    )
    # A candidate missing from the corpus needs no seed, and neither do longer candidates at the same position.
    candidate_counts = join_null_safe(candidates, counts, ["hash"], "inner")
    by_position = candidate_counts.groupBy("item", "size", "place").agg(
        F.expr(
            f"min(struct(length, hash, occurrences)) FILTER (WHERE strays <= {rarity_limit} OR length = enough) AS seed"
        ),
        F.expr("collect_list(struct(length, hash)) AS grams"),
    )
    prefixes_expr = (
        "filter(grams, gram -> gram.length <= seed.length).hash AS beginnings"
    )
    seeds = by_position.filter("seed IS NOT NULL")
    return seeds.selectExpr(
        "item", "size", "seed.hash", "seed.occurrences", prefixes_expr
    ).distinct()


def _join_salted(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join hits to seeds on ``hash``, salting hot keys to spread their hits across tasks."""
    num_partitions = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = seeds.groupBy("hash").agg(
        F.expr(
            f"least(ceil(sum(occurrences) / {_PAIRS_PER_LOT}), {num_partitions}) AS lots"
        )
    )
    hot_keys = F.broadcast(
        salt_counts.filter("lots > 1").orderBy(F.desc("lots"), "hash").limit(HOT_KEYS)
    )
    num_salts = F.nvl("lots", F.lit(1))
    salted_hits = hits.join(hot_keys, "hash", "left").withColumn(
        "lot", F.pmod(F.xxhash64(*hits.columns), num_salts)
    )
    replicated_seeds = seeds.join(hot_keys, "hash", "left").withColumn(
        "lot", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = join_null_safe(
        salted_hits.drop("lots"),
        replicated_seeds.select("hash", "lot", "item", "size"),
        ["hash", "lot"],
        "inner",
    )
    return joined.drop("hash", "lot")
