"""Language predictions match a per-word reference implementation and are accurate on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import regex
from pyspark.sql import functions as F

from capshare.llm.language_id import identify_languages, compute_word_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text, vocabulary
from tests.support import as_tuples, assert_same_rows

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages that share some syllables.
LANGUAGES = {
    "aa": "ka ki ku ta to na en",
    "bb": "sch ün der ta to na ei",
    "cc": "ж ла ми то ña ción en",
}


def reference_predictions(rows: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(
            r"\p{L}[\p{L}\p{M}]*", "".join(char.lower()[0] for char in text or "")
        )

    def extract_features(word: str, n: int) -> list[str]:
        return (
            [
                ngram
                for start in range(len(word) + 3 - n)
                if (ngram := f" {word} "[start : start + n]) != " "
            ]
            if n
            else [word]
        )

    doc_counts = Counter(lang for *_, lang in rows if lang)
    languages = sorted(
        doc_counts, key=lambda language: (-doc_counts[language], language)
    )
    words_by_language = [
        [word for _, text, lang in rows if lang == language for word in tokenize(text)]
        for language in languages
    ]
    models = {
        n: [
            Counter(feature for word in words for feature in extract_features(word, n))
            for words in words_by_language
        ]
        for n in (0, 4, 3, 2, 1)
    }
    totals = {
        n: np.array([counts.total() for counts in model]) for n, model in models.items()
    }

    def compute_word_cost(word: str) -> np.ndarray:
        for n, model in models.items():
            if known_counts := [
                feature_counts
                for feature in extract_features(word, n)
                if any(feature_counts := [counts[feature] for counts in model])
            ]:
                return -np.log(
                    np.where(
                        known_counts,
                        np.divide(known_counts, totals[n]),
                        0.1 / totals[n].max(),
                    )
                ).mean(axis=0)
        return np.zeros(len(languages))

    def predict(words: list[str]) -> tuple:
        costs = sum(map(compute_word_cost, words))
        return languages[costs.argmin()], float(
            1 / np.exp((costs.min() - costs) / math.sqrt(len(words))).sum()
        )

    return [
        (doc_id, *(predict(tokenize(text)) if tokenize(text) else ("und", 0.0)))
        for doc_id, text, _ in rows
    ]


def test_predictions_match_reference_and_generalise_to_held_out_texts(spark):
    rng = random.Random(0)
    vocabularies = {
        lang: vocabulary(syllables, size=3_000) for lang, syllables in LANGUAGES.items()
    }
    true_langs = rng.choices(list(LANGUAGES), [2, 3, 1], k=300)
    texts = [
        generate_text(rng, rng.randint(2, 8), vocabularies[lang]) for lang in true_langs
    ]
    rows = [
        (doc_id, text, true_langs[doc_id] if doc_id < 100 else None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        (1_000 + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15", "\u0301"])
    ]
    rows += [rows[0], (None, "KAKI, taku!", None), (2_000, None, "aa")]

    actual = as_tuples(
        identify_languages(
            create_test_df(spark, rows, SCHEMA), F.col("lang"), head_terms=50
        )
    )
    assert_same_rows(actual, reference_predictions(rows), tolerance=2e-3)
    predicted = {doc_id: lang for doc_id, lang, _ in actual}
    assert (
        np.mean([predicted[doc_id] == true_langs[doc_id] for doc_id in range(100, 300)])
        > 0.97
    )
    assert [predicted[doc_id] for doc_id in (1_000, 1_001, 1_010, 1_011, None)] == [
        "und"
    ] * 4 + ["aa"]


def test_word_scores_stay_sparse_with_100_languages(spark):
    rng = random.Random(1)
    syllables = [
        consonant + vowel for consonant in "bdfgjklmnprstvzжλ" for vowel in "aeiouyéø"
    ]
    vocabularies = {
        f"l{seed}": vocabulary(" ".join(rng.sample(syllables, 6)), seed, 200)
        for seed in range(100)
    }
    true_langs = list(vocabularies) * 3
    rows = [
        (doc_id, generate_text(rng, 60, vocabularies[lang]), lang)
        for doc_id, lang in enumerate(vocabularies)
    ]
    rows += [
        (doc_id, generate_text(rng, 6, vocabularies[true_langs[doc_id]]), None)
        for doc_id in range(100, 300)
    ]
    docs_df = create_test_df(spark, rows, SCHEMA)

    actual = as_tuples(identify_languages(docs_df, F.col("lang"), head_terms=2_000))
    assert_same_rows(actual, reference_predictions(rows), tolerance=2e-3)
    assert (
        np.mean(
            [lang == true_langs[doc_id] for doc_id, lang, _ in actual if doc_id >= 100]
        )
        > 0.97
    )
    word_scores_df = compute_word_scores(
        docs_df.selectExpr("text", "lang AS label")
    ).table
    assert word_scores_df.agg(F.avg(F.size("values"))).first()[0] < 5


def test_handles_missing_training_data(spark):
    assert as_tuples(
        identify_languages(
            create_test_df(spark, [(1, "ka", None)], SCHEMA), F.col("lang")
        )
    ) == [(1, "und", 0.0)]
    assert identify_languages(
        create_test_df(spark, [], SCHEMA), F.col("lang")
    ).isEmpty()
    no_training_words_df = create_test_df(
        spark, [(1, "42", "aa"), (2, "ka", None)], SCHEMA
    )
    assert_same_rows(
        identify_languages(no_training_words_df, F.col("lang")),
        [(1, "und", 0.0), (2, "aa", 1.0)],
    )
