"""Insults are detected regardless of obfuscation or text length. The insults and their obfuscations are synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from capshare.llm import deobfuscation, viterbi
from capshare.llm.arrays import code_points
from capshare.llm.deobfuscation import LOOKALIKES, deobfuscate_terms, join_terms
from capshare.llm.toxicity import (
    _hash_word_features,
    score_toxicity,
    train_toxicity_model,
    remove_toxic,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    create_test_df,
    long_text,
    generate_text,
    vocabulary,
)
from tests.support import as_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "loser", "stupid", "moron"]
BENIGN_WORDS = [*WORDS, *["a", "good", "been", "well,", "yes!", "2024"] * 20]


def reference_viterbi_decode(text: str, ngram_costs: np.ndarray) -> str:
    """Run Viterbi decoding over the full text in a single pass, tracking the best path per state in a dict."""
    characters, offsets = code_points(pa.array([text + "\n"]))
    alphabet = sorted({*text, *"\n".join(LOOKALIKES.values())})
    symbols = dict(
        zip(
            alphabet,
            deobfuscation._to_symbols(np.array(list(map(ord, alphabet)))).tolist(),
        )
    )
    paths = {0: (0, "")}
    for observed, num_candidates, skip_cost in zip(
        text + "\n", *deobfuscation._compute_lattice_options(characters, offsets)
    ):
        lookalikes = [
            (letter, deobfuscation._LOOKALIKE_COST)
            for letter in LOOKALIKES.get(observed, "")
        ]
        options = [(observed, 0), *lookalikes][:num_candidates] + [
            ("", int(skip_cost))
        ] * bool(skip_cost)
        previous_paths, paths = paths, {}
        for (state, (cost, decoded)), (letter, edit_cost) in itertools.product(
            sorted(previous_paths.items()), options
        ):
            if letter:
                ngram = 32 * state + symbols[letter]
                state = ngram % 32**3 if symbols[letter] else 0
                cost = cost + int(ngram_costs[ngram])
            if state not in paths or cost + edit_cost < paths[state][0]:
                paths[state] = cost + edit_cost, decoded + letter
    return paths[0][1][:-1]


def reference_score(text: str | None, model) -> float:
    """Compute the noisy-OR score by iterating over each word feature and its frequency levels."""
    (deobfuscated,) = join_terms(
        deobfuscate_terms(pa.array([text], pa.string()), model.characters)
    ).to_pylist()
    words = regex.findall(r"\pL[\pL\pM]*", deobfuscated)
    weights = dict(zip(model.cues.tolist(), model.weights))
    total = model.background
    for feature, count in Counter(
        feature
        for word in words
        for feature in _hash_word_features(pa.array([word]))[0].tolist()
    ).items():
        num_levels = 1 + sum(
            count > 1 and count / len(words) >= threshold
            for threshold in (1 / 512, 1 / 128, 1 / 32)
        )
        total += sum(weights.get(feature + level, 0) for level in range(num_levels))
    return 1 - math.exp(-total)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (
            doc_id,
            f"{generate_text(rng, 30, BENIGN_WORDS)} {rng.choice(INSULTS) * (doc_id % 5 == 0)}",
        )
        for doc_id in range(1_000)
    ]
    docs += [
        docs[0],
        (1, None),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS[:-1], 2_000),
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1_000)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2_000, 1),
        (9_999, 1),
    ]
    return train_toxicity_model(
        create_test_df(spark, docs),
        create_test_df(spark, labels, LABELS_SCHEMA),
        training_rows=700,
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("1d10t", "idiot"),
        ("L0S3R!", "loser!"),
        ("$tup!d", "stupid"),
        ("st*p*d", "stupid"),
        ("good i d i o t been", "good idiot been"),
        ("s.t.u.p.i.d", "stupid"),
        ("l-0-s-3-r", "loser"),
        ("morooooon", "moron"),
        ("stuuup111d", "stupid"),
        ("Well,  good\nbeen 2024 yes! 5 7 0", "well, good been 2024 yes! 5 7 0"),
        (None, ""),
    ],
)
def test_deobfuscates_terms_and_preserves_plain_words(model, written, meant):
    texts = pa.array(["x y", written, "z"], pa.string())
    assert join_terms(deobfuscate_terms(texts, model.characters)).to_pylist() == [
        "x y",
        meant,
        "z",
    ]


def test_decoding_finds_minimum_cost_path(model):
    rng = random.Random(1)
    for word in ("k" + "".join(rng.choices("ab01!.oo", k=5)) for _ in range(40)):
        _, skip_costs = deobfuscation._compute_lattice_options(
            *code_points(pa.array([word + "\n"]))
        )
        options = [
            [
                (observed, 0),
                *(
                    (letter, deobfuscation._LOOKALIKE_COST)
                    for letter in LOOKALIKES.get(observed, "")
                ),
            ]
            + [("", int(cost))] * int(cost > 0)
            for observed, cost in zip(word, skip_costs)
        ]
        costs = {}
        for path in itertools.product(*options):
            decoded = "".join(letter for letter, _ in path)
            symbols = deobfuscation._to_symbols(
                np.array(list(f"   {decoded} ".encode()))
            )
            ngrams = np.convolve(symbols, 32 ** np.arange(4), "valid")
            cost = sum(cost for _, cost in path) + model.characters[ngrams].sum()
            costs[decoded] = min(cost, costs.get(decoded, cost))
        assert costs[
            deobfuscate_terms(pa.array([word]), model.characters).vocabulary[0].as_py()
        ] == min(costs.values())


@pytest.mark.parametrize("segment", [1, 7, 64, 10_000])
def test_long_string_decoding_matches_reference_for_any_segment_size(
    model, monkeypatch, segment
):
    monkeypatch.setattr(viterbi, "_PATHS_AT_ONCE", 20_000)
    rng = random.Random(4)
    fragments = [
        "st*p*d",
        "1d10t",
        "l0$3r",
        "m000r0n",
        "g00d",
        ".",
        "-",
        "ééé",
        "語",
        "1",
        "!",
    ]
    texts = [
        "".join(rng.choices(fragments, k=350))[:1_000],
        "k" + "".join(rng.choices("a10.oo!", k=999)),
    ]
    texts += ["z" * 1_000, "a1" * 200, "lo" + "".join(rng.choices("!$", k=150)) + "er"]
    texts += ["x." * num_dots + "st*p*d" for num_dots in range(27, 33)]
    expected = [reference_viterbi_decode(text, model.characters) for text in texts]
    assert (
        join_terms(
            deobfuscate_terms(pa.array(texts), model.characters, segment)
        ).to_pylist()
        == expected
    )


def test_scores_match_per_word_reference(spark, model):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(rng, 20 * i, BENIGN_WORDS + ["1d10t", *INSULTS] * i)
            for i in range(15)
        ),
    ]
    actual = as_tuples(
        create_test_df(spark, enumerate(texts)).select(
            "text", score_toxicity("text", model)
        )
    )
    assert len(actual) == len(texts)
    assert all(
        score == pytest.approx(reference_score(text, model), abs=1e-12)
        for text, score in actual
    )


def test_training_retains_all_significant_features(spark):
    rng = random.Random(6)
    toxic_words = sorted(
        set(vocabulary("qa xe zi wo gu ky fa jo hu ci vy ne", size=3_000))
    )
    toxic_texts = [" ".join(toxic_words[offset::10]) for offset in range(10)] * 5
    docs_df = create_test_df(
        spark, enumerate([*toxic_texts, *(generate_text(rng, 10) for _ in range(400))])
    )
    trained_model = train_toxicity_model(
        docs_df,
        create_test_df(
            spark, [(doc_id, int(doc_id < 50)) for doc_id in range(450)], LABELS_SCHEMA
        ),
    )
    assert (
        len(features := np.unique(_hash_word_features(pa.array(toxic_words)))) > 5_000
        and np.isin(features, trained_model.cues).all()
    )


def test_score_equal_to_threshold_is_toxic(spark, model):
    docs_df = create_test_df(spark, [(1, "")])
    boundary_model = model._replace(background=math.log(2))
    assert (
        as_tuples(docs_df.select(score_toxicity("text", boundary_model))) == [(0.5,)]
        and remove_toxic(docs_df, boundary_model).isEmpty()
    )


def test_unseen_texts_are_toxic_only_if_they_contain_insults(spark, model):
    rng = random.Random(2)
    clean = [
        *EDGE_CASE_TEXTS,
        "1 ! " * 5_000,
        generate_text(rng, 100_000, BENIGN_WORDS),
        *(generate_text(rng, 50, BENIGN_WORDS) for _ in range(100)),
    ]
    insult_variants = [
        *INSULTS,
        "1D10T",
        "l o s e r",
        "s.t.u.p.1.d",
        "m000ron",
        "idiots,",
    ]
    toxic = [
        f"{generate_text(rng, num_words, BENIGN_WORDS)} {insult}"
        for insult in insult_variants
        for num_words in (0, 5_000)
    ]
    clean, toxic = [*clean, long_text(), "語" * 300_000], [
        *toxic,
        f"{long_text()} 1d10t",
    ]
    docs_df = create_test_df(
        spark, [(None, text) for text in clean] + [(1, text) for text in toxic]
    )
    for doc_id, score in as_tuples(
        docs_df.select("doc_id", score_toxicity("text", model))
    ):
        assert 0.5 < score <= 1 if doc_id else 0 <= score < 0.5
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(clean)


def test_mild_word_is_toxic_only_at_high_term_frequency(spark):
    rng = random.Random(3)

    def make_text(num_words: int, repeats: int) -> str:
        return generate_text(rng, num_words, BENIGN_WORDS) + " pigs" * repeats

    # Half of the clean texts also contain the word, either once or a few times in a long text.
    doc_specs = [(100, 4, 1), (100, 1, 0), (1_000, 3, 0), (100, 0, 0), (100, 0, 0)] * 60
    docs_df = create_test_df(
        spark,
        [
            (doc_id, make_text(num_words, repeats))
            for doc_id, (num_words, repeats, _) in enumerate(doc_specs)
        ],
    )
    trained_model = train_toxicity_model(
        docs_df,
        create_test_df(
            spark,
            [(doc_id, spec[2]) for doc_id, spec in enumerate(doc_specs)],
            LABELS_SCHEMA,
        ),
    )
    unseen_rows = [
        (1, make_text(50, 3)),
        (1, make_text(5_000, 250)),
        (0, make_text(5, 1)),
        (0, make_text(100, 1)),
        (0, make_text(5_000, 8)),
    ]
    assert (
        as_tuples(
            remove_toxic(create_test_df(spark, unseen_rows), trained_model).select(
                "doc_id"
            )
        )
        == [(0,)] * 3
    )


def test_untrained_model_keeps_all_documents(spark):
    untrained_model = train_toxicity_model(
        create_test_df(spark, []), create_test_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        remove_toxic(
            create_test_df(spark, enumerate([*EDGE_CASE_TEXTS, "1d10t"])),
            untrained_model,
        ).count()
        == len(EDGE_CASE_TEXTS) + 1
    )
