"""The quality model attends to the passages that determine a document's label. The low-quality text is synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from capshare.llm import quality as quality_module
from capshare.llm.attention import AttentionNetwork, TrainingConfig
from capshare.llm.passages import PASSAGE_BYTES, split_passages, extract_features
from capshare.llm.quality import (
    filter_by_quality,
    compute_passage_attention,
    quality,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, long_text, generate_text
from tests.support import as_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_text(rng, 70).split()
    return rng.choice(
        ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 100)]
    )


def generate_document(rng: random.Random, is_good: bool) -> str:
    """Generate a document that contains a single low-quality span unless ``is_good`` is true."""
    prefix, suffix = (generate_text(rng, rng.randint(0, 500)) for _ in range(2))
    return f"{prefix} {generate_text(rng, 70) if is_good else generate_low_quality_text(rng)} {suffix}"


def reference_score(text: str | None, network: AttentionNetwork) -> float:
    encodings, weights = [], []
    for passage in split_passages(pa.array([text], pa.string()))[0].to_pylist():
        encoding = np.tanh(
            extract_features(pa.array([passage]))[0] @ network.encoder
            + network.encoder_bias
        )
        gated = np.tanh(encoding @ network.content) / (
            1 + np.exp(-encoding @ network.gate)
        )
        encodings = [*encodings, encoding]
        weights = [*weights, math.exp(gated @ network.focus)]
    logit = (
        np.average(encodings, axis=0, weights=weights) @ network.scorer
        + network.scorer_bias.item()
    )
    return 1 / (1 + math.exp(-logit))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    docs = [(doc_id, generate_document(rng, doc_id % 4 > 0)) for doc_id in range(400)]
    docs += [
        docs[0],
        (1, None),
        (None, "no id"),
        (400, long_text()),
        *enumerate(EDGE_CASE_TEXTS[:4], 2_000),
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (400, 1),
        (2_001, 1),
    ]
    labels += [(1, 0), (2, None), (None, 0), (9_999, 0)]
    return create_test_df(spark, docs), create_test_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(*labelled, schedule=TrainingConfig(steps=400))


@given(
    st.lists(
        st.tuples(st.text(max_size=5), st.integers(0, 700)), min_size=1, max_size=4
    )
)
def test_split_passages_is_lossless_and_respects_character_boundaries(repeat_specs):
    texts = [text * repeats for text, repeats in repeat_specs]
    passages, offsets = split_passages(pa.array(texts))
    passages = passages.to_pylist()
    assert [
        "".join(passages[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ] == texts
    assert (
        np.diff(offsets).min() >= 1
        and max(len(passage.encode()) for passage in passages) < 1.5 * PASSAGE_BYTES
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    network = AttentionNetwork(
        *(rng.normal(size=size) for size in [(5, 4), 4, (4, 3), (4, 3), 3, 4, 1])
    )
    instances = rng.normal(size=(9, 5))

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(
            np.abs(1 - labels - perturbed.score(perturbed.encode(instances), offsets))
        ).mean()

    for name, gradient in (
        network.gradient(instances, offsets, labels)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), 1e-4)


def test_filters_out_unseen_documents_with_one_low_quality_span(spark, model):
    rng = random.Random(1)
    docs_df = create_test_df(
        spark, [(i % 2, generate_document(rng, i % 2)) for i in range(200)]
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert as_tuples(filtered_df.groupBy("doc_id").count()) == [(1, 100)]


def test_scores_match_per_passage_reference(spark, model):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(generate_document(rng, i % 2) for i in range(10))] * 2
    scored_df = create_test_df(spark, [(None, text) for text in texts]).select(
        "text", quality("text", model)
    )
    assert len(actual := as_tuples(scored_df)) == len(texts)
    assert all(
        score == pytest.approx(reference_score(text, model), abs=1e-9)
        for text, score in actual
    )


def test_attention_peaks_on_low_quality_passage_at_end_of_long_text(spark, model):
    text = f"é {long_text()} {'#!* ' * 200}"
    passage_rows = sorted(
        as_tuples(
            compute_passage_attention(create_test_df(spark, [(1, text)]), model).drop(
                "doc_id"
            )
        )
    )
    starts, ends, attention, scores = map(np.array, zip(*passage_rows))
    assert [*starts, len(text)] == [0, *ends] and attention.sum() == pytest.approx(1)
    assert (
        "#!*" in text[starts[attention.argmax()] : ends[attention.argmax()]]
        and scores[attention.argmax()] < 0.1
    )


def test_training_sample_respects_limits_and_is_independent_of_partitioning(
    labelled, monkeypatch
):
    monkeypatch.setattr(
        quality_module,
        "fit_network",
        lambda instances, offsets, *_: (instances, offsets),
    )
    (docs_df, labels_df), limits = labelled, {
        "training_rows": 50,
        "training_passages": 300,
    }
    assert len(train_quality_model(docs_df, labels_df, training_rows=50)[1]) == 50 + 1
    instances, _ = train_quality_model(docs_df, labels_df, **limits)
    assert 270 < len(instances) <= 300
    assert np.array_equal(
        instances, train_quality_model(docs_df.repartition(5), labels_df, **limits)[0]
    )


def test_untrained_model_scores_one_half_and_threshold_is_inclusive(spark):
    untrained_model = train_quality_model(
        create_test_df(spark, []), create_test_df(spark, [], LABELS_SCHEMA)
    )
    docs_df = create_test_df(spark, enumerate(EDGE_CASE_TEXTS))
    assert filter_by_quality(docs_df, untrained_model, 0.5).count() == len(
        EDGE_CASE_TEXTS
    )
    assert filter_by_quality(docs_df, untrained_model, 0.500001).isEmpty()
    assert filter_by_quality(create_test_df(spark, []), untrained_model).isEmpty()
