"""Test that processing a text slice stays within the worker memory budget and that workers release memory."""

from __future__ import annotations

import random
import sys
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from capshare.llm import budget, deobfuscation, quality, shingles, toxicity
from capshare.llm.arrays import text_slices
from capshare.llm.budget import (
    BATCH_BYTES,
    DEFAULT_EXPANSION,
    WORKER_BYTES,
    release_memory,
    map_batches,
    slice_bytes,
)
from tests.llm.corpus import WORDS, generate_text

MODEL = toxicity.ToxicityModel(
    characters=np.random.default_rng(0).integers(200, size=1 << 20, dtype=np.int16),
    cues=(CUES := np.unique(toxicity._hash_word_features(pa.array(WORDS[:20])))),
    weights=np.ones(len(CUES)),
    background=0.1,
)
STEPS = {
    "character n-grams": (
        deobfuscation.EXPANSION,
        lambda batch: list(deobfuscation._count_ngrams([batch])),
    ),
    "cue counts": (toxicity._FEATURE_EXPANSION, toxicity._count_features),
    "toxicity scores": (
        deobfuscation.EXPANSION,
        lambda batch: toxicity._score_texts(batch["text"], MODEL),
    ),
    "passages": (DEFAULT_EXPANSION, quality._featurize_bags),
    "shingles": (
        shingles.EXPANSION,
        lambda batch: shingles.shingle_sets(batch["text"], 5),
    ),
}
# Keep pools alive: Arrow buffers reference the pool that allocated them, so it must outlive them.
MEMORY_POOLS = []


@pytest.fixture(scope="module", params=["prose", "no word twice"])
def batch(request) -> pa.RecordBatch:
    rng = random.Random(0)
    if request.param == "prose":
        texts = [generate_text(rng, 300) for _ in range(2_200)]
    else:
        letters = np.random.default_rng(0).integers(
            ord("a"), ord("z"), (2_200, 2_000), np.uint8
        )
        letters[:, ::8] = ord(" ")
        texts = [row.tobytes().decode() for row in letters]
    return pa.record_batch(
        {"luck": range(len(texts)), "label": [True] * len(texts), "text": texts}
    )


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Run `func` and return its peak Python and NumPy memory usage plus its peak Arrow memory usage."""
    original_pool = pa.default_memory_pool()
    MEMORY_POOLS.append(pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(MEMORY_POOLS[-1])
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] + MEMORY_POOLS[-1].max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)


@pytest.mark.parametrize("step", STEPS)
def test_full_slice_stays_within_memory_budget(batch, step):
    expansion, func = STEPS[step]
    full_slice = next(text_slices([batch], slice_bytes(expansion)))
    assert (
        len(full_slice) < len(batch)
        and measure_peak_bytes(lambda: func(full_slice)) <= WORKER_BYTES
    )


def test_map_batches_limits_batch_size(spark):
    def measure_batch_sizes(batches):
        return (
            pa.record_batch({"size": [record_batch.nbytes]}) for record_batch in batches
        )

    texts_df = spark.range(0, 3_000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    assert (
        max(map_batches(texts_df, measure_batch_sizes, "size long").collect()).size
        < 1.1 * BATCH_BYTES
    )


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the size of the process from /proc"
)
def test_releases_memory_only_above_rss_threshold(monkeypatch):
    monkeypatch.setattr(budget, "RESTING_BYTES", 0)
    release_memory()
    baseline_rss = budget.get_anonymous_rss_bytes()
    arrays = [(np.ones(8_000), pa.repeat(1.0, 8_000)) for _ in range(1_000)]
    # Fragment the heap so the allocator cannot return freed memory to the OS without an explicit release.
    arrays = arrays[::50]
    for headroom, should_release in [(256 << 20, False), (32 << 20, True)]:
        monkeypatch.setattr(budget, "RESTING_BYTES", baseline_rss + headroom)
        release_memory()
        assert (
            budget.get_anonymous_rss_bytes() - baseline_rss < 32 << 20
        ) == should_release
