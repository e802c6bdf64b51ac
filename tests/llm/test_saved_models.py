"""Saved models round-trip exactly and give consistent results on later batches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from capshare.cli import main
from capshare.llm.__main__ import JOBS
from capshare.llm.quality import good_documents, rejection_reasons
from capshare.llm.saved_models import load_model, save_model
from capshare.llm.toxicity import ToxicityModel
from capshare.llm.vector_codes import (
    Codebooks,
    QuantizationConfig,
    compressed_embeddings,
)
from capshare.sources.tables import InputError
from tests.llm.corpus import DOCS_SCHEMA, create_test_df, generate_text
from tests.support import as_tuples, assert_same_rows

SCHEMAS = {
    "documents": DOCS_SCHEMA,
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<double>",
}


def write_input_tables(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        create_test_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_load_model_returns_last_complete_save_and_rejects_wrong_type(spark, tmp_path):
    # Simulate an interrupted save with a dummy part file that is deliberately not valid Parquet.
    (tmp_path / "_temporary/9").mkdir(parents=True)
    (tmp_path / "_temporary/9/part-0.parquet").write_text("half written")
    assert load_model(spark, ToxicityModel, str(tmp_path)) is None

    model = ToxicityModel(
        np.arange(6, dtype=np.int16),
        np.array([2**64 - 1], np.uint64),
        np.empty((0, 3)),
        1 / 3,
    )
    for version in (model._replace(background=0.5), model):
        save_model(spark, version, str(tmp_path))
    for loaded, saved in zip(load_model(spark, ToxicityModel, str(tmp_path)), model):
        np.testing.assert_array_equal(loaded, saved, strict=True)
    with pytest.raises(InputError, match="other than Codebooks"):
        load_model(spark, Codebooks, str(tmp_path))


def test_later_batch_reuses_codebooks_from_first_non_empty_batch(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(200, 8)).tolist()))
    settings = {
        "model_dir": f"{tmp_path}/codebooks",
        "shape": QuantizationConfig(rounds=1),
    }
    empty_codes, first_codes, later_codes = (
        as_tuples(
            compressed_embeddings(
                spark,
                write_input_tables(spark, tmp_path / name, embeddings=batch),
                **settings,
            )
        )
        for name, batch in {
            "empty": [],
            "first": rows,
            "later": [*rows[150:], (200, None)],
        }.items()
    )
    assert not empty_codes and len(first_codes) == 200
    assert_same_rows(later_codes, [row for row in first_codes if row[0] >= 150])


def test_saved_quality_model_filters_unlabelled_batch_and_explains_rejections(
    spark, tmp_path
):
    # The low-quality text is synthetic.
    rng, noise, model_dir = random.Random(0), "#!* " * 150, f"{tmp_path}/model"
    docs = [
        (
            doc_id,
            f"{generate_text(rng, 200)} {'' if doc_id % 2 else noise}{generate_text(rng, 100)}",
        )
        for doc_id in range(120)
    ]
    single_class_dir = write_input_tables(
        spark, tmp_path / "one-sided", documents=docs[:2], labels=[(1, 1)]
    )
    with pytest.raises(InputError, match="both good and bad"):
        good_documents(spark, single_class_dir, model_dir=model_dir)
    first_batch_dir = write_input_tables(
        spark,
        tmp_path / "first",
        documents=docs[:100],
        labels=[(doc_id, doc_id % 2) for doc_id in range(100)],
    )
    assert (
        main(
            [
                "good_documents",
                "--input",
                first_batch_dir,
                "--model-dir",
                model_dir,
                "--show",
                "0",
            ],
            JOBS,
        )
        == 0
    )

    later_batch_dir = write_input_tables(
        spark, tmp_path / "later", documents=docs[100:]
    )
    assert_same_rows(
        good_documents(spark, later_batch_dir, model_dir=model_dir).select(
            "doc_id", "text"
        ),
        docs[101::2],
    )
    reasons = sorted(
        as_tuples(rejection_reasons(spark, later_batch_dir, model_dir=model_dir))
    )
    assert [doc_id for doc_id, *_ in reasons] == list(range(100, 120, 2))
    assert all(
        "#!*" in passage and passage in docs[doc_id][1]
        for doc_id, _, _, passage in reasons
    )
