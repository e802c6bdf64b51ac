"""Each pipeline stage removes exactly the test data it targets. The insults and the credential are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from capshare.llm.tokenizer import BYTE_BPE
from capshare.session import configured
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    long_text,
    generate_text,
    tokenizer,
)
from tests.support import assert_same_rows


def write_corpus(
    folder: Path,
    docs: list[tuple],
    toxicity_labels: dict[int, int],
    benchmark_items: list[str],
) -> pa.Table:
    ids, texts = (
        pa.array([row[i] for row in docs], dtype)
        for i, dtype in enumerate([pa.int64(), pa.string()])
    )
    null_columns = {
        name: pa.nulls(len(docs), pa.string())
        for name in ["lang", "source", *CONFLICTING_COLUMNS]
    }
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": pa.nulls(len(docs), pa.int64()),
            **null_columns,
        },
        "labels": {
            "doc_id": pa.array(toxicity_labels, pa.int64()),
            "toxic": pa.array(toxicity_labels.values(), pa.int32()),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return pa.table(tables["documents"])


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["with broadcasts", "without"]
)
def test_each_stage_produces_expected_output(spark, tmp_path, broadcast_limit):
    rng = random.Random(0)
    benchmark_item = generate_text(rng, 30)
    secret = "c41f09be77a2d5306e8b"
    clean = list(
        enumerate([*(generate_text(rng, 120) for _ in range(150)), *EDGE_CASE_TEXTS])
    )
    clean += [
        (None, "a text without an id"),
        (500, f"log in with password={secret} please"),
    ]
    clean += [(501, f"{long_text()} password={secret}")]
    toxic = [
        (doc_id, f"{generate_text(rng, 50)} {'idiot' if doc_id < 230 else '1 d 1 0 t'}")
        for doc_id in range(200, 232)
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1].upper()),
        (301, apply_random_edits(rng, clean[2][1], 2)),
    ]
    contaminated = [
        (400, f"{generate_text(rng, 90)} {benchmark_item}"),
        (401, f"{apply_random_edits(rng, benchmark_item, 4)} {generate_text(rng, 90)}"),
        (None, benchmark_item),
    ]
    labels = {doc_id: int(doc_id >= 200) for doc_id in [*range(100), *range(200, 225)]}
    input_table = write_corpus(
        tmp_path, clean + toxic + duplicates + contaminated, labels, [benchmark_item]
    )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    redacted = [
        (doc_id, text and text.replace(secret, "[SECRET]")) for doc_id, text in clean
    ]
    for (stage_name, _), expected in zip(
        corpus_pipeline.STAGES,
        [clean + duplicates + contaminated, clean + contaminated, clean, redacted],
    ):
        output_table = pq.read_table(tmp_path / "out" / stage_name)
        assert (output_table.schema.names, output_table.schema.types) == (
            input_table.schema.names,
            input_table.schema.types,
        )
        assert_same_rows(output_table.select(["doc_id", "text"]), expected)
    encoded = tokenizer(BYTE_BPE).encode_batch([text or "" for _, text in redacted])
    token_counts = [
        (doc_id, len(encoding.ids) + 1)
        for (doc_id, _), encoding in zip(redacted, encoded)
    ]
    assert_same_rows(pieces_df.groupBy("doc_id").sum("length"), token_counts)


def test_empty_input_returns_empty_output(spark, tmp_path):
    write_corpus(tmp_path, [], {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
