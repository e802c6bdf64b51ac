"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "It's  two\n\nlines,\x0bisn't it?!  ",
    "e\u0301 \u0301É İstanbul ΟΔΟΣ ß\u00a0\u2028 \u3000 \x85 \x1c",
    "日本語 の 文 😀😀 \U000e0041 \x00",
    "a<|endoftext|> b  <|endoftext|>\n<|startoftext|> <|ENDOFTEXT|>.",
    "~ ^ ~  ^~ ^ 12,345.67 don't 'll",
    "z" * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row term head totals label luck group score spans start end size tile copies part digest".split()
CONFLICTING_COLUMNS += (
    "text_hash item draws kept code error cell query _address _metadata".split()
)


def create_test_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that collide with internal column names."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    table = pa.Table.from_struct_array(pa.array(list(map(tuple, rows)), struct_type))
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in table.column_names
    }
    return spark.createDataFrame(table).repartition(2).withColumns(extra_columns)


def vocabulary(syllables: str, seed: int = 0, size: int = 2_000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(size)
    ]


WORDS = vocabulary("ba ko mi ren sul ta ve dor an el ish pu")


def generate_text(
    rng: random.Random, num_words: int, vocab: Sequence[str] = WORDS
) -> str:
    return " ".join(rng.choices(vocab, k=num_words))


@cache
def long_text() -> str:
    """Return over 5 MB of multiline text, which exceeds every operator's slice size."""
    rng = random.Random("long")
    return ".\n".join(generate_text(rng, 1_000) for _ in range(700))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(
            ["", rng.choice(WORDS), f"{words[i]} {rng.choice(WORDS)}"]
        )
    return " ".join(words)


def tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
