"""Build fill-in-the-middle examples, which train a left-to-right model to generate text between a prefix and a suffix.

A document is split into prefix, middle and suffix, and the middle is moved to the end, with a sentinel before each
piece (Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022). Both directions use a
piece table: the transformation splits and permutes descriptors, and restoring splits an example at its sentinels and
applies the inverse permutation. All random draws are derived from the seed and the id, so no shuffle is needed and
task retries produce the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.arrays import byte_lengths, from_bytes
from capshare.llm.budget import map_slices
from capshare.llm.piece_table import PieceTable
from capshare.llm.tables import read_corpus
from capshare.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Piece indices and their order in each form. The plain form uses empty sentinels.
_PREFIX, _MIDDLE, _SUFFIX, _PREFIX_MARK, _MIDDLE_MARK, _SUFFIX_MARK = range(6)
ARRANGEMENTS = {
    "plain": (_PREFIX_MARK, _PREFIX, _MIDDLE_MARK, _MIDDLE, _SUFFIX_MARK, _SUFFIX),
    "psm": (_PREFIX_MARK, _PREFIX, _SUFFIX_MARK, _SUFFIX, _MIDDLE_MARK, _MIDDLE),
    "spm": (_SUFFIX_MARK, _SUFFIX, _PREFIX_MARK, _PREFIX, _MIDDLE_MARK, _MIDDLE),
}
_PLAIN, _PSM, _SPM = range(len(ARRANGEMENTS))

_EXAMPLE_SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, text string"


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for converting documents to fill-in-the-middle examples.

    Attributes:
        seed: combined with the id, determines a document's split points and form; use a different seed per epoch.
        percent: the percentage of documents to rearrange.
        spm_percent: the percentage of rearranged documents that use suffix-prefix-middle order.
        prefix_sentinel: the string that marks the start of the prefix.
        middle_sentinel: the string that marks the start of the middle.
        suffix_sentinel: the string that marks the start of the suffix.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    prefix_sentinel: str = "<P>"
    middle_sentinel: str = "<M>"
    suffix_sentinel: str = "<S>"

    def __post_init__(self) -> None:
        has_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_nested or any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        ):
            raise ValueError("sentinels that can overlap would make examples ambiguous")

    @property
    def sentinels(self) -> tuple[str, str, str]:
        return self.prefix_sentinel, self.middle_sentinel, self.suffix_sentinel


def fill_in_middle(
    docs: DataFrame, recipe: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return one example per row, with its ``doc_id``, ``form``, rearranged ``text`` and that text's ``output_sha256``.

    The two split points fall on boundaries between the text's ``n`` units, where a unit is a run of ASCII letters or
    any other single character. ``prefix_chars`` and ``middle_chars`` count code points, and equal split points give an
    empty middle. A text that is empty or contains a sentinel stays ``plain``, with both counts null. A null text or id
    is treated as an empty string. Rows with the same id are each transformed using the same random draws. Texts of any
    length are processed in full, using about 10 times their size in memory. Other columns are ignored, and empty input
    gives an empty result.
    """
    digest = F.sha2(
        F.concat(
            F.lit(f"{recipe.seed}:"), F.nvl(F.col("doc_id").cast("string"), F.lit(""))
        ),
        256,
    )
    seeded_docs = docs.select(
        "doc_id", F.unhex(digest).alias("draws"), F.nvl("text", F.lit("")).alias("text")
    )
    return map_slices(
        seeded_docs,
        partial(_rearrange_batch, recipe=recipe),
        f"doc_id {seeded_docs.dtypes[0][1]}, {_EXAMPLE_SCHEMA}",
    )


def restore_documents(
    examples: DataFrame, recipe: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Restore each row's original ``text`` using only the rearranged text and its ``form``.

    The digest of the restored text is added as ``restored_sha256``. Both are null if the text or form is null, the form
    is unknown, or the text is missing the sentinels its form requires.
    """
    inputs = examples.drop("restored_sha256")
    schema_df = inputs.drop("text").withColumns(
        dict.fromkeys(["text", "restored_sha256"], F.lit(None).cast("string"))
    )
    return map_slices(
        inputs, partial(_restore_batch, sentinels=recipe.sentinels), schema_df.schema
    )


def infilling_examples(
    spark: SparkSession, data_dir: str, *, recipe: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Convert every document to a fill-in-the-middle example."""
    return fill_in_middle(read_corpus(spark, data_dir, "documents"), recipe)


def infilling_digests(
    spark: SparkSession, data_dir: str, *, recipe: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Build and restore each document's fill-in-the-middle example, returning its split points and both digests."""
    return restore_documents(
        infilling_examples(spark, data_dir, recipe=recipe), recipe
    ).drop("text")


def _rearrange_batch(batch: pa.RecordBatch, recipe: InfillingConfig) -> pa.RecordBatch:
    texts = batch["text"]
    draws = (
        from_bytes(batch["draws"], ">u4")[0].reshape(len(batch), -1).astype(np.int64)
    )
    num_units, byte_splits, char_splits = _choose_split_points(texts, draws[:, :2])
    forms = np.where(draws[:, 3] % 100 < recipe.spm_percent, _SPM, _PSM)
    has_sentinel = np.any(
        [pc.match_substring(texts, sentinel) for sentinel in recipe.sentinels], axis=0
    )
    forms[has_sentinel | (num_units == 0) | (draws[:, 2] % 100 >= recipe.percent)] = (
        _PLAIN
    )

    sizes = _sentinel_sizes(recipe.sentinels, forms)
    stops = sizes.cumsum(axis=1)
    pieces = (
        PieceTable.of(texts)
        .split(byte_splits)
        .append("".join(recipe.sentinels).encode(), stops - sizes, stops)
    )
    permuted = pieces.permute(_get_piece_orders(forms))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n": num_units,
            "form": pa.array(list(ARRANGEMENTS)).take(forms),
            "prefix_chars": pa.array(char_splits[:, 0], mask=forms == _PLAIN),
            "middle_chars": pa.array(
                char_splits[:, 1] - char_splits[:, 0], mask=forms == _PLAIN
            ),
            "output_sha256": permuted.digests(),
            "text": permuted.texts(),
        }
    )


def _restore_batch(batch: pa.RecordBatch, sentinels: tuple[str, ...]) -> pa.RecordBatch:
    texts = batch["text"]
    form_idx = pc.index_in(batch["form"], pa.array(list(ARRANGEMENTS)))
    forms = form_idx.fill_null(_PLAIN).to_numpy()
    orders = _get_piece_orders(forms)
    sizes = _sentinel_sizes(sentinels, forms)
    starts = np.column_stack(
        [pc.find_substring(texts, sentinel).fill_null(-1) for sentinel in sentinels]
    ) * (sizes > 0)
    sentinel_order = orders[:, ::2, None] - _PREFIX_MARK
    offsets = np.take_along_axis(
        np.stack([starts, starts + sizes], axis=2), sentinel_order, axis=1
    ).reshape(len(batch), -1)
    is_ordered = (offsets[:, 0] == 0) & (
        np.diff(offsets, append=byte_lengths(texts)[:, None]) >= 0
    ).all(axis=1)
    is_valid = is_ordered & np.asarray(pc.and_(form_idx.is_valid(), texts.is_valid()))

    pieces = (
        PieceTable.of(texts)
        .split(offsets[:, 1:] * is_valid[:, None])
        .unpermute(orders)
        .first(_PREFIX_MARK)
    )
    restored, digests = (
        pc.if_else(is_valid, column, None)
        for column in (pieces.texts(), pieces.digests())
    )
    return (
        batch.drop_columns("text")
        .append_column("text", restored)
        .append_column("restored_sha256", digests)
    )


def _get_piece_orders(forms: np.ndarray) -> np.ndarray:
    return np.array(list(ARRANGEMENTS.values()))[forms]


def _sentinel_sizes(sentinels: tuple[str, ...], forms: np.ndarray) -> np.ndarray:
    return np.outer(forms != _PLAIN, [len(sentinel.encode()) for sentinel in sentinels])


def _choose_split_points(
    texts: pa.Array, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's unit count and the sorted split points selected by ``draws``, in bytes and in code points."""
    data, offsets = from_bytes(texts, np.uint8)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_continuation = data & 0xC0 == 0x80
    is_unit_start = np.append(~is_continuation, True)
    is_unit_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_unit_start[offsets] = True
    unit_starts = np.flatnonzero(is_unit_start)
    first_unit_idx = np.searchsorted(unit_starts, offsets)
    num_units = np.diff(first_unit_idx)
    text_starts = offsets[:-1, None]
    splits = unit_starts[
        first_unit_idx[:-1, None] + np.sort(draws % (num_units[:, None] + 1), axis=1)
    ]
    continuation_idx = np.flatnonzero(is_continuation)
    return (
        num_units,
        splits - text_starts,
        splits
        - text_starts
        - (
            np.searchsorted(continuation_idx, splits)
            - np.searchsorted(continuation_idx, text_starts)
        ),
    )
