"""Format conversations as token ids with a loss mask.

A conversation is a list of segments, each either a template marker or a span of content. Content is tokenized per
segment, and markers are inserted as reserved ids after the tokenizer's vocabulary, so no token crosses a marker and
input text cannot inject one. Control strings inside content are also escaped with a backslash after their first
character, which keeps the formatted string as unambiguous as the ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from capshare.llm.arrays import (
    from_lists,
    list_bounds,
    prefix_sums,
    text_slices,
    to_lists,
)
from capshare.llm.records import map_records
from capshare.llm.tables import read_corpus
from capshare.llm.tokenizer import BYTE_BPE, Encoder, get_encoder, load_tokenizer
from capshare.operators.joins import semi_join, anti_join
from capshare.operators.ordering import with_running_total
from capshare.operators.reshape import collapse_copies, restore_copies, union_all
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize

pickle_module_by_value(__name__)

# Longer conversations are split into parts of about this size, so no row or task has to hold an entire one.
PART_BYTES = 1 << 20
_TURN_OVERHEAD_BYTES = 32
_PART_COLUMNS = ["conv_id", "part", "whole"]


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit turns. Each entry in ``roles`` is a role name with its opening and closing markers.

    Unlisted roles are written explicitly: the role name follows the first ``other`` marker and the text the second.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[ANSWER]", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    learnt_role: str = "assistant"
    # Whether the loss mask also covers the closing marker of a ``learnt_role`` turn.
    learn_end: bool = False

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        if "\\" in first_chars or any(
            len(marker) < 2 or {"\\", *first_chars} & set(marker[1:])
            for marker in self.markers
        ):
            raise ValueError(
                "a marker needs two characters, no backslash, and no marker's first character inside it"
            )
        if len(set(self.markers)) < len(self.markers):
            raise ValueError("the markers have to differ")

    @property
    def markers(self) -> tuple[str, ...]:
        """The control strings, in the order of their reserved ids."""
        return (
            self.begin,
            *(marker for _, *delimiters in self.roles for marker in delimiters),
            *self.other,
        )

    def escape(self, text: Column) -> Column:
        """Add a backslash to each control string, including any that already look escaped. Other text is unchanged."""
        return F.regexp_replace(text, self._openers(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._openers()})\\", "$1")

    def _openers(self) -> str:
        """Build a regex matching the first character of a control string, allowing backslashes before the rest."""
        suffixes = {
            first: [
                re.escape(marker[1:]) for marker in self.markers if marker[0] == first
            ]
            for first, *_ in self.markers
        }
        return "|".join(
            rf"{re.escape(first)}(?=\\*+(?:{'|'.join(rest)}))"
            for first, rest in suffixes.items()
        )


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str = BYTE_BPE,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the formatted ``text``, ``input_ids`` and ``loss_mask`` for each ``conv_id``.

    A conversation within ``part_bytes`` produces one row with ``whole`` set. A longer one is split at turn boundaries
    into rows ordered by ``part``. Turns are sorted by ``turn`` (nulls last), then by role and text, and duplicates are
    kept. A null role or text is treated as empty, and rows with a null id form one conversation. Other columns are
    ignored, and empty input gives an empty result. The tokenizer's own special tokens are encoded as plain text.
    """
    return union_all(
        _format_parts(parts, tokenizer_file, template)
        for parts in _split_into_parts(turns, part_bytes)
    )


def decode_conversations(
    formatted: DataFrame,
    tokenizer_file: str = BYTE_BPE,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode ``turns``, the loss texts (``learnt``) and ``formatted_chars`` using only each row's ids and mask.

    The decoded texts match the originals exactly if the tokenizer is lossless, as byte-level tokenizers are.
    """
    tokenizer = load_tokenizer(formatted.sparkSession, tokenizer_file)
    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    result_type = pa.struct(
        {
            "turns": pa.list_(turn_type),
            "learnt": pa.list_(pa.string()),
            "chars": pa.int64(),
        }
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = get_encoder(tokenizer)
            (ids, offsets), (mask, _) = from_lists(batch["input_ids"]), from_lists(
                batch["loss_mask"]
            )
            results = pa.array(
                (
                    _decode(ids[a:b], mask[a:b], encoder, template)
                    for a, b in pairwise(offsets)
                ),
                result_type,
            )
            yield batch.select(_PART_COLUMNS).append_column("read", results)

    def unescape_turn(turn: Column) -> Column:
        return F.struct(
            *(template.unescape(turn[name]).alias(name) for name in ("role", "text"))
        )

    schema = formatted.select(_PART_COLUMNS).schema.add(
        "read", from_arrow_type(result_type)
    )
    decoded = formatted.select(*_PART_COLUMNS, "input_ids", "loss_mask").mapInArrow(
        decode_batches, schema
    )
    return decoded.select(
        *_PART_COLUMNS,
        F.transform("read.turns", unescape_turn).alias("turns"),
        F.transform("read.learnt", template.unescape).alias("learnt"),
        F.col("read.chars").alias("formatted_chars"),
    )


def round_trip_digests(
    turns: DataFrame,
    tokenizer_file: str = BYTE_BPE,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format, decode and hash conversations, to audit that the training inputs and loss targets match the source.

    ``turns_sha256`` covers the role and the text of each of the ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` covers the ``loss_chars`` characters selected by the loss mask.
    """
    formatted = (
        _format_parts(parts, tokenizer_file, template)
        for parts in _split_into_parts(turns, part_bytes)
    )
    decoded = (
        decode_conversations(parts, tokenizer_file, template) for parts in formatted
    )
    transcript_expr = r"array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), '') AS said"
    audit_exprs = (
        "bigint(size(turns)) AS n_turns",
        transcript_expr,
        "array_join(learnt, '') AS learnt",
        "formatted_chars",
    )
    single_part, *multipart = (
        parts.selectExpr("conv_id", *audit_exprs, "part") for parts in decoded
    )
    digests = single_part.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(learnt)) AS loss_chars",
        "sha2(learnt, 256) AS loss_sha256",
        "formatted_chars",
    )
    # Per-part digests cannot be merged, so stream each conversation's parts through one hash in order.
    sorted_parts = (
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
        for parts in multipart
    )
    schema = digests.schema.toNullable().toDDL()
    return union_all(
        [
            digests,
            *(map_records(parts, _digest_parts, schema) for parts in sorted_parts),
        ]
    )


def chat_examples(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str = BYTE_BPE
) -> DataFrame:
    """Format all conversations as token ids with a loss mask over the assistant's responses."""
    return format_conversations(
        read_corpus(spark, data_dir, "conversations"), tokenizer_file
    )


def _split_into_parts(turns: DataFrame, part_bytes: int) -> Iterator[DataFrame]:
    """Assign each turn a part number. Yield the single-part conversations, then the oversized ones, if any."""
    turns = turns.selectExpr(
        "conv_id", "turn", "nvl(role, '') AS role", "nvl(text, '') AS text"
    )
    turn_bytes = F.octet_length("role") + F.octet_length("text") + _TURN_OVERHEAD_BYTES
    oversized = materialize(
        turns.groupBy("conv_id")
        .agg(F.sum(turn_bytes).alias("size"))
        .where(F.col("size") > part_bytes)
    )
    yield anti_join(turns, oversized, "conv_id").selectExpr(
        "*", "0L AS part", "true AS whole"
    )
    if not oversized.isEmpty():
        numbered = restore_copies(
            collapse_copies(semi_join(turns, oversized, "conv_id"))
        ).withColumn("size", turn_bytes)
        with_offsets = with_running_total(
            numbered,
            ["conv_id"],
            [F.asc_nulls_last("turn"), "role", "text", "copy_no"],
            "size",
        )
        yield with_offsets.selectExpr(
            *turns.columns, f"before div {part_bytes} AS part", "false AS whole"
        )


def _format_parts(
    turns: DataFrame, tokenizer_file: str, template: ChatTemplate
) -> DataFrame:
    tokenizer = load_tokenizer(turns.sparkSession, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            encoder = get_encoder(tokenizer, special_strings_as_text=True)
            ids, mask = _assemble_ids_and_mask(batch["segments"], encoder)
            yield batch.drop_columns("segments").append_column(
                "input_ids", ids
            ).append_column("loss_mask", mask)

    turns = turns.withColumn(
        "segments", _build_turn_segments(template, F.col("role"), F.col("text"))
    )
    turn_segments = F.expr(
        "flatten(sort_array(collect_list(struct(turn IS NULL, turn, role, segments))).segments)"
    )
    bos_segment = F.slice(
        F.array(_build_marker_segment(template, template.begin)),
        1,
        (F.col("part") == 0).cast("int"),
    )
    segment_texts = F.transform(
        "segments",
        lambda seg: F.coalesce(
            seg["content"], F.lit(list(template.markers))[seg["marker"]]
        ),
    )
    parts = turns.groupBy(_PART_COLUMNS).agg(
        F.concat(bos_segment, turn_segments).alias("segments")
    )
    parts = parts.withColumn("text", F.array_join(segment_texts, ""))
    passthrough_ddl = parts.drop("segments").schema.toNullable().toDDL()
    return parts.mapInArrow(
        encode_batches,
        f"{passthrough_ddl}, input_ids array<int>, loss_mask array<boolean>",
    )


def _build_segment(
    marker_index: int | None, content: Column | None, is_target: Column | bool
) -> Column:
    fields = {
        "marker": F.lit(marker_index).cast("int"),
        "content": F.lit(content).cast("string"),
        "learnt": F.lit(is_target),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _build_marker_segment(
    template: ChatTemplate, marker: str, is_target: Column | bool = False
) -> Column:
    return _build_segment(template.markers.index(marker), None, is_target)


def _build_turn_segments(template: ChatTemplate, role: Column, text: Column) -> Column:
    is_target = role == template.learnt_role

    def wrap_content(opening: str, closing: str) -> list[Column]:
        content = _build_segment(None, template.escape(text), is_target)
        return [
            _build_marker_segment(template, opening),
            content,
            _build_marker_segment(template, closing, is_target & template.learn_end),
        ]

    role_header = _build_marker_segment(template, template.other[0]), _build_segment(
        None, template.escape(role), False
    )
    known_role_cases = (
        F.when(role == name, F.array(*wrap_content(*delimiters)))
        for name, *delimiters in template.roles
    )
    return F.coalesce(
        *known_role_cases, F.array(*role_header, *wrap_content(*template.other[1:]))
    )


def _assemble_ids_and_mask(
    segment_lists: pa.Array, encoder: Encoder
) -> tuple[pa.Array, pa.Array]:
    segments = segment_lists.flatten()
    ids, content_offsets = encoder.encode(segments.field("content"))
    is_marker = np.asarray(segments.field("marker").is_valid())
    ids = np.insert(
        ids,
        content_offsets[:-1][is_marker],
        encoder.size + segments.field("marker").drop_null().to_numpy(),
    )
    segment_offsets = prefix_sums(np.diff(content_offsets) + is_marker)

    # Build the mask as the cumulative sum of a difference array: +1 where a target segment starts, -1 where it ends.
    is_target = np.asarray(segments.field("learnt"))
    deltas = np.zeros(len(ids) + 1, np.int8)
    np.add.at(deltas, segment_offsets[:-1][is_target], 1)
    np.subtract.at(deltas, segment_offsets[1:][is_target], 1)
    mask = np.cumsum(deltas[:-1], dtype=np.int8) > 0
    row_offsets = segment_offsets[list_bounds(segment_lists)]
    return to_lists(ids, row_offsets), to_lists(mask, row_offsets)


def _decode(
    ids: np.ndarray, mask: np.ndarray, encoder: Encoder, template: ChatTemplate
) -> tuple[list, list, int]:
    markers = template.markers
    role_by_marker = {opening: role for role, opening, _ in template.roles}
    turns = []
    loss_texts = []
    num_chars = 0
    content = ""
    for start, stop in pairwise([*np.flatnonzero(ids >= encoder.size), len(ids)]):
        marker = markers[ids[start] - encoder.size]
        content_ids = ids[start + 1 : stop]
        content_mask = mask[start + 1 : stop]
        prev_content = content
        content = encoder.decode(content_ids)
        num_chars += len(marker) + len(content)
        if marker in role_by_marker or marker == template.other[1]:
            turns.append((role_by_marker.get(marker, prev_content), content))
        if content_mask.any():
            loss_texts.append(
                content
                if content_mask.all()
                else encoder.decode(content_ids[content_mask])
            )
    return turns, loss_texts, num_chars


def _digest_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = np.zeros(3, np.int64)
        for _, num_turns, transcript, loss_text, num_chars, *_ in conv_parts:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            totals += num_turns, len(loss_text), num_chars
        yield conv_id, totals[0], turns_hash.hexdigest(), totals[
            1
        ], loss_hash.hexdigest(), totals[2]
