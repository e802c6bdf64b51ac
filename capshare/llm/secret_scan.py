"""Detect credentials in text, and use corpus-wide frequency to distinguish live ones from examples.

A real credential belongs to one owner, whereas a documentation example appears under many. Candidates are therefore
matched by regex, and distinct repositories and owners are counted for each candidate's hash across the corpus.
Plaintext candidates never leave the task that found them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.arrays import text_slices
from capshare.llm.in_place import map_joined
from capshare.llm.tables import read_documents
from capshare.operators.joins import join_null_safe
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize

pickle_module_by_value(__name__)


class Detector(NamedTuple):
    """A regex whose capture group (or full match, if it has none) is a candidate of ``shortest`` or more characters."""

    kind: str
    pattern: str
    shortest: int = 0


# Always reported. The patterns here and below are valid for both Python and RE2.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
# Prone to false positives, so reported only when the corpus-wide check classifies the candidate as live.
LOOSE_DETECTORS = (
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|hf_|npm_)[\w-]{20,}",
    ),
    Detector("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Detector("bearer", r"\b(?:Bearer|Basic) +([A-Za-z0-9+/_.=-]{20,})"),
    Detector("url", r"://[^\s/:@]+:([^\s/@]{8,})@"),
    Detector("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})"),
)
DETECTORS = BASE_DETECTORS + LOOSE_DETECTORS

# Substrings that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}|0{8}|12345678",
    re.I,
)
# Minimum Shannon entropy, in bits per character. Values below it are too repetitive to be real secrets.
_MIN_ENTROPY = 2.0
# Must match Spark's xxhash64 seed, because findings are joined to documents on text hash as well as id.
_SPARK_HASH_SEED = 42

_CANDIDATE_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "text_hash": pa.uint64(),
        "detector": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "match_start": pa.int32(),
        "secret_hash": pa.binary(),
        "plausible": pa.bool_(),
    }
)


def find_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repo_column: str = "doc_id",
    owner_threshold: int = 3,
    repo_threshold: int = 5,
) -> DataFrame:
    """Return one row per finding, with ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end`` and ``verdict``.

    ``start`` and ``end`` are code point offsets of the value alone. ``match_start`` is the start of the full match,
    such as the name in an assignment. ``n_owners`` and ``n_repositories`` are distinct counts for the value across
    ``docs``. The verdict is ``example`` if both reach their thresholds, otherwise ``placeholder`` if the value does not
    look like a secret, otherwise ``live``.
    Matches of the same kind never overlap, but different kinds may. Null texts have no findings. A null owner,
    repository or id is treated as an ordinary value, and duplicate rows count once. Each text is scanned in full, using
    a few times its size in memory. Other columns are ignored, and an empty table has no findings.
    """
    texts = docs.select(
        "doc_id",
        F.xxhash64(owner_column).alias("owner"),
        F.xxhash64(owner_column, repo_column).alias("repository"),
        "text",
    )
    finding_keys = ["doc_id", "text_hash", "detector", "start", "end"]
    match_schema = "text_hash long, detector int, start int, end int, match_start int, secret_hash binary, plausible boolean"
    candidates = materialize(
        texts.mapInArrow(
            _find_candidates, f"{texts.drop('text').schema.toDDL()}, {match_schema}"
        )
    )
    secret_counts = candidates.groupBy("secret_hash").agg(
        F.count_distinct("owner").alias("n_owners"),
        F.count_distinct("repository").alias("n_repositories"),
    )
    is_widespread = (F.col("n_owners") >= owner_threshold) & (
        F.col("n_repositories") >= repo_threshold
    )
    classified = join_null_safe(
        candidates.drop("owner", "repository").distinct(),
        secret_counts,
        ["secret_hash"],
    ).select(
        *finding_keys,
        F.lit([detector.kind for detector in DETECTORS])[F.col("detector")].alias(
            "kind"
        ),
        "n_owners",
        "n_repositories",
        F.when(is_widespread, "example")
        .when(F.col("plausible"), "live")
        .otherwise("placeholder")
        .alias("verdict"),
        "match_start",
    )
    return classified.filter(f"detector < {len(BASE_DETECTORS)} OR verdict = 'live'")


def redact(
    docs: DataFrame,
    findings: DataFrame,
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Mask the findings in each ``text``, preserving all rows and columns. Overlapping findings share one mask.

    If ``length_column`` exists, it is updated to the new character count for each modified text.
    """
    join_keys = ["doc_id", "text_hash"]
    spans = materialize(
        findings.groupBy(join_keys).agg(
            F.expr("sort_array(collect_set(struct(start, end))) AS spans")
        )
    )

    def redact_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        has_findings = batch["spans"].is_valid()
        rows = pa.RecordBatch.from_struct_array(batch["row"])
        pairs = zip(
            rows["text"].filter(has_findings).to_pylist(),
            batch["spans"].filter(has_findings).to_pylist(),
        )
        redacted_texts = pa.array(
            [_mask_spans(*pair, mask) for pair in pairs], pa.string()
        )
        for name, values in (
            ("text", redacted_texts),
            (length_column, pc.utf8_length(redacted_texts)),
        ):
            if name in rows.column_names:
                updated_column = pc.replace_with_mask(
                    rows[name], has_findings, values.cast(rows[name].type)
                )
                rows = rows.set_column(
                    rows.column_names.index(name), name, updated_column
                )
        return rows

    hashed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    return map_joined(
        hashed_docs, spans, join_keys, "left", partial(map, redact_batch), docs.schema
    )


def summarise_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return finding counts for each row of ``docs``, with every finding listed in ``spans`` as ``kind:start:end``.

    A base detector's span is the full match, so an assignment includes its name; a loose detector's is the value only.
    Spans are sorted by start offset, then by detector order. ``base_sha256`` is the digest of the base detector spans,
    which depend only on the text, even when ids are duplicated or null.
    """
    join_keys = ["doc_id", "text_hash"]
    is_base = f"detector < {len(BASE_DETECTORS)}"
    adjusted_findings = findings.withColumn(
        "start", F.expr(f"if({is_base}, match_start, start)")
    )
    finding_expr = (
        "struct(start, detector, concat_ws(':', kind, start, end) AS span, verdict)"
    )
    findings_by_doc = adjusted_findings.groupBy(join_keys).agg(
        F.expr(f"sort_array(collect_list({finding_expr})) AS found")
    )
    hashed_docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    joined = join_null_safe(hashed_docs, findings_by_doc, join_keys).withColumn(
        "found", F.coalesce("found", F.array())
    )

    def filter_spans(condition: str) -> Column:
        return F.expr(f"filter(found, it -> it.{condition}).span")

    def count_findings(condition: str, name: str) -> Column:
        return F.size(filter_spans(condition)).cast("long").alias(f"n_{name}")

    return joined.select(
        "doc_id",
        *(
            count_findings(f"detector = {detector_idx}", detector.kind)
            for detector_idx, detector in enumerate(BASE_DETECTORS)
        ),
        F.sha2(F.array_join(filter_spans(is_base), ","), 256).alias("base_sha256"),
        F.array_join("found.span", ",").alias("spans"),
        *(
            count_findings(f"verdict = '{verdict}'", verdict)
            for verdict in ("live", "example")
        ),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, treating each document as a repository and its source as the owner."""
    docs = read_documents(spark, data_dir)
    return summarise_findings(docs, find_secrets(docs))


def is_likely_secret(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY and not _PLACEHOLDER_PATTERN.search(value)


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        matches = pa.RecordBatch.from_struct_array(
            pa.array(_iter_matches(batch["text"]), pa.struct(_CANDIDATE_SCHEMA))
        )
        rows = batch.drop_columns("text").take(matches["row"])
        columns = [
            *rows.columns,
            matches["text_hash"].view(pa.int64()),
            *matches.columns[2:],
        ]
        yield pa.record_batch(columns, [*rows.column_names, *matches.column_names[1:]])


def _iter_matches(texts: pa.Array) -> Iterator[tuple]:
    for detector_idx, detector in enumerate(DETECTORS):
        pattern = re.compile(detector.pattern, re.ASCII)
        # Pre-filter with RE2, which skips the many non-matching texts much faster than Python does.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, detector.pattern).fill_null(False)
        ):
            text = texts[row].as_py()
            text_hash = xxhash.xxh64_intdigest(text.encode(), _SPARK_HASH_SEED)
            for match in pattern.finditer(text):
                if len(value := match[pattern.groups]) >= detector.shortest:
                    digest = hashlib.sha256(value.encode()).digest()
                    yield row, text_hash, detector_idx, *match.span(
                        pattern.groups
                    ), match.start(), digest, is_likely_secret(value)


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    unmasked_parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            unmasked_parts.append(text[offset : span["start"]])
        offset = max(offset, span["end"])
    return mask.join([*unmasked_parts, text[offset:]])
