"""Write pages to WARC 1.1 archives and read them back through the capture index.

Each record is a separate gzip member, so it can be fetched with one range read. Payloads are deduplicated: a shared
payload is stored once in a ``response`` record, and the other pages get ``revisit`` records that refer to it.

An archive folder holds the records under ``warc/`` and the index under ``index/``. The archive is complete once its
index is complete. Any file that the index does not reference is an orphan from a failed task or an interrupted run.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.llm.capture_index import (
    BLOCK_LINES,
    lookup_prefixes,
    find_manifest_path,
    target_uri,
    url_key,
    write_index,
)
from capshare.llm.in_place import map_joined
from capshare.llm.records import to_batch_mapper, map_records
from capshare.llm.tables import read_corpus, spread_and_materialize
from capshare.llm.task_files import GzipMemberReader, resolve_task_uri, new_member_file
from capshare.operators.joins import join_null_safe
from capshare.session import pickle_module_by_value
from capshare.sources.scratch import materialize, output_path, temporary_table

pickle_module_by_value(__name__)

# Smaller payloads are not deduplicated, since a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1_000
MAX_FILE_BYTES = 1 << 30

# Requested records are bucketed into byte ranges of this size, each read by a single task.
_RANGE_BYTES = 256 << 10
_LOCATION_SCHEMA = "filename string, offset long, length long"
_WRITTEN_RECORD_SCHEMA = f"page_id long, uri string, kept_id long, kept_uri string, digest string, {_LOCATION_SCHEMA}"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = MAX_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write and index one record per (``page_id``, ``url``, ``html``) row. Fail if ``folder`` already has an archive.

    Among duplicate payloads, the page with the highest id gets the response record. A null html is written as an empty
    payload, and a null URL as ``about:blank``. Duplicate rows each get a record, and a row with a null id is always a
    response. Other columns are ignored, and empty input produces an empty archive. All records are dated
    ``captured_at``, which defaults to now. Pages are never split across records. Rerunning an interrupted call
    completes the archive.
    """
    spark = pages.sparkSession
    if find_manifest_path(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds an archive")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_records,
        folder=resolve_task_uri(spark, f"{folder}/warc"),
        date=date,
        file_bytes=file_bytes,
    )

    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        target_uri("url").alias("uri"),
        F.expr("binary(nvl(html, '')) AS payload"),
    ).withColumn("digest", F.sha1("payload"))
    can_deduplicate = F.expr(
        f"length(payload) >= {min_revisit_bytes} AND page_id IS NOT NULL"
    )
    payloads = hashed_pages.filter(can_deduplicate).groupBy("digest")
    payloads = payloads.agg(
        F.expr("max(struct(page_id, uri)) AS kept"), F.count("*").alias("pages")
    )
    with temporary_table(
        payloads.filter("pages > 1").select("digest", "kept")
    ) as originals:
        written = map_joined(
            hashed_pages,
            originals,
            ["digest"],
            "left",
            to_batch_mapper(write, _WRITTEN_RECORD_SCHEMA),
            _WRITTEN_RECORD_SCHEMA,
        )
        with temporary_table(written) as captures:
            original_key = F.when(
                F.isnotnull("kept_id"), _capture_key("kept_uri", "kept_id")
            ).alias("original")
            fields = F.to_json(F.struct("filename", "offset", "length", original_key))
            entries = captures.select(
                _capture_key("uri", "page_id").alias("key"), fields.alias("fields")
            )
            write_index(entries, f"{folder}/index", block_lines)


def read_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Read each capture whose URL key matches that of any ``url``, exactly once. See ``read_prefixes``."""
    keys = (
        urls.select(target_uri("url").alias("uri"))
        .distinct()
        .select(url_key("uri").alias("key"))
    )
    return read_prefixes(keys.selectExpr("concat(key, ' ') AS prefix"), folder)


def read_prefixes(prefixes: DataFrame, folder: str) -> DataFrame:
    """Read the captures matching each ``prefix``.

    Use ``com,example)`` for a host, ``com,example,`` for its subdomains, or an empty prefix for all captures.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``. A revisit's payload is fetched from the
    response it refers to. The read fails if a payload does not match its recorded digest.
    """
    spark = prefixes.sparkSession

    def lookup_captures(query_prefixes: DataFrame) -> DataFrame:
        fields = F.from_json(
            F.split("line", " ", 3)[2], f"{_LOCATION_SCHEMA}, original string"
        ).alias("fields")
        return (
            lookup_prefixes(query_prefixes, f"{folder}/index")
            .select("prefix", fields)
            .select("prefix", "fields.*")
        )

    captures = materialize(lookup_captures(prefixes).drop("prefix"))
    revisits = captures.filter("original IS NOT NULL")
    # Duplicate input rows produce several responses with the same key, so keep one per key.
    responses = lookup_captures(revisits.selectExpr("original AS prefix")).filter(
        "original IS NULL"
    )
    responses = responses.groupBy("prefix").agg(
        F.expr("min(struct(filename, offset, length)) AS response")
    )
    locations = join_null_safe(revisits, responses, {"original": "prefix"})
    locations = locations.unionByName(
        captures.filter("original IS NULL"), allowMissingColumns=True
    ).drop("original")
    # Set the partition count explicitly so that AQE does not coalesce by the size of these rows, which hold no payloads.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = locations.repartition(
        num_partitions, "filename", F.expr(f"offset div {_RANGE_BYTES}")
    )
    ordered = ordered.sortWithinPartitions("filename", "offset")
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload binary"
    )
    return map_records(
        ordered,
        partial(_read_records, folder=resolve_task_uri(spark, f"{folder}/warc")),
        schema,
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back by URL, and return the size and digest of each payload."""
    pages = read_corpus(spark, data_dir, "pages")
    folder = output_path(spark, output_dir, "archive")
    write_archive(spread_and_materialize(pages, "page_id"), folder)
    return read_urls(pages, folder).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def format_record(
    page_id: int | None,
    uri: str,
    original_id: int | None,
    original_uri: str | None,
    digest: str,
    payload: bytes,
    date: str,
) -> bytes:
    """Serialise a response record, or a revisit record if the payload is stored under ``original_id``."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header + payload if original_id is None else http_header
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page_id,
    }
    if original_id is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original_id, original_uri, digest, date),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header.encode(), block)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and HTTP message body."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _capture_key(uri_col: str, page_id_col: str) -> Column:
    """Build the index key from the URL key and a capture identifier, each terminated by a space."""
    return F.concat(
        url_key(uri_col),
        F.lit(" "),
        F.concat_ws(":", page_id_col, F.substring("digest", 1, 16)),
        F.lit(" "),
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _with_originals(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each page with the id and URI of its original, or None for both if it is not a revisit."""
    for page_id, uri, payload, digest, original in rows:
        is_revisit = (
            original is not None
            and page_id is not None
            and page_id < original["page_id"]
        )
        yield page_id, uri, *(
            original.values() if is_revisit else (None, None)
        ), digest, payload


def _write_records(
    rows: Iterator[tuple], folder: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    pages = _with_originals(rows)
    for first_page in pages:
        with new_member_file(folder, ".warc.gz") as file:
            for page in chain([first_page], pages):
                offset, length = file.append(format_record(*page, date))
                yield *page[:-1], file.name, offset, length
                if offset + length >= file_bytes:
                    break


def _read_records(places: Iterator[tuple], folder: str) -> Iterator[tuple]:
    with closing(GzipMemberReader(folder)) as record_reader, closing(
        GzipMemberReader(folder)
    ) as response_reader:
        for *location, response_location in places:
            fields, payload = parse_record(record_reader.read(*location))
            if response_location:
                _, payload = parse_record(
                    response_reader.read(*response_location.values())
                )
            if (
                _format_digest(hashlib.sha1(payload).digest())
                != fields["WARC-Payload-Digest"]
            ):
                raise ValueError(
                    f"the payload of record {fields['WARC-Record-ID']} is missing or damaged"
                )
            page_id, refers_to = (
                fields.get(name) and int(fields[name])
                for name in ("Page-ID", "Refers-To-Page-ID")
            )
            yield page_id, fields["WARC-Target-URI"], fields[
                "WARC-Type"
            ], refers_to, payload
