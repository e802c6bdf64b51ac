"""Lossless round-trip tests for WARC archives. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
from bisect import bisect_left

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow.fs import FileSystem

from capshare.llm.capture_index import _find_covering_ranges, target_uri, url_key
from capshare.llm.task_files import to_arrow_uri
from capshare.llm.warc import read_prefixes, read_urls, write_archive
from capshare.session import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df
from tests.support import assert_same_rows, crash_before_commit

SCHEMA = "page_id long, url string, html string"
SURT_KEYS_BY_URL = {
    "https://www.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
    "http://me@blog.example.com.:8080": "com,example,blog:8080)/",
    "example.org/ü x\r\nWARC-Type: forged": "org,example)/ü%20xwarc-type:%20forged",
    "": "about:blank)/",
    None: "about:blank)/",
}
AT_LIMIT, BELOW_LIMIT = "é" * 500, "b" * 999
PAGES = [
    *(
        (
            page_id,
            f"https://site{page_id % 7}.example.net/{page_id}",
            f"<p>{page_id}</p>",
        )
        for page_id in range(40)
    ),
    *(
        (page_id, "https://example.com/hot", AT_LIMIT if page_id % 2 else BELOW_LIMIT)
        for page_id in range(40, 80)
    ),
    *zip(range(80, 90), [*SURT_KEYS_BY_URL, *SURT_KEYS_BY_URL], EDGE_CASE_TEXTS),
    (79, "https://example.com/hot", AT_LIMIT),
    (None, "https://example.com/no-id", AT_LIMIT),
    (
        -1,
        "https://example.com/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 150_000,
    ),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    revisit_ids = {page_id for page_id, _, html in pages if html == AT_LIMIT} - {
        79,
        None,
    }
    metadata = [
        ("revisit", 79) if page_id in revisit_ids else ("response", None)
        for page_id, *_ in pages
    ]
    return [
        (page_id, *fields, (html or "").encode())
        for (page_id, _, html), fields in zip(pages, metadata)
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("with space")
    multi_file_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with configured(spark, multi_file_conf):
        write_archive(
            create_test_df(spark, PAGES, SCHEMA),
            str(archive_dir),
            file_bytes=5_000,
            block_lines=4,
        )
    return archive_dir


def test_urls_are_canonicalized_to_surt_keys(spark):
    urls_df = create_test_df(spark, [(url,) for url in SURT_KEYS_BY_URL], "url string")
    assert_same_rows(
        urls_df.select("url", url_key(target_uri("url"))), SURT_KEYS_BY_URL.items()
    )


@given(
    st.lists(st.text("ab", max_size=4).map(str.encode)).map(sorted),
    st.text("ab", max_size=3).map(str.encode),
)
def test_prefix_search_covers_matching_blocks_with_minimal_overscan(keys, prefix):
    first_keys = keys[::3]
    matching = {i // 3 for i, key in enumerate(keys) if key.startswith(prefix)}
    covered = set(range(len(first_keys))[_find_covering_ranges(first_keys, prefix)])
    assert matching <= covered
    assert all(
        first_keys[block] == first_keys[bisect_left(first_keys, prefix) - 1]
        for block in covered - matching
    )


def test_url_lookup_returns_every_archived_page(spark, archive):
    urls_df = create_test_df(
        spark, [*PAGES, (0, "https://absent.example/", "")], SCHEMA
    )
    assert_same_rows(
        read_urls(urls_df, str(archive)).drop("url"), expected_records(PAGES)
    )


def test_prefix_lookup_returns_all_pages_for_host(spark, archive):
    actual_df = read_prefixes(
        create_test_df(spark, [("net,example,site3)",), (None,)], "prefix string"),
        str(archive),
    )
    assert_same_rows(
        actual_df.select("page_id", "url"), [page[:2] for page in PAGES[3:40:7]]
    )


def test_files_are_standard_gzip_with_well_formed_records(archive):
    files = list((archive / "warc").glob("*.warc.gz"))
    record_types = []
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(headers["Content-Length"]))
                assert (version, block[:15], stream.read(4)) == (
                    b"WARC/1.1\r\n",
                    b"HTTP/1.1 200 OK",
                    b"\r\n\r\n",
                )
                assert headers["WARC-Type"] == "response" or len(block) < 100
                record_types.append(headers["WARC-Type"])
    assert len(files) > 2 and sorted(record_types) == sorted(
        row[1] for row in expected_records(PAGES)
    )


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(create_test_df(spark, PAGES[:1], SCHEMA), str(archive))


def test_rerun_completes_archive_after_crash_before_commit(spark, tmp_path):
    pages_df = create_test_df(spark, PAGES[30:80], SCHEMA)
    with crash_before_commit():
        write_archive(pages_df, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no complete index"):
        read_urls(pages_df, str(tmp_path))
    write_archive(pages_df, str(tmp_path))
    assert_same_rows(
        read_urls(pages_df, str(tmp_path)).drop("url"), expected_records(PAGES[30:80])
    )


def test_archive_round_trips_through_viewfs_mount(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawls.link./mounted", tmp_path.as_uri()
    )
    pages_df = create_test_df(spark, PAGES[30:80], SCHEMA)
    archive_uri = "viewfs://crawls/mounted/new folder/archive"
    write_archive(pages_df, archive_uri)
    assert list(tmp_path.glob("new folder/archive/warc/*.warc.gz"))
    assert_same_rows(
        read_urls(pages_df, archive_uri).drop("url"), expected_records(PAGES[30:80])
    )


def test_arrow_uri_includes_s3_region_and_endpoint():
    hadoop_conf = {
        "fs.s3a.endpoint": "http://store.example:9000",
        "fs.s3a.bucket.crawls.endpoint.region": "eu-west-1",
    }
    uri = to_arrow_uri("s3a://crawls/2026/new%20folder", hadoop_conf.get)
    filesystem, path = FileSystem.from_uri(uri)
    assert (filesystem.type_name, filesystem.region, path) == (
        "s3",
        "eu-west-1",
        "crawls/2026/new folder",
    )
    assert uri.endswith("endpoint_override=store.example%3A9000&scheme=http")
    assert to_arrow_uri("s3a://other/2026", {}.get) == "s3://other/2026"
    assert (
        to_arrow_uri("hdfs://names:8020/crawls", hadoop_conf.get)
        == "hdfs://names:8020/crawls"
    )


def test_empty_archive_returns_no_records(spark, tmp_path):
    write_archive(create_test_df(spark, [], SCHEMA), str(tmp_path))
    assert read_urls(create_test_df(spark, PAGES[:1], SCHEMA), str(tmp_path)).isEmpty()
