"""Test lossless round trips through WARC archives and their index. All pages are synthetic."""

import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from sparklane.llm import queries, queries_sql
from sparklane.llm.warc import archive, index
from sparklane.llm.warc.records import Capture, format_record, parse_record
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_sample_table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import make_dataframe

PAGE_SCHEMA = "page_id bigint, url string, html string"
METADATA_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

ROWS = [
    (n, f"https://site{n % 3}.test/odd/{n}", text)
    for n, text in enumerate(EDGE_CASE_TEXTS)
]
ROWS += [
    (100 + n, "http://hot.test/", "é" * 500 if n % 2 else "x" * 999) for n in range(60)
]
ROWS += [
    (200, None, "WARC/1.1\r\n\r\n"),
    (201, "no url\r\nat: all 🙂", "a"),
    (202, "", "b"),
    (None, None, "é" * 500),
]
ROWS += [ROWS[4], ROWS[13]]


def expected_record_metadata(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    for page_id, payload in payloads:
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if len(payload) >= 1000 and page_id != max_id_by_payload[payload]
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("an archive")
    pages_df = with_conflicting_columns(make_dataframe(spark, ROWS, PAGE_SCHEMA))
    captures_df = archive.write_archive(
        pages_df, str(path), datetime(2024, 5, 6, tzinfo=UTC), file_bytes=5000
    )
    index.build_index(captures_df, f"{path}/index", block_lines=4)
    return path


def test_all_pages_round_trip_through_index(spark, folder, no_broadcast):
    records_df = archive.read_records(
        index.find_urls(make_dataframe(spark, ROWS, PAGE_SCHEMA), f"{folder}/index")
    )
    assert_rows(records_df.select(*METADATA_COLUMNS), expected_record_metadata(ROWS))
    restored_df = archive.restore_payloads(records_df).select("page_id", "payload")
    assert_rows(
        restored_df, [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    )


def test_files_parse_sequentially_as_valid_warc(folder):
    headers = []
    for file in folder.glob("warc/*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(ROWS) and {
        header["WARC-Date"] for header in headers
    } == {"2024-05-06T00:00:00Z"}
    assert (
        set()
        < {
            header["WARC-Refers-To"]
            for header in headers
            if header["WARC-Type"] == "revisit"
        }
        <= response_ids
    )


def test_scanned_record_locations_match_manifest(spark, folder):
    scanned_df = archive.scan_captures(spark, f"{folder}/warc")
    manifest_df = archive.read_captures(spark, str(folder))
    assert collect_sorted_rows(
        scanned_df, "page_id", "offset", "length"
    ) == collect_sorted_rows(manifest_df, "page_id", "offset", "length")


def test_indexes_and_reads_external_archive(spark, tmp_path):
    def make_record(record_type, block):
        header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: http://a.test/\r\ncontent-length: {len(block)}"
        return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    response = make_record(
        "response", b"HTTP/1.0 200 OK\r\nServer: \xe9\r\n\r\nbody\r\n\r\nmore"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        make_record("request", b"GET / HTTP/1.0\r\n\r\n") + response
    )
    index.build_index(archive.scan_captures(spark, str(tmp_path)), f"{tmp_path}/index")
    records_df = archive.read_records(
        index.find_urls(
            make_dataframe(spark, [("a.test",)], "url string"), f"{tmp_path}/index"
        )
    )
    assert collect_sorted_rows(records_df, "page_id", "target_uri", "payload") == [
        (None, "http://a.test/", b"body\r\n\r\nmore")
    ]


def test_lookups_by_url_and_by_prefix(spark, folder):
    def find_page_ids(lookup_fn, *urls):
        return [
            page_id
            for (page_id,) in collect_sorted_rows(
                lookup_fn(
                    make_dataframe(spark, zip(urls), "url string"), f"{folder}/index"
                ),
                "page_id",
            )
        ]

    assert find_page_ids(
        index.find_urls,
        "HTTP://www.site1.test:80/odd/1#top",
        "http://a.aa/",
        "http://z.zz/",
    ) == [1]
    assert find_page_ids(index.find_urls, "hot.test", "https://hot.test/") == list(
        range(100, 160)
    )
    assert find_page_ids(index.find_prefixes, "site1.test/odd/1", "site0.test") == [
        0,
        1,
        3,
        6,
        9,
        10,
        12,
        13,
        13,
        15,
    ]


def test_point_lookup_selects_one_block(spark, folder):
    shards = collect_sorted_rows(spark.read.parquet(f"{folder}/index/shards"))
    key = "test,site2)/odd/5"
    assert len(list(index._search_directory(shards, [(key, key)]))) == 1
    assert len(list(index._search_directory(shards, [("", "~")]))) >= len(ROWS) / 4


def test_url_key_normalizes_to_surt(spark):
    expected_keys = {
        "https://www.Example.com/a?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user@blog.example.org:8080": "org,example,blog:8080)/",
        "example.net.:443?q": "net,example)/?q",
    }
    assert_rows(
        make_dataframe(spark, zip(expected_keys), "url string").select(
            "url", index.url_key(F.col("url"))
        ),
        expected_keys.items(),
    )


def test_corrupted_payload_fails_digest_check():
    # The record is intentionally corrupted.
    with pytest.raises(ValueError, match="digest"):
        parse_record(
            format_record(Capture(1, "u"), b"right", "2024-05-06T00:00:00Z").replace(
                b"right", b"wrong"
            )
        )


def test_empty_input(spark, tmp_path):
    index.build_index(
        archive.write_archive(make_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)),
        f"{tmp_path}/index",
    )
    assert (
        archive.read_records(
            index.find_urls(
                make_dataframe(spark, ROWS[:2], PAGE_SCHEMA), f"{tmp_path}/index"
            )
        ).collect()
        == []
    )


def test_query_matches_reference(spark, sample_dir, no_broadcast):
    expected = query_sample_table(sample_dir, "pages", queries_sql.ARCHIVED_PAGES)
    assert_rows(queries.archived_pages(spark, sample_dir), expected)
