"""Tests for WARC parsing and revisit resolution. All records here are synthetic."""

import gzip
import random

from offermill.llm.revisits import resolve_revisits
from offermill.llm.urls import canonical_url
from offermill.llm.warc import parse_archives, read_warc
from offermill.session import create_small_dataframe
from tests.support import assert_same_rows, spark_setting

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
ARCHIVES_SCHEMA = "archive string, content binary"


def record(
    record_type: str, record_id: str, url: str, seconds: int, block: bytes, *fields: str
) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2024-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def response(
    record_id, url, seconds, headers=(), body=None, status=200, fields=()
) -> bytes:
    header_bytes = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode()
    block = header_bytes + (record_id.encode() if body is None else body)
    return record("response", record_id, url, seconds, block, *fields)


def revisit(record_id, url, seconds, headers=(), fields=()) -> bytes:
    header_bytes = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return record(
        "revisit",
        record_id,
        url,
        seconds,
        header_bytes if headers else b"",
        NOT_MODIFIED_HEADER,
        *fields,
    )


def resolved(spark, records: list[bytes], copies: int = 1):
    archives_df = create_small_dataframe(
        spark, [("a.warc", b"".join(records))] * copies, ARCHIVES_SCHEMA
    )
    return resolve_revisits(
        parse_archives(archives_df).selectExpr("*", "1 AS place", "2 AS salt")
    )


def test_urls_are_canonicalised(spark):
    expected = {
        "HTTP://User@Example.COM.:80": "http://example.com/",
        "<https://example.com:443/a/./b/../C?z=1&utm_source=x&a=2#top>": (
            "https://example.com/a/C?a=2&z=1"
        ),
        "https://example.com:80/../a/b/..?": "https://example.com:80/a/",
        "http://example.com:8080/a//b/": "http://example.com:8080/a//b/",
        "http://a/x/%2e%2E/%7e%41%2f%c3%a9%2541%?%7A=%26&b=%4": (
            "http://a/~A%2F%C3%A9%2541%?b=%4&z=%26"
        ),
        " not a url ": "not a url",
        None: None,
    }
    urls_df = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_plain_and_gzipped_files_return_same_records(spark, tmp_path):
    body = b"\x00\xff\r\n\r\nWARC/1.1\r\n" * 200_000
    records = [
        response("r", "http://a/", 1, ["X-Long: one", "\ttwo"], body),
        revisit("v", "u", 2),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "zipped.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    result_df = read_warc(spark, str(tmp_path)).select(
        "offset", "status", "headers", "payload"
    )
    expected = [
        (0, 200, [("X-Long", "one two")], body),
        (len(records[0]), None, [], b""),
    ]
    assert_same_rows(result_df, expected * 2)


def test_malformed_records_are_reported_and_parsing_continues(spark):
    # Deliberately corrupted archives.
    valid_record = response("r", "http://a/", 1)
    contents = {
        "null": None,
        "empty": b"",
        "junk first": b"junk\nmore junk\n" + valid_record,
        "no length": b"WARC/1.1\r\nWARC-Type: response\r\n\r\nbody\r\n" + valid_record,
        "cut off": valid_record + valid_record[:-10],
        "cut zip": gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
    }
    result_df = parse_archives(
        create_small_dataframe(spark, list(contents.items()), ARCHIVES_SCHEMA)
    )
    expected = [
        (name, record_type)
        for name in list(contents)[2:]
        for record_type in ("malformed", "response")
    ]
    assert_same_rows(result_df.select("archive", "record_type"), expected)


def test_revisit_resolves_to_latest_prior_full_response_when_validators_match(spark):
    url = "http://a.example/p"
    last_modified = "Last-Modified: Mon"
    records = [
        revisit("too early", url, 10, ['ETag: "1"']),
        response("old", url, 10, ['ETag: "1"', last_modified]),
        revisit("weak tag", "HTTP://A.example:80/p#x", 11, ['etag: W/"1"']),
        response("error", url, 12, status=500),
        response("partial", url, 13, fields=["WARC-Truncated: length"]),
        revisit("by date", url, 14, [last_modified]),
        revisit("bare", url, 15),
        revisit("by reference", url, 16, fields=["WARC-Refers-To: old"]),
        response("tied", url, 20, ['ETag: "2"']),
        response(
            "new",
            url,
            20,
            ['ETag: "2"', last_modified],
            fields=["WARC-Payload-Digest: sha1:A"],
        ),
        revisit("stale tag", url, 21, ['ETag: "1"', last_modified]),
        revisit("current", url, 22, ['ETag: "2"']),
        revisit("other bytes", url, 23, ['ETag: "2"'], ["WARC-Payload-Digest: sha1:B"]),
        revisit("undated", url, 9_999, ['ETag: "2"']),
        revisit("elsewhere", url + "2", 24, ['ETag: "2"']),
    ]
    result_df = resolved(spark, records, copies=2)
    assert_same_rows(
        result_df.select("record_id", "resolution", "original_id", "payload"),
        [
            ("too early", "no_earlier_response", None, None),
            ("weak tag", "resolved", "old", b"old"),
            ("by date", "resolved", "old", b"old"),
            ("bare", "no_validator", "old", None),
            ("by reference", "resolved", "old", b"old"),
            ("stale tag", "validator_mismatch", "new", None),
            ("current", "resolved", "new", b"new"),
            ("other bytes", "validator_mismatch", "new", None),
            ("undated", "no_earlier_response", None, None),
            ("elsewhere", "no_earlier_response", None, None),
        ],
    )


def test_only_permitted_headers_are_updated(spark):
    stored_headers = [
        "Content-Length: 1",
        "ETag: 1",
        "Vary: a",
        "Vary: b",
        "Server: s",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "ETag: 1",
        "vary: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
    ]
    result = resolved(
        spark,
        [response("r", "u", 1, stored_headers), revisit("v", "u", 2, revisit_headers)],
    ).first()
    merged_headers = [": ".join(header) for header in result.headers]
    assert merged_headers == [
        "Content-Length: 1",
        "Server: s",
        "X-Hop: old",
        "ETag: 1",
        "vary: c",
    ]


def test_skewed_url_across_range_partitions_matches_brute_force(spark):
    rng = random.Random(0)
    records = []
    latest_response_ids = {}
    expected = []
    for seconds in range(3_000):
        record_id = f"<{seconds}>"
        url = rng.choice(["http://hot/", f"http://{seconds % 40}/"])
        if rng.random() < (0.002 if url == "http://hot/" else 0.3):
            records.append(response(record_id, url, seconds))
            latest_response_ids[url] = record_id
        else:
            records.append(revisit(record_id, url, seconds))
            expected.append((record_id, latest_response_ids.get(url)))
    rng.shuffle(records)
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        assert_same_rows(
            resolved(spark, records).select("record_id", "original_id"), expected
        )


def test_empty_archive_returns_no_rows(spark):
    assert resolved(spark, []).count() == 0
