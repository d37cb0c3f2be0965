"""Read plain or gzipped web archives (WARC, ISO 28500) into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.llm.row_streams import map_rows

MALFORMED = "malformed"

# Maps output columns to the WARC header fields they are read from.
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_RECORDS_SCHEMA = (
    f"archive string, offset long, {', '.join(f'{name} string' for name in _FIELDS)}, "
    "status int, headers array<struct<name: string, value: string>>, payload binary"
)
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,10}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the WARC files at ``path``. Each task loads one raw file at a time."""
    files = spark.read.format("binaryFile").load(path)
    return parse_archives(files.withColumnRenamed("path", "archive"))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the binary ``content`` of each ``archive`` into one row per record.

    A record is identified by ``archive`` and its uncompressed ``offset``. HTTP responses have a
    ``status``, ordered ``headers`` and the body as ``payload``; for other records, ``payload`` is
    the whole content block. Missing fields and unparseable dates are null. A corrupt section yields
    one ``malformed`` row, and parsing resumes at the next record. Null or empty content is skipped.
    """

    def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for archive, content in rows:
            yield from ((archive, *record) for record in _iter_records(content or b""))

    records = map_rows(
        archives.select("archive", "content"), parse_partition, _RECORDS_SCHEMA
    )
    return records.withColumn("captured_at", F.col("captured_at").try_cast("timestamp"))


def _iter_records(content: bytes) -> Iterator[tuple]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    offset, in_corrupt_section = 0, False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/") and (record := _read_record(stream)):
                in_corrupt_section = False
                yield offset, *record
            elif line.strip() and not in_corrupt_section:
                in_corrupt_section = True
                yield _malformed_record(offset)
            offset = stream.tell()
    except (OSError, EOFError, zlib.error):
        yield _malformed_record(offset)


def _malformed_record(offset: int) -> tuple:
    return offset, MALFORMED, *[None] * (len(_FIELDS) + 2)


def _read_record(stream: BinaryIO) -> tuple | None:
    raw_headers = b""
    while (line := stream.readline()).strip():
        raw_headers += line
    fields = {
        name.lower(): value
        for name, value in _parse_headers(raw_headers.decode(errors="replace"))
    }
    length = fields.get("content-length", "")
    if not _CONTENT_LENGTH_PATTERN.fullmatch(length) or len(
        block := stream.read(int(length))
    ) < int(length):
        return None
    return *map(fields.get, _FIELDS.values()), *_parse_http_response(block)


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]], bytes]:
    status_match = _STATUS_LINE_PATTERN.match(block)
    if status_match is None:
        return None, [], block
    head, *body = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
    return (
        int(status_match[1]),
        _parse_headers(head.decode("latin-1").partition("\n")[2]),
        b"".join(body),
    )


def _parse_headers(header_text: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in _HEADER_FOLD_PATTERN.sub(" ", header_text).split("\n")
    )
    return [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in lines if colon
    ]
