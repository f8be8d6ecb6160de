"""Utilities for building and parsing WARC 1.1 record headers and for reading and writing WARC files.

A record is stored as two binary columns. ``header`` is everything before the payload, verbatim: the WARC fields and, if
the record contains an HTTP message, the HTTP headers. ``payload`` is the rest of the record's content block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST_LABEL = "sha256:"
RECORD_END = "\r\n\r\n"

_CONTENT_LENGTH_PATTERN = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 16 << 20


def _format_header_lines(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header block, omitting fields whose value is null."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(start_line), *lines), F.lit("\r\n\r\n"))


def _escape_uri(url: Column) -> Column:
    """Percent-encode whitespace, which would otherwise terminate the header field or start a new one."""
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def html_record_header(
    record_id: Column,
    url: Column,
    date: Column,
    digest: Column,
    payload_bytes: Column,
    refers_to: Column,
) -> Column:
    """Build the header of an HTML response record, or of a revisit record if ``refers_to`` is not null."""
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": payload_bytes,
    }
    http_header = _format_header_lines("HTTP/1.1 200 OK", http_fields)
    is_revisit = refers_to.isNotNull()
    warc_fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": F.concat(F.lit(DIGEST_LABEL), digest),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": refers_to,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(payload_bytes),
    }
    return F.concat(_format_header_lines("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )


def header_field(header_column: str, name: str) -> Column:
    """Extract a WARC field by case-insensitive name, or null if it is absent. HTTP headers are not searched."""
    warc_fields = F.substring_index(F.col(header_column).cast("string"), "\r\n\r\n", 1)
    return F.get(
        F.regexp_extract_all(
            warc_fields, F.lit(rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)"), 1
        ),
        0,
    )


def write_warc_files(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 10_000,
    compress: bool = True,
) -> None:
    """Write ``header`` and ``payload`` records to a new directory as WARC files, with optional whole-file gzip.

    Spark's text writer passes the bytes through unchanged and commits each file once, even if tasks are retried. It
    also chooses the file names, which end in ``.txt`` or ``.txt.gz``.
    """
    writer = records.select(F.concat("header", "payload").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "gzip" if compress else "none", RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of every record in plain or gzipped WARC files, each under 2 GB on disk.

    A truncated or non-WARC file fails the job with an error that names the file.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for header, payload in _parse_warc_records(
                file_path.as_py(), content.as_py()
            ):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_batches, "header binary, payload binary")


def _parse_warc_records(
    file_path: str, content: bytes
) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while version := stream.readline():
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        warc_fields = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(warc_fields)
        block = (
            stream.read(int(length_match[1]))
            if length_match and version.startswith(b"WARC/")
            else None
        )
        if block is None or stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"{file_path} has a broken WARC record before byte {stream.tell()}."
            )
        payload_offset = 0
        if _HTTP_CONTENT_TYPE_PATTERN.search(warc_fields):
            payload_offset = (
                blank_line.end()
                if (blank_line := _BLANK_LINE_PATTERN.search(block))
                else len(block)
            )
        yield warc_fields + block[:payload_offset], block[payload_offset:]
