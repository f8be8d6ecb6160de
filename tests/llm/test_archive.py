"""Round-trip tests for the content-addressed archive and WARC files. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coursecast.llm import jobs, jobs_sql
from coursecast.llm.archive import Archive
from coursecast.llm.warc import read_warc_files, write_warc_files
from tests.llm.support import table, with_clashing_columns
from tests.support import assert_matches_sql, column, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
HUNDRED_BYTES = "é" * 50
NESTED = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n\x00"
# Each entry is (page row, expected refers_to page ID).
EDGE_CASE_PAGES = [
    ((7, "http://a.test/", HUNDRED_BYTES), -3),
    ((-3, "http://b.test/é", HUNDRED_BYTES), None),
    ((-3, "http://b.test/é", HUNDRED_BYTES), None),
    ((None, "http://c.test/", HUNDRED_BYTES), -3),
    ((1, "http://d.test/", "x" * 99), None),
    ((2, "http://d.test/", "x" * 99), None),
    ((3, None, None), None),
    ((4, "", ""), None),
    ((5, "http://e.test/\r\nWARC-Refers-To: <urn:x:page:1>", NESTED), None),
    ((6, "http://f.test/", "long " * 1_000_000), None),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Archive:
    pages = with_clashing_columns(
        table(spark, [page for page, _ in EDGE_CASE_PAGES], PAGES_SCHEMA),
        "digest",
        "size",
        "content",
    )
    return Archive.of_pages(pages, str(tmp_path_factory.mktemp("archive")))


def test_records_match_reference_sql(spark, medium_dir):
    actual = jobs.archive_pages(spark, medium_dir).drop("record_bytes", "url")
    assert_matches_sql(actual, jobs_sql.PAGE_RECORDS, medium_dir)


def test_edge_case_pages_round_trip_with_deduplicated_payloads(archive):
    actual = archive.pages().collect()
    expected = [
        (page_id, html or "", refers_to)
        for (page_id, _, html), refers_to in EDGE_CASE_PAGES
    ]
    assert sorted(
        ((row.page_id, row.html, row.refers_to) for row in actual), key=str
    ) == sorted(expected, key=str)
    for row in actual:
        payload = row.html.encode()
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    assert {row.url for row in actual if row.page_id in (-3, 3, 4)} == {
        "http://b.test/é",
        "about:blank",
    }
    assert archive.payloads.count() == 5


def test_content_length_matches_block_size(archive):
    for record in column(archive.records(), "record"):
        warc_fields, rest = record.split(b"\r\n\r\n", 1)
        assert warc_fields.startswith(b"WARC/1.1\r\nWARC-Type: ") and rest.endswith(
            b"\r\n\r\n"
        )
        assert (
            int(re.search(rb"Content-Length: (\d+)$", warc_fields)[1]) == len(rest) - 4
        )


@pytest.mark.parametrize("compress", [True, False])
def test_warc_round_trip_preserves_record_bytes(spark, archive, tmp_path, compress):
    write_warc_files(
        archive.records(),
        str(tmp_path / "files"),
        records_per_file=3,
        compress=compress,
    )
    restored = Archive.of_records(
        read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "again")
    )
    assert sorted(rows(restored.records())) == sorted(rows(archive.records()))


def test_preserves_third_party_record_bytes(spark, tmp_path):
    records = [
        b"WARC/1.0\r\nwarc-type:warcinfo\r\nX-Odd:  \xff \r\ncontent-length:7\r\n\r\na\r\n\r\n\xfe\x00\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ELSEWHERE\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    imported = Archive.of_records(
        read_warc_files(spark, str(tmp_path / "*.gz")), str(tmp_path / "archive")
    )
    expected = {(records[0], b"a\r\n\r\n\xfe\x00"), (records[1], None)}
    assert set(rows(imported.records().select("record", "content"))) == expected
    # This file is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(records[0][:-6])
    with pytest.raises(PySparkException, match="cut.warc has a broken WARC record"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_raises_on_corrupt_or_missing_payloads(archive):
    # The payloads are intentionally corrupted.
    corrupted = replace(
        archive,
        payloads=archive.payloads.withColumn(
            "content", F.concat("content", F.lit(b"!"))
        ),
    )
    with pytest.raises(PySparkException, match="doesn't match its digest"):
        corrupted.records().collect()
    with pytest.raises(PySparkException, match="lacks a payload"):
        replace(
            archive, payloads=archive.payloads.filter("octet_length(content) != 99")
        ).records().collect()


def test_handles_empty_input(spark, tmp_path):
    assert (
        Archive.of_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path))
        .pages()
        .isEmpty()
    )
