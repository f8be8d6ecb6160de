"""A content-addressed web archive: every payload is stored once, keyed by SHA-256 digest, separately from the headers.

An archive is a folder with two Parquet tables. ``headers`` holds each record's exact header bytes and payload digest;
``payloads`` maps each digest to its bytes. A join reconstructs the original WARC records and verifies every payload
against its digest. Queries on URLs, dates or record types read only the small ``headers`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.tables import aliased
from coursecast.llm.warc import (
    DIGEST_LABEL,
    RECORD_END,
    REVISIT,
    header_field,
    html_record_header,
)
from coursecast.operators.joins import Lookup, salted_join
from coursecast.session import shuffle_cleanup
from coursecast.sources.folders import current, publish, scratch_tables

_HEADER_SCHEMA = "header binary, digest string, holds_payload boolean"
_PAYLOAD_SCHEMA = "digest string, content binary"
_RECORD_ID_PREFIX = "<urn:coursecast:{crawl}:page:"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def _binary_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


@dataclass(frozen=True)
class Archive:
    """The header and payload tables of a stored archive."""

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> Archive:
        """Open the latest fully written archive at ``output``."""
        folder = current(spark, output)
        headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{folder}/headers")
        return cls(
            headers, spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{folder}/payloads")
        )

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        output: str,
        crawl: str = "crawl",
        date: str = UNKNOWN_DATE,
        min_revisit_bytes: int = 100,
    ) -> Archive:
        """Archive one record per row of ``page_id``, ``url`` and ``html``. The payload is the HTML in UTF-8.

        Among identical payloads of at least ``min_revisit_bytes``, the page with the smallest id is a response and the
        others are revisits of it. Smaller payloads are not worth a reference, so they are always responses. Record ids
        are built from ``crawl`` and the page id.

        Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. A page with a null id gets a
        record id without a number and is never referenced. Duplicate rows produce duplicate records. Other columns are
        ignored, payloads may have any length, and an empty table produces an empty archive.
        """
        spark = pages.sparkSession
        payload = _binary_or_empty("html")
        index_columns = {
            "page_id": F.col("page_id").cast("long"),
            "url": F.col("url"),
            "digest": F.sha2(payload, 256),
            "size": F.octet_length(payload).cast("long"),
        }

        def build_record_id(page_id: Column) -> Column:
            return F.concat(
                F.lit(_RECORD_ID_PREFIX.format(crawl=crawl)),
                page_id.cast("string"),
                F.lit(">"),
            )

        with scratch_tables(spark, "archive") as store:
            # Revisits are identified by digest alone, so this join shuffles no payloads.
            index = store(pages.select(aliased(index_columns)))
            groups = index.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
            duplicates = groups.agg(
                F.min("page_id").alias("first"), F.count("*").alias("pages")
            ).filter("pages > 1")
            original_id = F.when(
                ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")
            )
            record_id = build_record_id(
                F.coalesce(F.col("page_id").cast("string"), F.lit(""))
            )
            header = html_record_header(
                record_id,
                F.col("url"),
                F.lit(date),
                F.col("digest"),
                F.col("size"),
                refers_to=build_record_id(original_id),
            )
            headers = Lookup.of_stored(store(duplicates.drop("pages"))).join(
                index, ["digest"], "left"
            )
            headers = headers.select(
                header.alias("header"),
                "digest",
                original_id.isNull().alias("holds_payload"),
            )
            return cls._write(headers, pages.select(payload.alias("content")), output)

    @classmethod
    def of_records(cls, records: DataFrame, output: str) -> Archive:
        """Archive existing ``header`` and ``payload`` records of any type, as returned by ``read_warc_files``.

        Digests are computed from the payload bytes; a digest declared in a header is never trusted as a storage key.
        A null header or payload is treated as empty.
        """
        normalized = records.select(
            _binary_or_empty("header").alias("header"),
            _binary_or_empty("payload").alias("content"),
        )
        holds_payload = ~header_field("header", "WARC-Type").eqNullSafe(REVISIT) | (
            F.octet_length("content") > 0
        )
        declared_digest = F.lower(
            F.substring_index(
                header_field("header", "WARC-Payload-Digest"), DIGEST_LABEL, -1
            )
        )
        digest = F.when(holds_payload, F.sha2("content", 256)).otherwise(
            declared_digest
        )
        headers = normalized.select(
            "header", digest.alias("digest"), holds_payload.alias("holds_payload")
        )
        return cls._write(headers, normalized.select("content"), output)

    @classmethod
    def _write(cls, headers: DataFrame, contents: DataFrame, output: str) -> Archive:
        spark = headers.sparkSession
        # Each task deduplicates locally before the shuffle, so a very common payload causes no skew.
        payloads = contents.select(
            F.sha2("content", 256).alias("digest"), "content"
        ).dropDuplicates(["digest"])
        with shuffle_cleanup(spark), publish(spark, output) as folder:
            payloads.write.parquet(f"{folder}/payloads", compression="zstd")
            headers.write.parquet(f"{folder}/headers", compression="zstd")
        return cls.open(spark, output)

    def records(self) -> DataFrame:
        """Reconstruct every ``record`` byte for byte, along with its ``header`` and ``payload``.

        ``content`` is the payload or, for a revisit, the payload of the original record; it is null if that is in
        another archive. ``digest`` is the digest of ``content``. Reading fails if a payload is corrupt or missing.
        """
        digest_error = F.raise_error(
            F.concat(
                F.lit("The archive's payload doesn't match its digest: "), "digest"
            )
        )
        verified = F.when(
            F.sha2("content", 256) == F.col("digest"), F.col("content")
        ).otherwise(digest_error)
        joined = salted_join(
            self.headers,
            self.payloads.withColumn("content", verified),
            ["digest"],
            "left",
        )
        missing_error = F.raise_error(
            F.concat(F.lit("The archive lacks a payload: "), "digest")
        )
        payload = F.when(
            F.col("holds_payload"), F.coalesce("content", missing_error)
        ).otherwise(F.lit(b""))
        parts = joined.select("header", payload.alias("payload"), "content", "digest")
        return parts.withColumn(
            "record", F.concat("header", "payload", F.lit(RECORD_END.encode()))
        )

    def pages(self) -> DataFrame:
        """Return the pages archived by ``of_pages``, parsed from their reconstructed records."""

        def extract_page_id(field: str) -> Column:
            return F.regexp_extract(
                header_field("header", field), r":page:(-?\d+)>$", 1
            ).try_cast("long")

        page_columns = {
            "page_id": extract_page_id("WARC-Record-ID"),
            "payload_bytes": F.octet_length("content").cast("long"),
            "payload_digest": F.col("digest"),
            "record_type": header_field("header", "WARC-Type"),
            "refers_to": extract_page_id("WARC-Refers-To"),
            "record_bytes": F.octet_length("record").cast("long"),
            "url": header_field("header", "WARC-Target-URI"),
            "html": F.col("content").cast("string"),
        }
        return self.records().select(aliased(page_columns))
