"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators.csv_records import classify_lines, count_lines_per_file
from coursecast.schema import SOURCE_TYPES
from coursecast.session import work_folder
from coursecast.sources.tables import stream_table
from coursecast.streaming.sinks import AppendedTable, StreamedTable


def loaded_lines(lines: DataFrame, output: str) -> StreamedTable:
    """Append parsed records to ``status=accepted`` and invalid lines with their reasons to ``status=rejected``.

    Both are partitions of the same table, so each micro-batch commits to them atomically.
    """
    return AppendedTable(
        classify_lines(lines, SOURCE_TYPES), output, partition_by="status"
    )


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export lines as a stream and return per-file line counts from the written output."""
    table = loaded_lines(
        stream_table(spark, data_dir, "export_lines"),
        work_folder(spark, "streamed-lines"),
    )
    return count_lines_per_file(table.catch_up())
