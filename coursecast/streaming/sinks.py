"""Streaming sinks for append-only and upsert tables.

Each sink writes to ``table`` under its output directory, next to the query's ``checkpoint``. Restarting a query with
the same output directory resumes from that checkpoint.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from coursecast.functions.sql import literal, with_columns
from coursecast.operators.ordering import latest_per_key
from coursecast.session import session_settings
from coursecast.sources.folders import (
    exists,
    get_file_count_and_size,
    publish,
    published,
    read_file,
    write_file,
)

_BATCH = "_batch"
# Deduplication state holds every snapshot ID, so store it on disk rather than on the heap.
# Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamedTable(ABC):
    """Base class for sinks that write a streaming DataFrame to an output directory."""

    rows: DataFrame
    output: str

    @property
    def path(self) -> str:
        return f"{self.output}/table"

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current contents."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer, without a checkpoint location or trigger."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or process available input and stop."""
        writer = self._writer().option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        spark = self.rows.sparkSession
        # A query copies the session config at startup, so the settings only need to apply until it has started.
        with _QUERY_START_LOCK:
            defaults = {
                name: value
                for name, value in STATE_SETTINGS.items()
                if spark.conf.get(name, None) is None
            }
            with session_settings(spark, defaults):
                return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table."""
        self.start().awaitTermination()
        return self.read()


@dataclass(frozen=True)
class AppendedTable(StreamedTable):
    """Append-only sink. Spark's file sink logs committed files, which gives exactly-once semantics."""

    partition_by: str | None = None

    def read(self) -> DataFrame:
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(self.path)

    def _writer(self) -> DataStreamWriter:
        writer = self.rows.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class UpsertedTable(StreamedTable):
    """Upsert sink that keeps the latest row per key according to ``order`` (last write wins by default).

    Each micro-batch writes only its own ``changes``, so its cost is independent of table size. Once the table has
    ``merge_every`` parts, the newest are compacted with those of similar size. The ``snapshot`` is therefore only
    rewritten when the changes reach half its size. Replaying a micro-batch after a restart writes the same rows, so
    upserts are idempotent.

    ``finish`` computes the stored columns after a batch is deduplicated by key, to avoid work on superseded rows.
    """

    keys: Sequence[str]
    order: Sequence[str] = (_BATCH,)
    merge_every: int = 16
    finish: Callable[[DataFrame], DataFrame] = _identity

    def read(self) -> DataFrame:
        parts = self._live_parts()
        stored_df = self._stored(self.rows.sparkSession, parts)
        return (self._latest(stored_df) if len(parts) > 1 else stored_df).drop(_BATCH)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        parts = self._live_parts()
        # With the default ordering, rows come from an aggregation and are already unique per key within a batch.
        latest_df = batch_df if _BATCH in self.order else self._latest(batch_df)
        changes = with_columns(self.finish(latest_df), {_BATCH: literal(batch_id)})
        num_to_merge = self._count_to_merge(spark, parts)
        if num_to_merge:
            changes = self._latest(
                self._stored(spark, parts[:num_to_merge]).unionByName(changes)
            )
        with publish(spark, self.path) as version_dir:
            changes.write.parquet(
                f"{version_dir}/{'changes' if num_to_merge < len(parts) else 'snapshot'}"
            )
            if num_to_merge < len(parts):
                write_file(
                    spark,
                    f"{version_dir}/_FOLLOWS",
                    basename(dirname(parts[num_to_merge])).encode(),
                )

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(self.upsert)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order).select(rows.columns)

    def _count_to_merge(self, spark: SparkSession, parts: Sequence[str]) -> int:
        """Count the newest parts to compact, stopping at one more than twice the total size of the newer parts."""
        if len(parts) < self.merge_every:
            return 0
        sizes = [get_file_count_and_size(spark, part)[1] for part in parts]
        count = 1
        while count < len(parts) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return count

    def _live_parts(self) -> list[str]:
        """List the uncompacted changes and the latest snapshot, newest first, by following ``_FOLLOWS`` pointers."""
        spark, parts = self.rows.sparkSession, []
        version_dir = next(published(spark, self.path), None)
        while version_dir and exists(spark, f"{version_dir}/_FOLLOWS"):
            parts.append(f"{version_dir}/changes")
            version_dir = (
                f"{self.path}/{read_file(spark, f'{version_dir}/_FOLLOWS').decode()}"
            )
        return [*parts, f"{version_dir}/snapshot"] if version_dir else []

    def _stored(self, spark: SparkSession, parts: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.finish(self.rows).schema, StructField(_BATCH, LongType())]
        )
        return spark.read.schema(schema).parquet(*parts)
