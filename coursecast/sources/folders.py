"""Hadoop-compatible file system helpers and versioned output publishing.

Jobs never overwrite or delete outputs. Each run writes a new version directory under its output directory and adds
a commit marker on success; readers use the latest committed version. A rerun therefore replaces the previous
outputs atomically, and an interrupted run replaces nothing.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from coursecast.session import work_folder

Store = Callable[..., DataFrame]

_VERSION = re.compile(r"v(\d{8})-[0-9a-f]{8}")
_MARKER = "_PUBLISHED"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = JavaClass("org.apache.hadoop.fs.Path", sc._gateway._gateway_client)(
        path
    )
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if nothing matches the path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not (fs.exists(hadoop_path) or fs.globStatus(hadoop_path)):
        raise FileNotFoundError(f"Input not found: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file without starting a Spark job. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file without starting a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Call ``write`` on a staging directory, then rename it to ``path``. Do nothing if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        staging_path = f"{path}.attempt-{uuid.uuid4().hex[:8]}"
        write(staging_path)
        if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
            raise OSError(f"Could not rename {staging_path} to {path}")


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under the path or glob is added, removed or modified."""
    files = spark.read.format("binaryFile").load(path)
    return str(
        files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).collect()[0][:]
    )


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames as Parquet in a new scratch directory.

    The tables survive executor loss and are deleted on exit, so evaluate any dependent DataFrames inside the block.
    """
    scratch_dir = work_folder(spark, job)
    table_ids = itertools.count()
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)

    def store(
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.options(**(options or {})).parquet(path, partitionBy=partition_by)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        fs.delete(hadoop_path, True)


def _list_versions_newest_first(spark: SparkSession, output: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, output)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(filter(_VERSION.fullmatch, names), reverse=True)


@contextmanager
def publish(
    spark: SparkSession, output: str, request: str | None = None
) -> Iterator[str]:
    """Yield a new version directory and commit it as the current version of ``output`` if the block succeeds.

    Resumable jobs describe their input and settings in ``request``. The latest directory is reused if it is
    uncommitted and was started with the same request.
    """
    versions = _list_versions_newest_first(spark, output)
    start_marker = request and f"_BEGUN-{hashlib.sha256(request.encode()).hexdigest()}"
    path = f"{output}/{versions[0]}" if versions else None
    if not (
        start_marker
        and path
        and exists(spark, f"{path}/{start_marker}")
        and not exists(spark, f"{path}/{_MARKER}")
    ):
        next_version = int(_VERSION.fullmatch(versions[0])[1]) + 1 if versions else 1
        path = f"{output}/v{next_version:08d}-{uuid.uuid4().hex[:8]}"
        if start_marker:
            write_file(spark, f"{path}/{start_marker}", b"")
    yield path
    write_file(spark, f"{path}/{_MARKER}", b"")


def published(spark: SparkSession, output: str) -> Iterator[str]:
    """Return the committed version directories of an output, newest first."""
    paths = (f"{output}/{name}" for name in _list_versions_newest_first(spark, output))
    return (path for path in paths if exists(spark, f"{path}/{_MARKER}"))


def current(spark: SparkSession, output: str) -> str:
    """Return the latest committed version directory."""
    path = next(published(spark, output), None)
    if path is None:
        raise FileNotFoundError(f"No finished run in {output}")
    return path
