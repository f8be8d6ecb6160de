"""Readers for the Parquet tables in a data directory, and helpers for small in-memory tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coursecast.functions.sql import quoted, to_ddl_schema
from coursecast.schema import SNAPSHOT_KEY, SOURCE_TYPES
from coursecast.sources.folders import get_file_count_and_size, is_file, require_input

SCHEMAS = {
    "enrollments": f"row_id bigint, {to_ddl_schema(SOURCE_TYPES)}",
    "new_enrollments": f"update_id bigint, updated_at timestamp, {to_ddl_schema(SOURCE_TYPES)}",
    "export_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "completion_scores": """score_id bigint, run_id bigint, row_id bigint, label int, probability double,
        logit_0 double, logit_1 double, scored_at timestamp""",
    "outcome_scores": """prediction_id bigint, run_id bigint, row_id bigint, target string, actual double,
        predicted double, scored_at timestamp""",
    "epoch_logs": """log_id bigint, trial_id bigint, task string, epoch int, loss double, val_loss double,
        mae double, val_mae double, auc double, val_auc double""",
    "review_requests": "request_id bigint, student_id string, requested_at timestamp",
    "saved_models": """model_name string,
        inputs array<struct<name string, vocabulary array<string>, fill double, mean double, scale double,
            is_coded boolean>>,
        layers array<struct<weights array<array<double>>, bias array<double>, gamma array<double>,
            beta array<double>, moving_mean array<double>, moving_var array<double>>>,
        outputs array<struct<name string, mean double, scale double>>""",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
# Below the minimum bytes per task, task startup overhead outweighs the gain from parallelism.
# Above the maximum bytes per core, the scan already has enough row groups to run in parallel.
_REPARTITION_BYTE_RANGE = (128 << 10, 64 << 20)
_BATCH_BYTES_PER_CORE = 512 << 20


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema. Set ``spread`` to repartition small inputs for expensive per-row work."""
    path = table_path(data_dir, table)
    require_input(spark, path)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    return repartition_small_input(df, path) if spread else df


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with an inferred schema. A declared schema would silently fill missing columns with nulls."""
    require_input(spark, path)
    return spark.read.parquet(path)


def read_history(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read the historical enrollments with an inferred schema."""
    path = table_path(data_dir, "enrollments")
    enrollments = read_with_inferred_schema(spark, path)
    return repartition_small_input(enrollments, path) if spread else enrollments


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshots of active enrollments, including redelivered duplicates."""
    return read_with_inferred_schema(spark, table_path(data_dir, "new_enrollments"))


def deduplicate_snapshots(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates([SNAPSHOT_KEY])


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated snapshots with the declared schema."""
    return deduplicate_snapshots(read_table(spark, data_dir, "new_enrollments"))


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Hash-partition an input of a few small files by its first column to use idle cores. Skip large inputs."""
    num_files, size = get_file_count_and_size(df.sparkSession, path)
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_bytes, max_bytes = _REPARTITION_BYTE_RANGE
    tasks = min(cores, size // min_bytes)
    return (
        df.repartition(tasks, df.columns[0])
        if 2 * num_files <= tasks and 0 < size <= cores * max_bytes
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. Any backlog is processed in micro-batches of bounded size."""
    path = table_path(data_dir, table)
    require_input(spark, path)
    bytes_per_batch = (
        bytes_per_batch or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source requires a directory or a glob, so use a glob for single-file tables.
    return reader.parquet(
        table_path(data_dir, f"{{{table}}}") if is_file(spark, path) else path
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of fitted values or results via Arrow, so reading it needs no Python worker."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in types.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema)
    ).coalesce(1)


def fingerprint_rows(df: DataFrame) -> str:
    """Return a fingerprint of the schema and values that is independent of row order. Rows must be distinct."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, df.columns)
    )
    return str(
        (
            df.dtypes,
            *df.selectExpr("count(*)", f"bit_xor(xxhash64({hash_inputs}))").collect()[
                0
            ],
        )
    )


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(
            f"{required_by} needs columns that the input lacks: {', '.join(missing)}"
        )
