"""Result writers. Each reads its output back and returns it, so callers see what was actually stored.

Writing to an existing path fails unless ``once`` is set. That option makes writes idempotent for resumable jobs:
output is staged and renamed on completion, and the write is skipped if the path already exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from coursecast.functions.sql import quoted
from coursecast.sources.folders import write_once

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _write(df: DataFrame, path: str, once: bool, write: Callable[[str], None]) -> None:
    if once:
        write_once(df.sparkSession, path, write)
    else:
        write(path)


def store_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    once: bool = False,
    compression: str | None = None,
) -> DataFrame:
    _write(
        df,
        path,
        once,
        lambda target: df.write.parquet(
            target, partitionBy=partition_by, compression=compression
        ),
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        stored_df
        if partition_by is None
        else stored_df.selectExpr(*map(quoted, df.columns))
    )


def store_csv(df: DataFrame, path: str, once: bool = False) -> DataFrame:
    _write(df, path, once, df.write.options(**_CSV_OPTIONS).csv)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def store_json(df: DataFrame, path: str, once: bool = False) -> DataFrame:
    _write(df, path, once, df.write.option("ignoreNullFields", False).json)
    return df.sparkSession.read.schema(df.schema).json(path)
