"""Shared test helpers for comparing results."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from coursecast.operators.joins import BROADCAST_LIMIT_SETTING

LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort by the non-float, non-nested columns. These include a key in every result, so the order is deterministic."""
    sort_keys = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys]).to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not diffs, f"got and expected {diffs} in {row}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert len(expected) > 0, "the comparison would be empty"
    assert_same_rows(
        result.toArrow() if isinstance(result, DataFrame) else result, expected
    )


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def column(df: DataFrame, expression: str) -> list:
    return [row[0] for row in df.selectExpr(expression).collect()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_stratified(assignments: pd.DataFrame) -> None:
    """Assert an exact 70/15/15 split, with each label's count within two rows of its proportional share."""
    holdout_size = -(-3 * len(assignments) // 10)
    sizes = {
        "train": len(assignments) - holdout_size,
        "validation": holdout_size // 2,
        "test": holdout_size - holdout_size // 2,
    }
    for split, size in sizes.items():
        split_pdf = assignments[assignments.split == split]
        assert len(split_pdf) == size
        for label, count in assignments.label.value_counts().items():
            assert (
                abs((split_pdf.label == label).sum() - count * size / len(assignments))
                <= 2
            )


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def r_squared(pdf: pd.DataFrame) -> pd.Series:
    """Compute R-squared per target from the ``actual`` and ``predicted`` columns."""
    squared_errors = (pdf.actual - pdf.predicted) ** 2
    return 1 - squared_errors.groupby(pdf.target).mean() / pdf.actual.groupby(
        pdf.target
    ).var(ddof=0)
