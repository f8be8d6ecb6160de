"""Compute the same aggregates for many columns in a single scan.

Columns are unpivoted into rows of ``slot`` (the column index) and ``value``. This keeps the query plan and generated
code small regardless of the number of columns, and still allows partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from coursecast.functions.sql import (
    array_expr,
    literal_array,
    to_aliased_columns,
    quoted,
)


def unpivot_columns(df: DataFrame, exprs: Iterable[str]) -> DataFrame:
    """Unpivot to one row of ``slot`` and ``value`` per input row and expression. The expressions must share a type."""
    return df.selectExpr(f"posexplode({array_expr(exprs)}) AS (slot, value)")


def select_by_slot(values: Iterable[str | float | None]) -> str:
    """Return a SQL expression that selects the element of ``values`` at index ``slot``."""
    return f"{literal_array(values)}[slot]"


def pad_all_slots(counts: DataFrame, num_slots: int) -> DataFrame:
    """Add a placeholder row with ``count`` 0 for each slot, so that every column is reported even for empty input."""
    padding = counts.sparkSession.range(num_slots, numPartitions=1).selectExpr(
        "int(id) AS slot", "0L AS count"
    )
    return counts.unionByName(padding, allowMissingColumns=True)


def aggregate_per_column(
    df: DataFrame, columns: Mapping[str, str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Return ``column_name`` and the given aggregates of ``value`` for each column. Supports streaming DataFrames."""
    aggregated = (
        unpivot_columns(df, columns.values())
        .groupBy("slot")
        .agg(*to_aliased_columns(aggregates))
    )
    return aggregated.selectExpr(
        f"{select_by_slot(columns)} AS column_name", *map(quoted, aggregates)
    )


def value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count each non-null value of each string column, returning ``column_name``, ``value`` and ``frequency``."""
    columns = list(columns)
    counts = (
        unpivot_columns(df, map(quoted, columns))
        .filter("value IS NOT NULL")
        .groupBy("slot", "value")
        .count()
    )
    return counts.selectExpr(
        f"string({select_by_slot(columns)}) AS column_name",
        "string(value)",
        "count AS frequency",
    )
