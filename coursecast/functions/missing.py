"""Missing-value handling for numeric columns.

Spark treats NaN as a regular value greater than infinity, so it would be included in counts and averages and satisfy
``> 70``. These expressions convert it to null first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from coursecast.functions.sql import quoted

FLOATING_TYPES = ("float", "double")


def is_finite(value: str) -> str:
    """Check whether a value is finite, using two simple comparisons to allow Parquet predicate pushdown."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def to_finite_doubles(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Return expressions that cast each numeric column to double, replacing NaN and infinite values with null."""
    dtypes = dict(df.dtypes)
    casts = {column: f"double({quoted(column)})" for column in columns}
    return {
        column: finite_or_null(expr) if dtypes[column] in FLOATING_TYPES else expr
        for column, expr in casts.items()
    }


def normalize_nans_and_zeros(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Return expressions that normalize NaN to null and -0.0 to 0.0. Infinities are preserved for reporting."""
    dtypes = dict(df.dtypes)
    return {
        column: (
            f"nanvl({quoted(column)} + 0D, NULL)"
            if dtypes[column] in FLOATING_TYPES
            else quoted(column)
        )
        for column in columns
    }
