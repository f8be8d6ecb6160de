"""Missing value imputation: the exact median for numeric columns and the mode for string columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.functions.missing import to_finite_doubles
from coursecast.functions.sql import literal, quoted, vector_expr, with_columns
from coursecast.operators.columns import value_counts
from coursecast.operators.order_statistics import values_at_ranks

# The most frequent value in a frequency table, with ties broken by the smallest value.
MODE = "min(struct(-frequency, value)).value"


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast numeric columns to double, replacing NaN and infinite values with null."""
    return with_columns(df, to_finite_doubles(df, columns))


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column's finite values. Columns with no finite values are omitted."""

    def get_median_ranks(counts: Mapping[str, int]) -> dict[str, tuple[int, int]]:
        return {
            column: ((count - 1) // 2, count // 2)
            for column, count in counts.items()
            if count
        }

    counts, values = values_at_ranks(
        df, to_finite_doubles(df, columns), get_median_ranks
    )
    bounds = {
        column: [values[column, rank] for rank in ranks]
        for column, ranks in get_median_ranks(counts).items()
    }
    return {
        column: low if low == high else low / 2 + high / 2
        for column, (low, high) in bounds.items()
    }


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Compute the mode of each string column. Columns with no non-null values are omitted."""
    return dict(
        value_counts(df, columns).groupBy("column_name").agg(F.expr(MODE)).collect()
    )


def fill_missing(
    df: DataFrame, columns: Iterable[str], fill_values: Mapping[str, float | str]
) -> DataFrame:
    """Replace missing values with the column's fill value, or null if it has none. Numeric columns become doubles."""
    dtypes = dict(df.dtypes)
    exprs = {column: quoted(column) for column in columns}
    exprs |= to_finite_doubles(
        df, [column for column in exprs if dtypes[column] != "string"]
    )
    return with_columns(
        df,
        {
            c: f"coalesce({expr}, {literal(fill_values.get(c))})"
            for c, expr in exprs.items()
        },
    )


def build_imputed_vector(
    exprs: Mapping[str, str], fill_values: Mapping[str, float]
) -> str:
    """Assemble named numeric expressions, in order, into an array of doubles, replacing nulls with fill values."""
    return vector_expr(
        f"coalesce({expr}, {literal(fill_values.get(name))})"
        for name, expr in exprs.items()
    )
