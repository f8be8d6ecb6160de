"""Standardization to zero mean and unit population standard deviation.

MLlib's scaler uses the sample standard deviation, rejects nulls and maps every value of a constant column to 0.
This scaler preserves nulls and uses a scale of 1 for constant columns, so unseen values remain distinguishable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from coursecast.functions.missing import to_finite_doubles
from coursecast.functions.sql import (
    array_expr,
    literal,
    to_aliased_columns,
    quoted,
    vector_expr,
    with_columns,
)
from coursecast.operators.columns import aggregate_per_column
from coursecast.sources.tables import create_small_table

_MOMENTS = {
    "mean": "if(min(value) = max(value), min(value), avg(value))",
    "scale": "if(min(value) = max(value) OR stddev_pop(value) = 0, 1D, stddev_pop(value))",
}
_TABLE_TYPES = {"slot": "int", "name": "string", "mean": "double", "scale": "double"}


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's present and missing counts, mean and scale. Supports streaming DataFrames."""
    count_exprs = {
        "present_count": "count(value)",
        "missing_count": "count(*) - count(value)",
    }
    return aggregate_per_column(
        df, to_finite_doubles(df, columns), count_exprs | _MOMENTS
    )


class ScalingParams(NamedTuple):
    """Scaling parameters for one column or vector element. Mean and scale are None if there were no values to fit."""

    name: str
    mean: float | None = 0.0
    scale: float | None = 1.0

    def or_neutral(self) -> ScalingParams:
        """Return these parameters, or the identity scaling if there were no values to fit."""
        return ScalingParams(self.name) if self.mean is None else self

    def scaled(self, expr: str) -> str:
        return f"({expr} - {literal(self.mean)}) / {literal(self.scale)}"

    def restored(self, expr: str) -> str:
        return f"{expr} * {literal(self.scale)} + {literal(self.mean)}"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler fitted on several columns, or on the elements of a vector column."""

    scalings: tuple[ScalingParams, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit on the finite values of numeric columns."""
        return cls.fit_vector(
            df, array_expr(to_finite_doubles(df, columns).values()), columns
        )

    @classmethod
    def fit_vector(cls, df: DataFrame, vector: str, names: Sequence[str]) -> Scaler:
        """Fit on an array of doubles whose elements have the given names."""
        # A non-outer explode would make Spark infer a filter on the array size, evaluating the array twice.
        moments = (
            df.selectExpr(f"posexplode_outer({vector}) AS (slot, value)")
            .groupBy("slot")
            .agg(*to_aliased_columns(_MOMENTS))
        )
        moments_by_slot = {
            slot: (mean, scale) for slot, mean, scale in moments.collect()
        }
        return cls(
            tuple(
                ScalingParams(name, *moments_by_slot.get(slot, (None, None)))
                for slot, name in enumerate(names)
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        return cls(
            tuple(
                ScalingParams(*params)
                for _, *params in sorted(table.select(*_TABLE_TYPES).collect())
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_table(
            spark,
            [(slot, *params) for slot, params in enumerate(self.scalings)],
            _TABLE_TYPES,
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardized values. Missing values become null."""
        value_exprs = to_finite_doubles(df, [params.name for params in self.scalings])
        return with_columns(
            df,
            {
                params.name: params.scaled(value_exprs[params.name])
                for params in self.scalings
            },
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Inverse-transform standardized columns to their original units."""
        return with_columns(
            df,
            {
                params.name: params.restored(quoted(params.name))
                for params in self.scalings
            },
        )

    def scaled_vector(self, vector: str) -> str:
        """Build a SQL expression that standardizes an array column."""
        return vector_expr(
            params.scaled(f"get({vector}, {slot})")
            for slot, params in enumerate(self.scalings)
        )


def cell_moments(df: DataFrame, vector: str) -> DataFrame:
    """Return one row with the count, mean and population standard deviation of all non-null vector elements."""
    return df.selectExpr(f"explode_outer({vector}) AS value").selectExpr(
        "count(value) AS cells",
        "avg(value) AS cell_mean",
        "stddev_pop(value) AS cell_deviation",
    )
