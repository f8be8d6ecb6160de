"""Data profiling: missing values, cardinalities, frequencies, group sizes and rule violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.missing import normalize_nans_and_zeros
from coursecast.functions.sql import (
    array_expr,
    literal,
    to_aliased_columns,
    quoted,
    explode_rows_expr,
)
from coursecast.operators.columns import select_by_slot, value_counts, pad_all_slots
from coursecast.operators.joins import Lookup
from coursecast.operators.sketches import DISTINCT_VALUES, QUANTILES, sketch_columns
from coursecast.session import checkpoint_table


def _unpivot_by_type(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, with its ``slot`` and one value column per group of adjacent same-type columns.

    The value columns of all groups other than the cell's own are null.
    """
    dtypes = dict(df.dtypes)
    value_exprs = normalize_nans_and_zeros(df, columns)
    type_groups = [list(group) for _, group in groupby(columns, dtypes.get)]
    arrays = {
        f"value_{i}": array_expr(map(value_exprs.get, group))
        for i, group in enumerate(type_groups)
    }
    elements = {
        name: f"get({name}, slot - {columns.index(group[0])})"
        for name, group in zip(arrays, type_groups)
    }
    slot_expr = f"explode(sequence(0, {len(columns) - 1})) AS slot"
    return (
        df.select(to_aliased_columns(arrays))
        .selectExpr(slot_expr, "*")
        .select("slot", *to_aliased_columns(elements))
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's data type, null statistics and exact distinct count. NaN counts as null.

    Values keep their original types and are counted in a single frequency table shared by all columns.
    """
    dtypes = dict(df.dtypes)
    columns = sorted(columns, key=dtypes.get)
    unpivoted_df = _unpivot_by_type(df, columns)
    counts = pad_all_slots(
        unpivoted_df.groupBy(unpivoted_df.columns).count(), len(columns)
    )
    is_not_null = " OR ".join(
        f"{column} IS NOT NULL" for column in unpivoted_df.columns[1:]
    )
    agg_exprs = {
        "non_null_count": f"sum(if({is_not_null}, count, 0))",
        "null_count": f"sum(if({is_not_null}, 0, count))",
        "unique_values": f"count_if({is_not_null})",
    }
    return (
        counts.groupBy("slot")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            f"{select_by_slot(columns)} AS column_name",
            f"{select_by_slot(map(dtypes.get, columns))} AS data_type",
            "non_null_count",
            "null_count",
            "rint(try_divide(null_count, null_count + non_null_count) * 100 * 100) / 100 AS null_pct",
            "unique_values",
        )
    )


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""
    hash_exprs = {
        c: f"if({expr} IS NULL, NULL, xxhash64({expr}))"
        for c, expr in normalize_nans_and_zeros(df, columns).items()
    }
    return sketch_columns(df, hash_exprs, DISTINCT_VALUES).selectExpr(
        "column_name",
        "present AS non_null_count",
        "hll_sketch_estimate(sketch) AS approx_unique_values",
    )


def estimate_medians(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Compute each expression's exact counts and approximate median (from a quantile sketch) in a single scan."""
    return sketch_columns(df, columns, QUANTILES).selectExpr(
        "column_name",
        "present AS present_count",
        "rows - present AS missing_count",
        "if(present > 0, kll_sketch_get_quantile_double(sketch, 0.5D), NULL) AS fill_value",
    )


def count_missing(df: DataFrame, stages: Mapping[str, Iterable[str]]) -> DataFrame:
    """Count rows, columns and missing cells per stage. Each stage lists expressions that are null when missing."""
    stages = {stage: list(exprs) for stage, exprs in stages.items()}
    distinct_exprs = dict.fromkeys(expr for exprs in stages.values() for expr in exprs)
    null_count_aliases = {expr: f"gaps_{i}" for i, expr in enumerate(distinct_exprs)}
    totals = df.selectExpr(
        "count(*) AS rows",
        *[
            f"count(*) - count({expr}) AS {alias}"
            for expr, alias in null_count_aliases.items()
        ],
    )
    return totals.selectExpr(
        explode_rows_expr(
            {
                "stage": literal(stage),
                "row_count": "rows",
                "column_count": str(len(exprs)),
                "missing_cells": f"reduce({array_expr(map(null_count_aliases.get, exprs))}, 0L, (a, b) -> a + b)",
                "columns_with_gaps": f"size(array_remove({array_expr(map(null_count_aliases.get, exprs))}, 0L))",
            }
            for stage, exprs in stages.items()
        )
    )


def count_violations(df: DataFrame, rules: Mapping[str, str], key: str) -> DataFrame:
    """Return each rule's violation count, violation percentage and smallest violating key.

    ``rules`` maps each rule name to a predicate that is true for violating rows.
    """
    violations_df = df.select(
        to_aliased_columns(
            {
                rule: f"if({predicate}, {quoted(key)}, NULL)"
                for rule, predicate in rules.items()
            }
        )
    )
    agg_exprs = {
        rule: f"struct(count({quoted(rule)}) AS count, min({quoted(rule)}) AS first)"
        for rule in rules
    }
    return violations_df.agg(
        F.expr("count(*) AS _rows"), *to_aliased_columns(agg_exprs)
    ).selectExpr(
        explode_rows_expr(
            {
                "rule": literal(rule),
                "violations": f"{quoted(rule)}.count",
                "violation_pct": f"try_divide(100D * {quoted(rule)}.count, _rows)",
                f"first_{key}": f"{quoted(rule)}.first",
            }
            for rule in rules
        )
    )


def rank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency, descending frequency rank and column total for each value of the string columns.

    Ranks are computed over distinct frequencies, of which n rows have at most sqrt(2n), even in an ID column.
    """
    counts = checkpoint_table(value_counts(df, columns))
    column_window = Window.partitionBy("column_name")
    ranks = (
        counts.groupBy("column_name", "frequency")
        .count()
        .select(
            "column_name",
            "frequency",
            (
                F.sum("count").over(column_window.orderBy(F.desc("frequency")))
                - F.expr("count - 1")
            ).alias("frequency_rank"),
            F.expr("sum(count * frequency)").over(column_window).alias("column_total"),
        )
    )
    ranked_df = Lookup.of(ranks).join(counts, ["column_name", "frequency"])
    return ranked_df.select(
        "column_name", "value", "frequency", "frequency_rank", "column_total"
    )


def count_by_group(df: DataFrame, keys: Sequence[str], count_column: str) -> DataFrame:
    """Count rows per group as ``count_column`` and add their ``grand_total``. Rows with a null key are excluded."""
    non_null_df = df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    counts = non_null_df.groupBy(*keys).agg(
        *to_aliased_columns({count_column: "count(*)"})
    )
    return counts.withColumn("grand_total", counts.agg(F.sum(count_column)).scalar())
