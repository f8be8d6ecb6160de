"""Mergeable sketches, combined by two-level tree aggregation so that no single task merges every partial sketch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.functions.sql import to_aliased_columns, explode_rows_expr, struct_of
from coursecast.operators.columns import select_by_slot, pad_all_slots

_PARTITIONS_PER_MERGE_GROUP = 1024
# A top-k sketch needs this many counters per requested value to keep the count error below a quarter of rows / k.
_COUNTERS_PER_VALUE = 16
_MAX_COUNTERS = 1_000_000


class Sketch(NamedTuple):
    """SQL templates for the aggregates that build and merge a sketch."""

    build: str
    merge: str


# HyperLogLog with 2^14 registers: a standard error of 0.8 percent.
DISTINCT_VALUES = Sketch("hll_sketch_agg({}, 14)", "hll_union_agg({})")
# KLL (Karnin, Lang and Liberty, 2016): a normalized rank error of 0.04 percent at 99 percent confidence.
QUANTILES = Sketch("kll_sketch_agg_double({}, 8000)", "kll_merge_agg_double({}, 8000)")


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_lot", F.expr(f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE_GROUP}")
    )


def sketch_groups(
    df: DataFrame, keys: Sequence[str], column: str, sketch: Sketch
) -> DataFrame:
    """Build a ``sketch`` of a column for each group."""
    partial_sketches = (
        _with_merge_group(df)
        .groupBy(*keys, "_lot")
        .agg(*to_aliased_columns({"sketch": sketch.build.format(column)}))
    )
    return partial_sketches.groupBy(*keys).agg(
        *to_aliased_columns({"sketch": sketch.merge.format("sketch")})
    )


def sketch_columns(
    df: DataFrame, columns: Mapping[str, str], sketch: Sketch
) -> DataFrame:
    """Build a sketch of each expression in a single scan.

    The result has ``column_name``, ``sketch``, and exact total (``rows``) and non-null (``present``) counts.
    """
    value_exprs = {f"value_{slot}": expr for slot, expr in enumerate(columns.values())}
    build_exprs = {
        name: struct_of(
            {"sketch": sketch.build.format(name), "present": f"count({name})"}
        )
        for name in value_exprs
    }
    partial_sketches = (
        _with_merge_group(df.select(to_aliased_columns(value_exprs)))
        .groupBy("_lot")
        .agg(*to_aliased_columns({**build_exprs, "count": "count(*)"}))
    )
    unpivoted_df = partial_sketches.selectExpr(
        "count",
        explode_rows_expr(
            {"slot": str(slot), "built": name} for slot, name in enumerate(value_exprs)
        ),
    )
    merge_exprs = {
        "sketch": sketch.merge.format("built.sketch"),
        "present": "coalesce(sum(built.present), 0)",
    }
    return (
        pad_all_slots(unpivoted_df, len(columns))
        .groupBy("slot")
        .agg(*to_aliased_columns({**merge_exprs, "rows": "sum(count)"}))
        .withColumn("column_name", F.expr(select_by_slot(columns)))
    )


def estimate_frequent_values(df: DataFrame, expr: str, k: int) -> tuple[int, dict]:
    """Return the row count and estimated counts of the ``k`` most frequent values. ``expr`` must never be null."""
    num_counters = min(_COUNTERS_PER_VALUE * k, _MAX_COUNTERS)
    top_k_expr = f"approx_top_k({expr}, {min(k, num_counters)}, {num_counters})"
    partial_top_k = (
        _with_merge_group(df)
        .groupBy("_lot")
        .agg(*to_aliased_columns({"heaviest": top_k_expr, "total": "count(*)"}))
    )
    # Encode the row count as the count of a null item. No other count exceeds it, so take() includes it.
    counts = partial_top_k.selectExpr(
        "inline(concat(heaviest, array(named_struct('item', NULL, 'count', total))))"
    )
    top_counts = dict(
        counts.groupBy("item")
        .agg(F.sum("count").alias("count"))
        .sort(F.desc("count"))
        .take(k + 1)
    )
    return top_counts.pop(None, 0), top_counts
