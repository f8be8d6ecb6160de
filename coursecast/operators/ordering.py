"""Row indexes and running aggregates over groups of any size.

A window over a whole table, or over a heavily skewed group, runs in a single task. These operators instead range
partition the rows into similarly sized ranges. Each range is processed independently, and only one summary row
per range is carried over to the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coursecast.functions.sql import literal_array, to_aliased_columns, with_columns
from coursecast.session import checkpoint_table, get_shuffle_partitions

RANGE_ID = "_slice"
# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def with_range_id(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range partition by the sort order and add a range ID. Ties share a range, so pre-aggregate them to avoid skew.

    Spark resamples the boundaries on every evaluation: checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(RANGE_ID, F.spark_partition_id())


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition for a per-range window. Hash partitioning could send several ranges to the same task."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), RANGE_ID)


def build_group_window(
    keys: Sequence[str], range_id_column: str = RANGE_ID
) -> WindowSpec:
    """Build a window partitioned by ``keys``. Without keys it spans the table, which must have one row per range.

    That case partitions by an always-false expression to suppress Spark's single-partition warning.
    """
    return (
        Window.partitionBy(*keys)
        if keys
        else Window.partitionBy(F.col(range_id_column) < 0)
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], name: str = "position"
) -> DataFrame:
    """Add a contiguous, zero-based row index in the given order, using a single sort."""
    indexed_df = checkpoint_table(
        df.sort(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id_expr = f"int(shiftright({name}, {_ROW_BITS}))"
    partition_sizes = dict(
        indexed_df.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return with_columns(
        indexed_df,
        {
            name: f"{literal_array(offsets)}[{partition_id_expr}] + {name} % {1 << _ROW_BITS}"
        },
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    agg_functions: Mapping[str, str],
) -> DataFrame:
    """Aggregate columns over the preceding rows of each group, and over the whole group.

    ``agg_functions`` maps each column to ``sum``, ``min`` or ``max``. Adds ``<column>_before``, which is
    null on a group's first row, and ``<column>_total``.
    """
    partitioned_df = checkpoint_table(with_range_id(df, [*keys, *order_by]))
    agg_exprs = {
        column: f"{function}({column})" for column, function in agg_functions.items()
    }
    group_window = build_group_window(keys)
    preceding_ranges = group_window.orderBy(RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        partitioned_df.groupBy(*keys, RANGE_ID)
        .agg(*to_aliased_columns(agg_exprs))
        .select(
            *keys,
            RANGE_ID,
            F.expr("true AS _carried"),
            *[
                F.expr(expr).over(preceding_ranges).alias(column)
                for column, expr in agg_exprs.items()
            ],
            *[
                F.expr(expr).over(group_window).alias(f"{column}_total")
                for column, expr in agg_exprs.items()
            ],
        )
    )
    # Prepend the aggregate of all preceding ranges to each range as an extra row.
    preceding_rows = (
        Window.partitionBy(*keys, RANGE_ID)
        .orderBy(F.desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    output_exprs = {f"{column}_before": expr for column, expr in agg_exprs.items()}
    output_exprs |= {
        f"{column}_total": f"first({column}_total)" for column in agg_exprs
    }
    return (
        repartition_by_range_id(
            partitioned_df.unionByName(carryover_df, allowMissingColumns=True)
        )
        .withColumns(
            {
                name: F.expr(expr).over(preceding_rows)
                for name, expr in output_exprs.items()
            }
        )
        .filter("_carried IS NULL")
        .drop("_carried", RANGE_ID)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    non_key_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*non_key_columns), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
