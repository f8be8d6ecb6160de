"""Exploratory profiling of CSV lines whose column types are not yet known."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.functions.csv_fields import field_value, typed_value
from coursecast.functions.sql import to_aliased_columns
from coursecast.operators.columns import select_by_slot, pad_all_slots
from coursecast.operators.csv_records import infer_types, text_cells
from coursecast.session import checkpoint_table, run_concurrently
from coursecast.sources.tables import create_small_table

_REPORT_TYPES = {
    "section": "string",
    "subject": "string",
    "detail": "string",
    "amount": "bigint",
}


def exploration_report(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile the well-formed lines, returning rows of ``section``, ``subject``, ``detail`` and ``amount``.

    * ``present``, ``missing`` and ``distinct``: value counts per column, with the inferred type as ``detail``.
    * ``type``: column counts per type.
    * ``value``: record counts per category and per course name.
    * ``course`` and ``total``: record counts per (category, course name) pair and across all pairs.

    Lines are parsed once into a table of field frequencies, so each distinct string is examined only once.
    """
    spark = lines.sparkSession
    category_slot = columns.index("category")
    course_slot = columns.index("course_name")
    # Group each category with the course name on its line, so the same aggregation also counts the pairs.
    course_col = F.expr(
        f"if(slot = {category_slot}, {field_value(f'get(fields, {course_slot})')}, NULL) AS course"
    )
    counts = checkpoint_table(
        text_cells(lines, len(columns)).groupBy("slot", "value", course_col).count()
    )
    is_pair = "value IS NOT NULL AND course IS NOT NULL"
    totals = counts.selectExpr(
        *[
            f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"
            for condition in ("slot = 0", is_pair)
        ]
    )
    inferred, ((num_records, num_paired),) = run_concurrently(
        spark, infer_types(counts, columns).collect, totals.collect
    )
    types = [
        column.data_type for column in sorted(inferred, key=lambda column: column.slot)
    ]

    summary = [
        ("present", column.column_name, column.data_type, column.present)
        for column in inferred
    ]
    summary += [
        ("missing", column.column_name, column.data_type, num_records - column.present)
        for column in inferred
    ]
    summary += [
        ("type", data_type, "", types.count(data_type))
        for data_type in sorted(set(types))
    ]
    summary += [("total", "", "", num_paired)]
    values = counts.filter("value IS NOT NULL")
    frequencies = (
        values.filter(f"slot IN ({category_slot}, {course_slot})")
        .groupBy("slot", "value")
        .agg(F.sum("count").alias("count"))
    )
    sections = [
        create_small_table(spark, summary, _REPORT_TYPES),
        _count_distinct(values, types).selectExpr(
            "'distinct'", select_by_slot(columns), select_by_slot(types), "count"
        ),
        frequencies.selectExpr("'value'", select_by_slot(columns), "value", "count"),
        counts.filter(is_pair).selectExpr("'course'", "value", "course", "count"),
    ]
    return reduce(DataFrame.union, sections)


def _count_distinct(values: DataFrame, types: Sequence[str]) -> DataFrame:
    """Count distinct values per slot after casting, so that 7 and 7.0 count as one value in a numeric column."""
    casts = {
        dtype: f"if({select_by_slot(types)} = '{dtype}', {typed_value('value', dtype)}, NULL)"
        for dtype in types
    }
    distinct = values.select(
        "slot", *to_aliased_columns({**casts, "count": "1L"})
    ).distinct()
    return (
        pad_all_slots(distinct, len(types))
        .groupBy("slot")
        .agg(F.expr("sum(count) AS count"))
    )
