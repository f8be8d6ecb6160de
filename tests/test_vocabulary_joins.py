"""Tests for join strategy selection when a vocabulary is too large to broadcast."""

from __future__ import annotations

import pytest

from coursecast.operators.encode import Vocabularies
from coursecast.operators.joins import BROADCAST_LIMIT_SETTING
from coursecast.session import session_settings
from tests.support import physical_plan, rows


@pytest.mark.parametrize(
    ("limit", "fitted_rows", "method"),
    [
        (20_000, True, "ShuffledHashJoin"),
        (20_000, False, "SortMergeJoin"),
        (2_000, True, "SortMergeJoin"),
    ],
)
def test_uses_sort_merge_join_only_if_vocabulary_partition_may_be_large(
    spark, limit, fitted_rows, method
):
    # Synthetic skewed join keys: half of the rows share one hot key, and some keys are null.
    student_id_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 99 != 0 THEN concat('s', id) END"
    )
    students_df = spark.range(2000).selectExpr("id", f"{student_id_expr} AS student")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        encoded_df = Vocabularies.fit(students_df, ["student"]).encode(
            students_df, fitted_rows=fitted_rows
        )
    student_by_row_id = dict(rows(students_df))
    expected_codes = {
        value: code
        for code, value in enumerate(sorted(set(student_by_row_id.values()) - {None}))
    }
    assert method in physical_plan(encoded_df)
    assert sorted(rows(encoded_df)) == [
        (row_id, expected_codes.get(student_by_row_id[row_id], -1))
        for row_id in range(2000)
    ]
