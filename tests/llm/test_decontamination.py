"""Tests for benchmark decontamination, checked against a dynamic programming edit distance."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursecast.llm.decontamination import (
    DecontaminationConfig,
    substring_edit_distance,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support import physical_plan, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern: Sequence, text: Sequence) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
@settings(deadline=None, database=None)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(6)
    items = [
        random_words(rng, length, vocabulary=6) for length in (5, 9, 10, 14, 22, 40, 70)
    ]
    texts = []
    for item in items * 15:
        passage = apply_random_edits(
            rng, item, rng.randrange(len(item) // 2), vocabulary=9
        )
        texts.append(
            random_words(rng, rng.choice([0, 20]), 6)
            + passage
            + random_words(rng, rng.choice([0, 20]), 6)
        )
    distances = [
        [reference_edit_distance(item, text) for item in items] for text in texts
    ]
    expected = [
        [
            (item_id, dist)
            for item_id, dist in enumerate(row)
            if dist <= len(items[item_id]) // 5
        ]
        for row in distances
    ]
    assert 40 < sum(map(bool, expected)) < 100
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = enumerate(map(" ".join, items))
    result = DecontaminationConfig(block_bytes=block_bytes).mark(
        docs, table(spark, benchmark, ITEMS_SCHEMA)
    )
    assert sorted(rows(result.drop("text"))) == [
        (doc_id, bool(matches), matches) for doc_id, matches in enumerate(expected)
    ]


def test_single_block_uses_one_scan_and_no_shuffle(spark, small_dir):
    docs, benchmark = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = physical_plan(
        DecontaminationConfig().mark(docs, benchmark).filter("NOT contaminated")
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Scan") == operators.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_handles_edge_case_rows_and_column_collisions(spark, block_bytes):
    # These questions are synthetic test data.
    question = "Which Straße is the widest in town?"
    filler = "and so on " * 100_000
    items = [
        (1, question),
        (1, question),
        (None, "地球上最高的山是什么"),
        (2, None),
        (3, ""),
        (4, "and so on"),
    ]
    cases = [
        ((1, None), []),
        ((2, ""), []),
        ((None, question), [(1, 0)]),
        ((None, "unrelated"), []),
        ((3, "“WHICH STRASSE”, is the\nwidest — in town"), [(1, 0)]),
        ((3, "the same id"), []),
        ((4, "请问地球上最大的山是什么？"), [(None, 1)]),
        ((4, "请问地球上最大的山是什么？"), [(None, 1)]),
        ((5, f"{filler} which Straße is the oldest in town"), [(1, 1)]),
        ((6, "which Straße is the oldest in Europe"), []),
    ]
    docs = with_clashing_columns(
        documents(spark, [doc for doc, _ in cases]), "matches", "item_id"
    )
    actual = (
        DecontaminationConfig(block_bytes=block_bytes)
        .mark(docs, table(spark, items, ITEMS_SCHEMA))
        .collect()
    )
    assert {row.item_id for row in actual} == {"given"}
    actual = [((row.doc_id, row.text), list(map(tuple, row.matches))) for row in actual]
    assert sorted(actual, key=str) == sorted(cases, key=str)


def test_handles_empty_inputs(spark):
    data = [(1, "one two three four five")]
    assert (
        DecontaminationConfig()
        .mark(documents(spark, []), table(spark, data, ITEMS_SCHEMA))
        .isEmpty()
    )
    assert rows(
        DecontaminationConfig().mark(
            documents(spark, data), table(spark, [], ITEMS_SCHEMA)
        )
    ) == [(*data[0], False, [])]
