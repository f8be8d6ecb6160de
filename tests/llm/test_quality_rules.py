"""Tests for line rules, document filtering and text counts (checked against DuckDB). All texts are synthetic."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest

from coursecast.llm import jobs, jobs_sql
from coursecast.llm.quality_rules import QualityRules
from tests.llm.support import documents, with_clashing_columns
from tests.support import assert_matches_sql, physical_plan, rows

PARAGRAPH = " ".join(
    f"Sentence number {number} ends here{number}." for number in range(30)
)
FAILING_LINES = {
    "Home | News | Sport | Contact us.": "navigation",
    "Shop » Garden » Hoses": "navigation",
    "This site uses cookies.": "boilerplate",
    "© Nobody. ALL RIGHTS RESERVED.": "boilerplate",
    "a heading with version 2.5 and no end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
}
PASSING_LINES = (
    "It is true!!",
    "“Was it?”",
    "One ends. The next is cut",
    "これは文です。",
    "",
    " \r",
    "If a > b, stop.",
)


def test_failing_lines_are_removed_and_counted_per_rule(spark):
    lines = [
        *FAILING_LINES,
        *PASSING_LINES,
        f"{PARAGRAPH[::-1]} It is about the privacy policy.",
    ]
    cleaned = QualityRules().apply(
        documents(spark, enumerate(f"{line}\n{PARAGRAPH}" for line in lines))
    )
    for row in cleaned.collect():
        line = lines[row.doc_id]
        rule = FAILING_LINES.get(line)
        assert row.kept
        assert row.clean_text == (PARAGRAPH if rule else row.text)
        assert [name for name, count in row.removed_lines.items() if count] == (
            [rule] if rule else []
        )
        assert row.lost_share == pytest.approx(
            len(line) / len(line + PARAGRAPH) if rule else 0
        )


def test_max_lost_share_is_an_inclusive_limit(spark):
    rules = QualityRules(
        {"marked": lambda line: line.startswith("x")}, max_lost_share=0.25, min_words=1
    )
    docs = documents(spark, [(1, "abcdef\nxy"), (2, "abcde\nxy"), (3, "so so so so")])
    actual = sorted(rows(rules.apply(docs).select("doc_id", "base_failed", "kept")))
    assert actual == [(1, False, True), (2, False, False), (3, True, False)]


def test_counts_match_reference_sql(spark, medium_dir):
    result = jobs.apply_quality_rules(spark, medium_dir)
    assert "Exchange" not in physical_plan(result)
    actual = result.toArrow()
    assert_matches_sql(actual.select(range(7)), jobs_sql.TEXT_COUNTS, medium_dir)
    assert not pc.any(pc.and_(actual["base_failed"], actual["kept"])).as_py()


def test_edge_case_counts_match_reference_sql(spark, tmp_path):
    texts = [
        None,
        "",
        "\n\n \n \n",
        "a\nb\na\na \na",
        "é\xa0é\x0b\U0001f600<#>\x1c",
        "a a a a",
    ]
    texts += ["a b c\nd a b c e", "x y " * 9999]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = jobs.apply_quality_rules(spark, str(tmp_path)).toArrow()
    assert_matches_sql(actual.select(range(7)), jobs_sql.TEXT_COUNTS, str(tmp_path))


def test_filter_agrees_with_labels_for_documents_passing_base_checks(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labelled = (
        jobs.apply_quality_rules(spark, medium_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    retention_rate = (
        labelled.select("quality", "kept").toPandas().groupby("quality").kept.mean()
    )
    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.05


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = " ".join(f"w{i}." for i in range(300_000))
    input_rows = [(None, None), (1, ""), (2, long_text), (2, long_text)]
    result = QualityRules().apply(
        with_clashing_columns(documents(spark, input_rows), "KEPT", "lines", "n_words")
    )
    actual = rows(
        result.selectExpr("doc_id", "lines", "n_words", "kept", "clean_text <=> text")
    )
    expected = [
        (None, "given", 0, False, True),
        (1, "given", 0, False, True),
        *[(2, "given", 300_000, True, True)] * 2,
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert QualityRules().apply(documents(spark, [])).isEmpty()
