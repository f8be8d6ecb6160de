"""Tests that all jobs handle invalid UTF-8 and run on executors without this package installed."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from coursecast.llm import jobs
from coursecast.llm.decontamination import DecontaminationConfig
from coursecast.llm.near_dedup import NearDedupConfig
from coursecast.llm.preferences import format_preferences
from coursecast.llm.quality_classifier import QualityModel
from coursecast.llm.tokenizing import Tokenizer
from tests.support import column

# Synthetic text with intentionally invalid UTF-8 bytes.
INVALID_UTF8_EXPR = "concat('One two three ', string(X'FFC3'), ' four five six.')"
TABLES = {
    "documents": (
        "id AS doc_id",
        f"{INVALID_UTF8_EXPR} AS text",
        f"{INVALID_UTF8_EXPR} AS source",
    ),
    "pages": (
        "id AS page_id",
        f"concat('a://com/de/', {INVALID_UTF8_EXPR}) AS url",
        f"{INVALID_UTF8_EXPR} AS html",
    ),
    "labels": ("id AS doc_id", "int(id % 2) AS quality"),
    "benchmark": ("id AS item_id", f"{INVALID_UTF8_EXPR} AS text"),
}


@pytest.fixture(scope="module")
def broken_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("broken")
    for name, columns in TABLES.items():
        spark.range(2, numPartitions=1).selectExpr(*columns).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "result", "expected"),
    [
        (jobs.archive_pages, "payload_bytes", [31, 31]),
        (jobs.deduplicate_lines, "n_removed", [0, 1]),
        (jobs.mix_sources, "taken", [7, 7]),
        (jobs.count_tokens, "documents", [0, 2]),
        (jobs.find_near_duplicates, "class_id", [0, 0]),
        (jobs.classify_quality, "score BETWEEN 0 AND 1", [True, True]),
        (jobs.apply_quality_rules, "n_words", [7, 7]),
        (jobs.filter_urls, "verdict", ["block", "block"]),
        (jobs.find_benchmark_passages, "contaminated", [True, True]),
    ],
)
def test_job_handles_invalid_utf8(spark, broken_dir, job, result, expected):
    assert sorted(column(job(spark, broken_dir), result)) == expected


def test_invalid_utf8_turn_is_formatted_with_replacement_characters(spark):
    turns = f"array(named_struct('role', 'user', 'text', {INVALID_UTF8_EXPR}))"
    pairs = spark.range(1).selectExpr(f"{turns} AS chosen", f"{turns} AS rejected")
    assert (
        "three \ufffd\ufffd four"
        in format_preferences(pairs, Tokenizer.from_file()).first().prompt
    )


def test_task_objects_unpickle_without_importing_package(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'coursecast' not in sys.modules"
    pickled = cloudpickle.dumps(
        (
            NearDedupConfig(),
            DecontaminationConfig(),
            QualityModel,
            Tokenizer.from_file(),
        )
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
