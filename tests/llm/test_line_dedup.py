"""Tests for line deduplication, checked against a brute-force comparison with all earlier lines."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from coursecast.llm import line_dedup
from coursecast.llm.line_dedup import remove_similar_lines
from coursecast.llm.word_rarity import WordRarity
from coursecast.llm.words import Words
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    with_clashing_columns,
    words,
)
from tests.support import rows


def brute_force_dedup(docs: list[tuple[int, str]], threshold: float) -> list[tuple]:
    seen, results = [], []
    for doc_id, text in sorted(docs):
        kept_lines, lines = [], text.split("\n")
        for line in lines:
            word_set = set(words(line))
            if not (
                word_set
                and any(
                    len(word_set & other) / len(word_set | other) >= threshold
                    for other in seen
                )
            ):
                kept_lines.append(line)
            seen.append(word_set)
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                sum(bool(words(line)) for line in lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def make_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Build small-vocabulary line clusters with similarities spanning any threshold. The longest lines saturate their bitmaps."""
    rng = random.Random(3)
    base_lines = [
        random_words(rng, length, 60 + 4 * length)
        for length in (4, 5, 6, 9, 10, 14, 30, 70, 700)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randrange(len(base) // 4 + 2), 90)
        for base in base_lines
        for _ in range(50)
    ]
    lines += [random_words(rng, rng.randrange(8), 12) for _ in range(250)]
    rng.shuffle(lines)
    doc_ids = rng.sample(range(-50, 500), len(lines) // 5)
    return [
        (doc_id, "\n".join(map(" ".join, lines[5 * i : 5 * i + 5])))
        for i, doc_id in enumerate(doc_ids)
    ]


@pytest.mark.parametrize("threshold", [0.55, 0.8, 1.0])
def test_line_dedup_matches_brute_force(spark, threshold):
    corpus = make_near_duplicate_corpus()
    expected = brute_force_dedup(corpus, threshold)
    assert 50 < sum(n_removed for *_, n_removed in expected) < 650
    assert (
        sorted(rows(remove_similar_lines(documents(spark, corpus), threshold)))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_matches_with_salting_and_small_windows(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_ENTRIES", (60, 60))
    monkeypatch.setattr(line_dedup, "WINDOW", 3)
    corpus = make_near_duplicate_corpus()
    assert sorted(
        rows(remove_similar_lines(documents(spark, corpus)))
    ) == brute_force_dedup(corpus, 0.8)


def test_token_collisions_do_not_cause_false_matches(spark):
    numbers = Words.of(pa.array(np.arange(4_000_000)).cast(pa.string()))
    tokens = WordRarity.of(documents(spark, [])).tokens(numbers)
    values, counts = np.unique(tokens, return_counts=True)
    corpus = [
        (number, f"Order {number}")
        for number in np.flatnonzero(np.isin(tokens, values[counts > 1])).tolist()
    ]
    assert corpus
    assert sorted(rows(remove_similar_lines(documents(spark, corpus)))) == [
        (*row, 1, 0) for row in corpus
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_line = " ".join(f"w{i}" for i in range(70_000))
    cases = [
        (
            (1, "a b c d\n\n \r\nd c b a e\nA b c d"),
            (1, "a b c d\n\n \r\nA b c d", 3, 1),
        ),
        ((2, None), (2, None, 0, 0)),
        ((3, ""), (3, "", 0, 0)),
        ((None, "a b c d\nonly here"), (None, "a b c d\nonly here", 2, 0)),
        ((4, "only here\na a b c d"), (4, "only here", 2, 1)),
        ((4, "only here\na a b c d"), (4, "only here", 2, 1)),
        ((5, "d\tc\tb\ta"), (5, "", 1, 1)),
        ((5, "the same id"), (5, "the same id", 1, 0)),
        ((6, long_line), (6, long_line, 1, 0)),
        ((7, f"{long_line} more\nend"), (7, "end", 2, 1)),
    ]
    input_rows, expected = zip(*cases)
    result = remove_similar_lines(
        with_clashing_columns(
            documents(spark, input_rows), "kept", "line_no", "N_Removed"
        )
    )
    assert result.columns[2:] == [
        "row",
        "result",
        "version",
        "a.b",
        "kept",
        "line_no",
        "n_lines",
        "n_removed",
    ]
    actual = rows(result)
    assert {row[2:-2] for row in actual} == {("given",) * 6}
    assert sorted((row[:2] + row[-2:] for row in actual), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).isEmpty()
