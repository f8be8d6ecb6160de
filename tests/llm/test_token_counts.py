"""Test the token length histogram against per-document counts from the reference tokenizer libraries."""

from __future__ import annotations

import base64
import math
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from coursecast.llm import jobs
from coursecast.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from coursecast.llm.tokenizing import DEFAULT_VOCABULARY, Tokenizer
from tests.llm.support import documents, with_clashing_columns
from tests.support import column, rows

GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def vocabulary(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def published() -> tiktoken.Encoding:
    entries = map(bytes.split, vocabulary(DEFAULT_VOCABULARY).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "published", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@given(text=st.text(" \n\t\x1c\xa0'sltvé1.<|>", max_size=40))
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_pattern(tokenizer, published, text):
    assert tokenizer.encode(text) == published.encode_ordinary(text)


def test_encodes_long_whitespace_runs_exactly(tokenizer, published):
    text = "a" + "\n" * 150_001 + "b" + " \n" * 40_000 + "\x1c" + "\n" * 100 + " c"
    assert tokenizer.encode(text) == published.encode_ordinary(text)
    assert len(tokenizer.encode("\n" * 1_200_001 + "a")) == 600_002


def test_totals_quantiles_and_truncation_match_per_document_counts(
    spark, medium_dir, published
):
    texts = column(spark.read.parquet(f"{medium_dir}/documents.parquet"), "text")
    lengths = sorted(len(published.encode_ordinary(text)) for text in texts)
    histogram = spark.createDataFrame(jobs.count_tokens(spark, medium_dir).toArrow())

    def sum_truncated(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    actual = histogram.collect()
    assert sorted(row.length for row in actual) == sorted({0, *lengths})
    for row in actual:
        assert (row.documents, row.total_tokens) == (
            lengths.count(row.length),
            sum(lengths),
        )
        assert row.truncated_tokens == sum_truncated(row.length)
        assert row.share_within == sum(
            length <= row.length for length in lengths
        ) / len(lengths)
    limits = [0, 1, lengths[300], 2048, lengths[-1], 10**9]
    expected = [
        (
            n,
            sum_truncated(n),
            sum(length > n for length in lengths),
            sum(lengths) - sum_truncated(n),
        )
        for n in limits
    ]
    assert sorted(rows(truncated_totals(histogram, limits))) == expected
    quantiles = {
        pct / 100: lengths[max(math.ceil(pct * len(lengths) / 100) - 1, 0)]
        for pct in (0, 7, 50, 100)
    }
    assert dict(rows(length_quantiles(histogram, list(quantiles)))) == quantiles


@pytest.mark.parametrize(
    "name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_handles_edge_case_rows_and_column_collisions_for_each_vocabulary_format(
    spark, name
):
    loaded_tokenizer = Tokenizer.from_file(vocabulary(name))
    data = [
        (1, None),
        (None, ""),
        (2, "the cat"),
        (2, "the cat"),
        (3, "the" + " cat" * 99_999),
    ]
    histogram = length_histogram(
        with_clashing_columns(documents(spark, data), "length", "documents"),
        loaded_tokenizer,
    )
    assert sorted(rows(histogram.select("length", "documents"))) == [
        (0, 2),
        (2, 2),
        (100_000, 1),
    ]
    assert len(loaded_tokenizer.encode("<|endoftext|>")) > 2


def test_handles_empty_table(spark, tokenizer):
    histogram = length_histogram(documents(spark, []), tokenizer)
    assert rows(
        histogram.select("length", "documents", "total_tokens", "share_within")
    ) == [(0, 0, 0, None)]
    assert rows(truncated_totals(histogram, [5])) == [(5, 0, 0, 0)]
    assert length_quantiles(histogram, [0, 0.5]).isEmpty()
