"""Corpus token counts, in total and under any context limit, computed from an exact histogram of document lengths.

The corpus is tokenized once and only per-length counts are shuffled. The distinct lengths sum to at most the total
token count T, so the histogram has fewer than sqrt(2 T) + 1 rows: a few million for a hundred terabytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.llm.tokenizing import Tokenizer
from coursecast.llm.words import sanitize_utf8
from coursecast.operators.ordering import build_group_window


def encoded_length(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty."""

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(tokenizer.encode(value.as_py())) for value in texts], pa.int64()
        )

    return count_tokens(sanitize_utf8(text))


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct encoded ``length`` of ``text``, always including length 0.

    * ``documents`` counts documents of exactly this length; ``longer_documents`` and ``longer_tokens`` count longer
      documents and their tokens.
    * ``truncated_tokens`` is the token count after truncating every document to this length, and ``share_within`` is
      the fraction of documents that fit without truncation.
    * ``next_length`` is the next larger length. ``total_documents`` and ``total_tokens`` are the same on all rows.

    Duplicate rows are counted and other columns are ignored. Null and empty texts have length 0. Empty input gives a
    single row with length 0 and a null ``share_within``.
    """
    lengths = docs.select(
        encoded_length("text", tokenizer).alias("length"), F.lit(1).alias("documents")
    )
    zero_length_row = docs.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS length", "0 AS documents"
    )
    histogram = (
        lengths.union(zero_length_row)
        .groupBy("length")
        .agg(F.sum("documents").alias("documents"))
    )

    global_window = build_group_window([], "length")
    longer_window = global_window.orderBy(F.desc("length")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tokens = F.col("length") * F.col("documents")
    with_totals = histogram.withColumns(
        {
            "longer_documents": F.coalesce(
                F.sum("documents").over(longer_window), F.lit(0)
            ),
            "longer_tokens": F.coalesce(F.sum(tokens).over(longer_window), F.lit(0)),
            "next_length": F.min("length").over(longer_window),
            "total_documents": F.sum("documents").over(global_window),
            "total_tokens": F.sum(tokens).over(global_window),
        }
    )
    share_within = F.expr(
        "try_divide(total_documents - longer_documents, total_documents)"
    )
    return with_totals.withColumns(
        {"truncated_tokens": _tokens_within("length"), "share_within": share_within}
    )


def _tokens_within(limit: str) -> Column:
    """Return the token count after truncating to ``limit``. Valid on the row with ``length <= limit < next_length``."""
    return F.expr(f"total_tokens - longer_tokens + {limit} * longer_documents")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the remaining tokens, truncated documents and dropped tokens for each non-negative ``context_limit``."""
    matching_limits = F.filter(
        F.lit(sorted(set(limits))).cast("array<bigint>"),
        lambda limit: (limit >= F.col("length"))
        & F.coalesce(limit < F.col("next_length"), F.lit(True)),
    )
    remaining_tokens = _tokens_within("context_limit")
    return histogram.withColumn("context_limit", F.explode(matching_limits)).select(
        "context_limit",
        remaining_tokens.alias("truncated_tokens"),
        F.col("longer_documents").alias("cut_documents"),
        (F.col("total_tokens") - remaining_tokens).alias("cut_tokens"),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of ``length`` for each ``share``, or no rows if there are no documents."""

    def match_quantile(share: float) -> Column:
        ratio = Fraction(share).limit_denominator(1_000_000)
        rank = f"greatest((total_documents * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}, 1)"
        return F.when(
            F.expr(
                f"total_documents - longer_documents - {rank} BETWEEN 0 AND documents - 1"
            ),
            float(share),
        )

    matching_shares = F.array_compact(
        F.array(*map(match_quantile, sorted(set(shares))))
    ).cast("array<double>")
    return histogram.select(F.explode(matching_shares).alias("share"), "length")
