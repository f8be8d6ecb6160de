"""Benchmark contamination detection using approximate word-level matching.

An item that allows k edits is split into k + 1 segments, at least one of which must match exactly. Every document is
searched for exact segment matches, and only the span around a hit is verified, using the bit-parallel edit distance of
Myers (1999). No match within the edit budget is missed. The benchmark is broadcast in blocks of bounded size. A single
block takes one scan and no document shuffle; with several, the matches are aggregated and joined back to the documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coursecast.llm.tables import (
    aliased,
    to_struct,
    let,
    enrich_with_lookup,
    with_fields,
)
from coursecast.llm.words import Words, text_slices, sanitize_utf8
from coursecast.operators.joins import Lookup

# Characters from scripts written without spaces. Each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N} ]+"
_PREFILTER_BITS = 22
_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for matching passages against benchmark items. Case, punctuation and whitespace are always ignored.

    Attributes:
        error_rate: An item of n words allows ``floor(error_rate * n)`` word insertions, deletions or substitutions.
        min_words: Shorter items never match, since common phrases are not evidence of contamination.
        block_bytes: Approximate size of each broadcast benchmark block. Each block requires one scan of the documents.
    """

    error_rate: float = 0.2
    min_words: int = 5
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "The error rate must be from 0 to below 1, and min_words at least 1."
            )

    def mark(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated`` and ``matches``, a sorted array of each matched ``item_id`` and its minimum edit ``distance``.

        Existing columns with those names are replaced; all others are kept. Each row is evaluated on its own full
        ``text``, even if ``doc_id`` is null or duplicated. Null and empty texts are never flagged, and an empty benchmark
        flags nothing. Null and empty items match nothing; items that share an id, including a null id, are reported once.
        """
        match_exprs = [self._search(block) for block in self._blocks(benchmark)]
        if len(match_exprs) == 1:
            return with_fields(docs, match_exprs[0], _verdict)
        # Scan once per block, so that a task holds only one index in memory.
        join_keys = _row_key_columns()
        matches = reduce(
            DataFrame.union,
            (docs.select(*aliased(join_keys), F.inline(expr)) for expr in match_exprs),
        )
        matches_by_doc = matches.groupBy(*join_keys).agg(
            F.collect_set(F.struct("item_id", "distance")).alias("found")
        )
        return enrich_with_lookup(
            docs,
            Lookup.of(matches_by_doc),
            join_keys,
            _verdict(F.coalesce("found", F.array())),
        )

    def _blocks(self, benchmark: DataFrame) -> list[DataFrame]:
        items = (
            benchmark.select(F.col("item_id").cast("long"), sanitize_utf8())
            .dropna(subset="text")
            .distinct()
        )
        total_bytes = items.selectExpr(
            "coalesce(sum(octet_length(text) + 16L), 1)"
        ).collect()[0][0]
        num_blocks = math.ceil(total_bytes / self.block_bytes)
        return [
            items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == i)
            for i in range(num_blocks)
        ]

    def _search(self, items: DataFrame) -> Column:
        """Build a column listing the item id and edit distance for every matching span of a row's ``text``."""
        broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

        @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = _SegmentIndex(broadcast_items.value, self)
            for texts in batches:
                matches = [[] for _ in range(len(texts))]
                for rows in text_slices(texts):
                    for row, item_id, distance in index.matches(texts[rows]):
                        matches[rows.start + row].append((item_id, distance))
                yield pa.array(matches, _MATCHES_TYPE)

        # Mark the UDF nondeterministic so the optimizer doesn't inline it into a later filter and evaluate it twice.
        return search.asNondeterministic()(sanitize_utf8())


def _verdict(found: Column) -> Column:
    def keep_best_per_item(sorted_matches: Column) -> Column:
        def is_first(match: Column, index: Column) -> Column:
            return (index == 0) | ~match["item_id"].eqNullSafe(
                F.get(sorted_matches, index - 1)["item_id"]
            )

        return F.filter(sorted_matches, is_first)

    return to_struct(
        contaminated=F.array_size(found) > 0,
        matches=let(F.sort_array(found), keep_best_per_item),
    )


def _row_key_columns() -> dict[str, Column]:
    return {
        "doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "version": F.xxhash64("text"),
    }


def _normalize_words(texts: pa.Array) -> Words:
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), _NON_WORD_PATTERN, " ")
    # The German sharp s uppercases to SS, so fold it to "ss".
    return Words.of(
        pc.replace_substring_regex(
            pc.replace_substring(cleaned, "ß", "ss"), _UNSPACED_SCRIPT_PATTERN, r" \1 "
        )
    )


class _SegmentIndex:
    """Hash index over the segments of one block of benchmark items."""

    def __init__(self, items: pa.Table, config: DecontaminationConfig) -> None:
        words = _normalize_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.items = np.split(words.hashes, words.offsets[1:-1])
        self.budgets = (
            np.floor(config.error_rate * words.counts + 1e-9).astype(int).tolist()
        )
        by_width = defaultdict(list)
        for item in np.flatnonzero(words.counts >= config.min_words).tolist():
            size, num_segments = len(self.items[item]), self.budgets[item] + 1
            for start, stop in pairwise(
                size * i // num_segments for i in range(num_segments + 1)
            ):
                by_width[stop - start].append((item, start))
        self.widths = list(by_width)
        self.pieces = defaultdict(list)
        # Prefilter on the hash prefix: a single lookup rejects nearly all windows that match no segment.
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        for width, locations in by_width.items():
            starts, hashes = words.windows(width)
            segment_hashes = hashes[
                np.searchsorted(
                    starts, [words.offsets[item] + start for item, start in locations]
                )
            ]
            self.sieve[segment_hashes >> (64 - _PREFILTER_BITS)] = True
            for segment_hash, location in zip(segment_hashes.tolist(), locations):
                self.pieces[segment_hash].append(location)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int | None, int]]:
        """Yield the text index, item id and edit distance for each matching span."""
        words = _normalize_words(texts)
        for text_index, item, start, stop in self._stretches(words):
            distance = substring_edit_distance(
                self.items[item].tolist(), words.hashes[start:stop].tolist()
            )
            if distance <= self.budgets[item]:
                yield text_index, self.item_ids[item], distance

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate spans around segment hits. Overlapping spans are merged to keep repetitive text cheap to verify."""
        hits = []
        for width in self.widths:
            starts, hashes = words.windows(width)
            candidates = np.flatnonzero(
                self.sieve[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
            )
            text_indices = (
                np.searchsorted(words.offsets, starts[candidates], "right") - 1
            )
            hits += zip(
                starts[candidates].tolist(),
                text_indices.tolist(),
                hashes[candidates].tolist(),
            )
        open_spans: dict[int, tuple[int, int, int, int]] = {}
        for position, text_index, window_hash in sorted(hits):
            for item, offset in self.pieces.get(window_hash, ()):
                start = max(
                    position - offset - self.budgets[item], words.offsets[text_index]
                )
                stop = min(
                    position - offset + len(self.items[item]) + self.budgets[item],
                    words.offsets[text_index + 1],
                )
                if prev_span := open_spans.get(item):
                    prev_text_index, _, prev_start, prev_stop = prev_span
                    if prev_text_index == text_index and start <= prev_stop:
                        start = min(start, prev_start)
                        stop = max(stop, prev_stop)
                    else:
                        yield prev_span
                open_spans[item] = text_index, item, start, stop
        yield from open_spans.values()


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty ``pattern`` and any substring of ``text``.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            (match_mask & vertical_pos) + vertical_pos
        ) ^ vertical_pos | match_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        distance += (horizontal_pos >> last_row & 1) - (horizontal_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
    return min_distance
