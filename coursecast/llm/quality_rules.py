"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

This keeps a good article's paragraphs while removing its menu and footer, whereas a document-level filter would have to
keep or drop all three. Each rule is a predicate, built from native Spark functions, that is true when a line fails.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.arrays import sum_lists
from coursecast.llm.tables import to_struct, let, with_fields
from coursecast.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    Words,
    is_word_byte,
    text_slices,
    utf8_bytes,
)

LineRule = Callable[[Column], Column]

SYMBOLS = "#*$%&|<>"
# Phrases typical of cookie banners, legal footers and calls to action.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
_SENTENCE_END_PATTERN = rf"[.!?…][\"'”’»)\]]*(?:{WHITESPACE_PATTERN}|$)|[。！？।؟]"
_REPEATED_PUNCTUATION_PATTERN = r"[!?#*$%&=~^]{2}"
_MENU_SEPARATOR_PATTERN = r" [|>»›•·] "
# A line is not prose if it has repeated punctuation or a menu separator at least once per this many characters.
_CHARACTERS_PER_MARK = 40
# Longer lines are treated as prose that only mentions a boilerplate phrase.
_MAX_BOILERPLATE_LENGTH = 200
_REPEAT_WINDOW = 3
_WORD_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")


def _has_high_match_density(line: Column, pattern: str) -> Column:
    return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
        F.length(line) / _CHARACTERS_PER_MARK, F.lit(2)
    )


def is_badly_punctuated(line: Column) -> Column:
    """Check whether the line has no sentence-ending punctuation or a high density of repeated punctuation."""
    return ~line.rlike(_SENTENCE_END_PATTERN) | _has_high_match_density(
        line, _REPEATED_PUNCTUATION_PATTERN
    )


def is_navigation(line: Column) -> Column:
    """Check whether the line consists of short items between separators, as in a menu or breadcrumb trail."""
    return _has_high_match_density(line, _MENU_SEPARATOR_PATTERN)


def is_boilerplate(line: Column) -> Column:
    return (F.length(line) <= _MAX_BOILERPLATE_LENGTH) & F.lower(line).rlike(
        "|".join(BOILERPLATE_PHRASES)
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class QualityRules:
    """Line-level rules and document-level thresholds.

    Attributes:
        line_rules: Rules by name. A line that fails several is attributed to the first.
        max_lost_share: Maximum fraction of the characters in a document's lines that may be removed.
        min_words: Minimum word count for a document, regardless of the line rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams, regardless of the line rules.
    """

    line_rules: Mapping[str, LineRule] = field(default_factory=LINE_RULES.copy)
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def apply(self, docs: DataFrame) -> DataFrame:
        """Evaluate each row's full ``text`` independently, without a shuffle. Adds or replaces these columns:

        * ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters in ``SYMBOLS``;
          ``n_dup_lines``, lines that contain a word and duplicate an earlier line; ``n_repeat_words``, words in a
          trigram that occurs more than once. All are computed on the original text.
        * ``base_failed``: too few words or too many repeated words. ``kept``: neither, and within ``max_lost_share``.
        * ``removed_lines``, a count per rule; ``lost_share``; and ``clean_text``, the text with failed lines removed.

        Lines without words pass. A null or empty text has counts of 0, fails, and is copied to ``clean_text`` as is.
        Other columns are not used, so null ids and duplicate rows pass through. Empty input gives empty output.
        """
        # The UDF is marked nondeterministic so the optimizer doesn't inline it into a later filter and run it twice.
        count_words = F.arrow_udf(
            _count_words, ", ".join(f"{name} bigint" for name in _WORD_COUNT_FIELDS)
        )
        line_results = F.transform(
            F.split(F.coalesce("text", F.lit("")), "\n"), self._judge
        )
        inputs = to_struct(
            counts=count_words.asNondeterministic()("text"), lines=line_results
        )
        return with_fields(
            docs,
            let(
                inputs, lambda fields: self._verdict(fields["counts"], fields["lines"])
            ),
        )

    def _judge(self, line: Column) -> Column:
        failures = [F.when(rule(line), name) for name, rule in self.line_rules.items()]
        return to_struct(
            text=line,
            failed=F.when(
                line.rlike(WORD_PATTERN),
                F.coalesce(*failures, F.lit(None).cast("string")),
            ),
        )

    def _verdict(self, counts: Column, lines: Column) -> Column:
        def count_chars(selected_lines: Column) -> Column:
            return F.aggregate(
                selected_lines,
                F.lit(0).cast("long"),
                lambda acc, line: acc + F.length(line["text"]),
            )

        def count_failed(rule_name: Column) -> Column:
            return F.array_size(
                F.filter(lines["failed"], lambda failed_rule: failed_rule == rule_name)
            )

        lines_with_words = F.filter(
            lines["text"], lambda line: line.rlike(WORD_PATTERN)
        )
        duplicate_count = let(
            lines_with_words,
            lambda arr: F.array_size(arr) - F.array_size(F.array_distinct(arr)),
        )
        passed_lines = F.filter(lines, lambda line: line["failed"].isNull())
        removed_chars = count_chars(
            F.filter(lines, lambda line: line["failed"].isNotNull())
        )
        lost_share = F.when(
            removed_chars > 0, removed_chars / count_chars(lines)
        ).otherwise(0.0)
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        rule_names = F.lit(list(self.line_rules)).cast("array<string>")
        return to_struct(
            n_words=n_words,
            word_chars=counts["word_chars"],
            n_symbols=counts["n_symbols"],
            n_dup_lines=duplicate_count.cast("long"),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (lost_share <= self.max_lost_share),
            removed_lines=F.map_from_arrays(
                rule_names, F.transform(rule_names, count_failed)
            ),
            lost_share=lost_share,
            clean_text=F.when(
                F.col("text").isNotNull(), F.array_join(passed_lines["text"], "\n")
            ),
        )


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros((len(_WORD_COUNT_FIELDS), len(texts)), np.int64)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    for rows in text_slices(texts):
        (data, offsets), words = utf8_bytes(texts[rows]), Words.of(texts[rows])
        is_word_char_start = is_word_byte(data) & (data & 0xC0 != 0x80)
        word_chars = sum_lists(is_word_char_start, offsets)
        n_symbols = sum_lists(is_symbol[data], offsets)
        counts[:, rows] = (
            words.counts,
            word_chars,
            n_symbols,
            words.count_repeated(_REPEAT_WINDOW),
        )
    return pa.StructArray.from_arrays(list(counts), list(_WORD_COUNT_FIELDS))
