"""Fuzzy line-level deduplication using an exact set-similarity self-join.

The filters in ``prefix_filter`` prune candidate pairs with no false negatives, and the rest are verified on their words.
One earlier match is enough to remove a line, so the join runs in two passes. The first verifies only each line's best
candidate, which removes a group of near duplicates in linear time. The second verifies all candidates of unresolved lines.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.prefix_filter import (
    CANDIDATE_SCHEMA,
    PACKED_ENTRIES_SCHEMA,
    SUMMARY_SCHEMA,
    TOLERANCE,
    ShardedSearch,
    summarize_lines,
)
from coursecast.llm.tables import (
    aliased,
    fetch_documents,
    to_struct,
    let,
    enrich_with_lookup,
)
from coursecast.llm.word_rarity import WordRarity
from coursecast.llm.words import WORD_PATTERN, split_words
from coursecast.operators.joins import (
    Lookup,
    no_hot_keys,
    salted_join,
    sketched_hot_keys,
)
from coursecast.session import checkpoint_table, get_shuffle_partitions, shuffle_cleanup
from coursecast.sources.folders import Store, scratch_tables

# Min and max prefix entries sorted per shard in the first pass, and the number of neighbours each is compared with.
# These settings only shift work between the two passes; they don't affect the result.
SHARD_ENTRIES = (1_000, 200_000)
WINDOW = 512
_SHARDS_PER_PARTITION = 4

_LINE_ID_COLUMNS = ["doc_id", "line_no"]
_EARLIER_LINE_ID_COLUMNS = ["earlier_doc_id", "earlier_line_no"]
_LINE_KEY = [*_LINE_ID_COLUMNS, "version"]


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of ``threshold`` or more with any earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Words must match exactly. ``text`` is
    replaced with the remaining lines, and ``n_lines`` and ``n_removed`` count only lines that contain a word. Existing
    columns with those names are overwritten; all others are preserved.

    Blank lines are always kept, and null and empty texts are returned unchanged. Texts and lines may have any length.
    Rows with a null id can't be ordered, so they are neither deduplicated nor matched against. Duplicate rows
    (same id and text) are treated as one document and get the same result. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    spark = docs.sparkSession
    # The version hash distinguishes different texts that share an id.
    join_keys = {"doc_id": F.col("doc_id").cast("long"), "version": F.xxhash64("text")}
    texts = docs.select(*aliased(join_keys), "text").dropna()
    with shuffle_cleanup(spark), scratch_tables(spark, "line-dedup") as store:
        rarity = WordRarity.of(texts)
        lines = store(_deduplicate_word_sets(texts, rarity, threshold))
        duplicates = _SimilarityJoin(texts, lines, threshold, store).later_matches(
            rarity.total_words
        )
        combined = lines.select(_LINE_KEY).unionByName(
            duplicates.withColumnRenamed("line_no", "removed"), True
        )
        kept_line_numbers = F.array_except(
            F.collect_list("line_no"), F.collect_list("removed")
        ).cast("array<int>")
        kept_lines = checkpoint_table(
            combined.groupBy(*join_keys).agg(kept_line_numbers.alias("kept"))
        )
    return enrich_with_lookup(
        docs,
        Lookup.of_large(kept_lines),
        join_keys,
        let(F.split("row.text", "\n"), _summarize_remaining_lines),
    )


def _summarize_remaining_lines(lines: Column) -> Column:
    def build_summary(blank_indices: Column) -> Column:
        kept_indices = F.coalesce("kept", F.array())
        has_doc_id = F.col("doc_id").isNotNull()
        non_blank_count = F.coalesce(
            F.array_size(lines) - F.array_size(blank_indices), F.lit(0)
        )
        deduped_text = F.array_join(
            F.transform(
                F.sort_array(F.concat(kept_indices, blank_indices)), lambda i: lines[i]
            ),
            "\n",
        )
        return to_struct(
            text=F.when(has_doc_id, deduped_text).otherwise(F.col("row.text")),
            n_lines=non_blank_count,
            n_removed=F.when(
                has_doc_id, non_blank_count - F.array_size(kept_indices)
            ).otherwise(0),
        )

    return let(
        F.array_compact(
            F.transform(lines, lambda line, i: F.when(~line.rlike(WORD_PATTERN), i))
        ),
        build_summary,
    )


def _deduplicate_word_sets(
    texts: DataFrame, rarity: WordRarity, threshold: float
) -> DataFrame:
    """Return the earliest line for each word set. Map-side aggregation collapses duplicates before the shuffle."""
    summarize = partial(summarize_lines, rarity=rarity, threshold=threshold)
    summaries = texts.mapInArrow(summarize, SUMMARY_SCHEMA).filter("size > 0")
    fingerprint_columns = summaries.columns[:2]
    value_columns = summaries.columns[2:]
    return (
        summaries.groupBy(fingerprint_columns)
        .agg(F.min(F.struct(*value_columns)).alias("first"))
        .select("first.*")
    )


def _explode_prefixes(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *_LINE_ID_COLUMNS,
        "size",
        "low_bits",
        "high_bits",
        "posexplode(prefix) AS (position, token)",
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Self-join of the materialized, distinct ``lines``. Words are fetched from ``texts`` only for verification."""

    texts: DataFrame
    lines: DataFrame
    threshold: float
    store: Store

    def later_matches(self, total_words: int) -> DataFrame:
        """Return the keys of lines that match an earlier line."""
        best_candidates = self.store(self._likeliest_candidates(total_words))
        duplicates = self._verified(
            best_candidates.dropna().select(
                *_LINE_ID_COLUMNS, *_EARLIER_LINE_ID_COLUMNS
            )
        )
        has_more_lookup = Lookup.of_stored(
            best_candidates.filter("has_more").select(_LINE_ID_COLUMNS)
        )
        unresolved = has_more_lookup.join(
            self.lines, _LINE_ID_COLUMNS, "left_semi", no_hot_keys
        ).join(duplicates, _LINE_KEY, "left_anti")
        probes = Lookup.of_stored(self.store(_explode_prefixes(unresolved)))
        return (
            duplicates
            if probes.is_empty
            else duplicates.union(
                self._verified(self.store(self._all_candidates(probes)))
            )
        )

    def _likeliest_candidates(self, total_words: int) -> DataFrame:
        """Return each line's nearest candidate within the search window. ``has_more`` flags other possible matches."""
        num_partitions, (min_entries, max_entries) = (
            get_shuffle_partitions(self.lines.sparkSession),
            SHARD_ENTRIES,
        )
        expected_entries = max(1 - self.threshold, 0.1) * total_words + 1
        shard_entries = min(
            max(
                math.ceil(expected_entries / (_SHARDS_PER_PARTITION * num_partitions)),
                min_entries,
            ),
            max_entries,
        )
        search = ShardedSearch(
            self.threshold,
            math.ceil(expected_entries / shard_entries),
            shard_entries,
            WINDOW,
        )
        packed_entries = self.lines.mapInArrow(
            search.deal, PACKED_ENTRIES_SCHEMA
        ).repartitionById(min(num_partitions, search.shards), "shard")
        shard_candidates = packed_entries.groupBy("shard").applyInArrow(
            lambda shard: search.nearest(shard), CANDIDATE_SCHEMA
        )
        candidate = F.when(
            F.col("distance").isNotNull(),
            F.struct("distance", *_EARLIER_LINE_ID_COLUMNS),
        )
        has_more = F.bool_or("has_more") | ~F.min(candidate).eqNullSafe(
            F.max(candidate)
        )
        per_line = shard_candidates.groupBy(_LINE_ID_COLUMNS).agg(
            F.min(candidate).alias("nearest"), has_more.alias("has_more")
        )
        return per_line.select(*_LINE_ID_COLUMNS, "nearest.*", "has_more")

    def _all_candidates(self, probes: Lookup) -> DataFrame:
        """Pair each probe line with every earlier line that passes the candidate filters."""
        entries = _explode_prefixes(self.lines)
        earlier_entries = entries.toDF(
            *[
                name if name == "token" else f"earlier_{name}"
                for name in entries.columns
            ]
        )
        combined_size = F.col("size") + F.col("earlier_size")
        min_overlap = (
            combined_size * (self.threshold / (1 + self.threshold)) - TOLERANCE
        )
        hamming_distance = F.expr(
            "bit_count(low_bits ^ earlier_low_bits) + bit_count(high_bits ^ earlier_high_bits)"
        )
        return (
            probes.join(earlier_entries, ["token"])
            .filter(
                "earlier_doc_id < doc_id OR earlier_doc_id = doc_id AND earlier_line_no < line_no"
            )
            # Positional filter; at position 0 it reduces to the length filter.
            .filter(
                F.expr("least(size - position, earlier_size - earlier_position)")
                >= min_overlap
            )
            .filter(hamming_distance <= combined_size - 2 * min_overlap)
            .select(*_LINE_ID_COLUMNS, *_EARLIER_LINE_ID_COLUMNS)
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the later line's key for each materialized pair that meets the threshold on its words, not just hashes."""
        line_ids = pairs.select(_LINE_ID_COLUMNS).union(
            pairs.select(_EARLIER_LINE_ID_COLUMNS)
        )
        line_lookup = Lookup.of_stored(
            self.store(
                line_ids.groupBy("doc_id").agg(
                    F.collect_set("line_no").alias("numbers")
                )
            )
        )

        def extract_word_sets(lines: Column) -> Column:
            def build_word_set(line_no: Column) -> Column:
                words = F.array_distinct(split_words(F.get(lines, line_no.cast("int"))))
                return to_struct(
                    line_no=line_no,
                    words=F.array_join(words, " "),
                    size=F.array_size(words),
                )

            return F.transform("numbers", build_word_set)

        candidate_docs = fetch_documents(self.texts, line_lookup)
        word_sets = self.store(
            candidate_docs.select(
                "doc_id",
                "version",
                F.inline(let(F.split("text", "\n"), extract_word_sets)),
            )
        )
        earlier_word_sets = word_sets.toDF(
            *[f"earlier_{name}" for name in word_sets.columns]
        )
        find_hot_keys = partial(sketched_hot_keys, pairs, _EARLIER_LINE_ID_COLUMNS)
        joined = salted_join(
            salted_join(pairs, word_sets, _LINE_ID_COLUMNS),
            earlier_word_sets,
            _EARLIER_LINE_ID_COLUMNS,
            hot_keys=find_hot_keys,
        )
        overlap = F.array_size(
            F.array_intersect(F.split("words", " "), F.split("earlier_words", " "))
        )
        jaccard = let(
            overlap,
            lambda num_shared: F.try_divide(
                num_shared, F.col("size") + F.col("earlier_size") - num_shared
            ),
        )
        return self.store(joined.filter(jaccard >= self.threshold).select(_LINE_KEY))
