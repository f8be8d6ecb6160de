"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source becomes a stream: its documents are reshuffled every epoch, truncated at its target, and split into blocks
with a fixed word count. The van der Corput sequence, mapped through the sources' cumulative weights, assigns a source
to each output slot, and a source's n-th slot gets its n-th block. Any contiguous range of the mix then matches the target
proportions to within a few blocks, whereas random sampling error would grow with the square root of the range's length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.tables import aliased, let
from coursecast.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from coursecast.operators.joins import Lookup
from coursecast.operators.ordering import with_running_aggregates
from coursecast.session import checkpoint_table

# Non-null surrogate keys make joins on source and id null-safe.
_SOURCE_KEY = "source_key"
_DOCUMENT_KEYS = ["doc_key", "version"]
_MIN_CELLS = 1024


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(
        _SOURCE_KEY
    )


def _document_keys() -> list[Column]:
    version = F.xxhash64(
        F.isnull("doc_id"), F.isnull("source"), "source", F.isnull("text"), "text"
    )
    return aliased(
        {
            "doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
            "version": version,
        }
    )


@dataclass(frozen=True)
class SizedCorpus:
    """Checkpointed word counts for ``documents`` and ``sources``, reusable across mixes."""

    documents: DataFrame
    sources: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> SizedCorpus:
        """Count the words in each full ``text`` in a single pass. Only ``doc_id``, ``source`` and ``text`` are read.

        Null or empty texts have size 0 and are never sampled. Null is a valid source or id. Rows are deduplicated
        on all three columns. Empty input produces an empty mix.
        """
        word_counts = docs.select(
            *_document_keys(),
            "doc_id",
            "source",
            _source_key(),
            word_count("text").alias("size"),
        )
        documents = checkpoint_table(word_counts.distinct())
        sources = documents.groupBy(_SOURCE_KEY, "source").agg(
            F.sum("size").alias("source_size")
        )
        return cls(documents, checkpoint_table(sources))

    def mix(
        self,
        weights: DataFrame,
        total_words: int | None = None,
        max_epochs: float = 3,
        block_words: int = 1024,
        seed: int = 42,
    ) -> Mix:
        """Allocate ``total_words`` (default: the corpus size) across sources in proportion to ``weight``.

        Each source is capped at ``max_epochs`` times its size; the excess is redistributed by weight until no source
        exceeds its cap or all are exhausted. Target word counts are met exactly, so a source's last document may be
        truncated and its last block partial. Sources with a missing, null, non-finite or non-positive weight get no
        words. If a source has several weights, the largest is used. The mix is deterministic given the documents and seed.
        """
        if block_words < 1 or not 0 < max_epochs < math.inf:
            raise ValueError(
                "Blocks need at least one word, and max_epochs must be positive and finite."
            )
        valid_weights = weights.filter(
            (F.col("weight") > 0) & (F.col("weight") < math.inf)
        )
        max_weights = valid_weights.groupBy(_source_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted_sources = self.sources.join(max_weights, _SOURCE_KEY, "left").fillna(
            {"weight": 0}
        )
        if total_words is None:
            total_words = self.sources.selectExpr(
                "coalesce(sum(source_size), 0)"
            ).collect()[0][0]
        capped_sources = weighted_sources.withColumn(
            "cap", F.col("source_size") * float(max_epochs)
        )
        quota = F.least(F.round("target"), F.floor("cap")).cast("long")
        targets = Lookup.of(
            _with_targets(capped_sources, total_words)
            .withColumn("quota", quota)
            .drop("source", "cap")
        )
        documents = targets.join(self.documents, [_SOURCE_KEY])
        schedule = _schedule_blocks(
            targets.facts.selectExpr(
                _SOURCE_KEY, f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
            )
        )
        return Mix(
            documents,
            _blocks(documents, block_words, seed).join(
                schedule, [_SOURCE_KEY, "block"]
            ),
        )


@dataclass(frozen=True)
class Mix:
    """All ``documents`` with their source targets, and the document chunks (``pieces``) assigned to output slots."""

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each document's ``size``, words sampled across all epochs (``taken``) and source-level statistics."""
        sample_stats = self.pieces.groupBy(_DOCUMENT_KEYS).agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        doc_stats = self.documents.join(sample_stats, _DOCUMENT_KEYS, "left").fillna(
            {"taken": 0}
        )
        return doc_stats.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each chunk's ``text`` from the original ``docs``. Sort by ``slot`` and ``offset`` to read in mix order."""
        chunk_columns = (
            "slot",
            "offset",
            "doc_id",
            "source",
            "epoch",
            "first_word",
            "words",
        )
        chunks_by_doc = self.pieces.groupBy(*_DOCUMENT_KEYS, "size").agg(
            F.collect_list(F.struct(*chunk_columns)).alias("pieces")
        )
        texts = (
            docs.select(*_document_keys(), "text")
            .repartition(*_DOCUMENT_KEYS)
            .dropDuplicates(_DOCUMENT_KEYS)
        )

        def with_texts(words: Column) -> Column:
            def with_text(chunk: Column) -> Column:
                chunk_words = F.slice(
                    words,
                    (chunk["first_word"] + 1).cast("int"),
                    chunk["words"].cast("int"),
                )
                is_full_doc = chunk["words"] == F.col("size")
                return chunk.withField(
                    "text",
                    F.when(is_full_doc, F.col("text")).otherwise(
                        F.array_join(chunk_words, "")
                    ),
                )

            return F.transform("pieces", with_text)

        # Preserve the whitespace around each word so that concatenating a document's chunks reproduces its text.
        words_with_whitespace = F.regexp_extract_all(
            "text",
            F.lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
            0,
        )
        needs_split = F.array_min("pieces.words") < F.col("size")
        return texts.join(chunks_by_doc, _DOCUMENT_KEYS).select(
            F.inline(let(F.when(needs_split, words_with_whitespace), with_texts))
        )


def _with_targets(sources: DataFrame, total_words: int) -> DataFrame:
    """Add ``target``: each source's weight times a common scale factor, limited to its ``cap`` (water-filling).

    Sources reach their caps in order of cap / weight. For each source, assuming that only the preceding ones are capped
    gives a lower bound on the scale factor. One of these bounds is exact, so taking the maximum avoids iterating.
    """
    sort_keys = [(F.col("cap") / F.col("weight")), _SOURCE_KEY]
    running_totals = with_running_aggregates(
        sources.filter("weight > 0"), [], sort_keys, {"cap": "sum", "weight": "sum"}
    )
    remaining_words = total_words - F.coalesce("cap_before", F.lit(0))
    remaining_weight = F.expr(
        "greatest(weight_total - coalesce(weight_before, 0), weight)"
    )
    scale_factor = (
        running_totals.select(F.max(remaining_words / remaining_weight)).collect()[0][0]
        or 0.0
    )
    return sources.withColumn("target", F.least("cap", F.col("weight") * scale_factor))


def _blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents into the chunks that make up each ``block`` of each source's stream."""
    doc_columns = (*_DOCUMENT_KEYS, "doc_id", "source", _SOURCE_KEY, "size")
    epoch_expr = "explode(sequence(0L, (quota - 1) DIV source_size)) AS epoch"
    doc_epochs = documents.filter("size > 0 AND quota > 0").selectExpr(
        *doc_columns, "quota", epoch_expr
    )
    shuffled = doc_epochs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", *_DOCUMENT_KEYS)
    )
    start = F.coalesce("size_before", F.lit(0))
    spans = (
        with_running_aggregates(
            shuffled, [_SOURCE_KEY], ["epoch", "lot", *_DOCUMENT_KEYS], {"size": "sum"}
        )
        .withColumns({"start": start, "stop": F.least(start + F.col("size"), "quota")})
        .filter("start < stop")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words}))"
            ),
        )
    )
    chunk_start = f"greatest(start, block * {block_words})"
    chunk_stop = f"least(stop, (block + 1) * {block_words})"
    return spans.selectExpr(
        *doc_columns,
        "epoch",
        "block",
        f"{chunk_start} % {block_words} AS offset",
        f"{chunk_start} - start AS first_word",
        f"{chunk_stop} - {chunk_start} AS words",
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign an output ``slot`` to each ``block``, given the number of ``blocks`` per source.

    Scaled by 2^bits, the first 2^bits van der Corput points are the integers in [0, 2^bits), in bit-reversed order.
    Each source gets a contiguous range with one point per block. Points beyond the last range are skipped.
    """
    running_totals = with_running_aggregates(
        sources.filter("blocks > 0"), [], [_SOURCE_KEY], {"blocks": "sum"}
    ).fillna({"blocks_before": 0})
    source_ranges = checkpoint_table(
        running_totals.selectExpr(
            _SOURCE_KEY, "blocks_before AS low", "blocks_before + blocks AS high"
        )
    )
    num_sources, num_slots = source_ranges.selectExpr(
        "count(*)", "coalesce(max(high), 0)"
    ).collect()[0]
    num_bits = max(num_slots - 1, 1).bit_length()
    # Equal-width bins (``cell``) turn the range join between points and sources into an equi-join without hot keys.
    bin_size = num_slots // max(num_sources, _MIN_CELLS) + 1
    binned_ranges = source_ranges.withColumn(
        "cell",
        F.expr(f"explode(sequence(low DIV {bin_size}, (high - 1) DIV {bin_size}))"),
    )
    points = sources.sparkSession.range(num_slots).selectExpr(
        "id AS point", f"id DIV {bin_size} AS cell"
    )
    return (
        points.join(binned_ranges, "cell")
        .filter("point >= low AND point < high")
        .selectExpr(
            _SOURCE_KEY,
            f"({_count_earlier_points_below('high', num_bits)}) - ({_count_earlier_points_below('low', num_bits)}) AS block",
            f"{_count_earlier_points_below(f'{num_slots}L', num_bits)} AS slot",
        )
    )


def _count_earlier_points_below(bound: str, num_bits: int) -> str:
    """Build SQL that counts the points below ``bound`` preceding ``point`` in the sequence, to rank without sorting.

    An earlier point shares this point's low-order bits, up to a bit that only this point has set. For each such bit,
    the earlier points form an arithmetic progression, so one division counts those below the bound.
    """
    count_exprs = (
        f"({bound} - point % {1 << bit}L + {(2 << bit) - 1}L) DIV {2 << bit}L"
        for bit in range(num_bits)
    )
    return " + ".join(
        f"getbit(point, {bit}) * ({count_expr})"
        for bit, count_expr in enumerate(count_exprs)
    )
