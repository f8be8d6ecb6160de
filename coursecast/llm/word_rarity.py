"""A global ordering of corpus words by ascending frequency, stored in a fixed-size hash table.

Words are counted by hash slot. Collisions overestimate frequencies, which slows prefix filtering slightly but never
drops a match: any ordering is correct, as long as all lines use the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from coursecast.llm.words import Words, text_slices

# A token packs a word's 8-bit frequency class above 40 bits of its hash, so tokens sort rarest first.
TOKEN_BITS = 48
_HASH_BITS = 40
_CLASSES_PER_DOUBLING = 4
_SLOT_BITS = 22
# Each task splits its partial counts into this many partitions, which are summed in parallel.
_NUM_PARTITIONS = 256


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            np.add.at(
                counts, _hashes_to_slots(Words.of(batch["text"][row_slice]).hashes), 1
            )
    used_slots = np.flatnonzero(counts)
    if len(used_slots):
        offsets = np.searchsorted(
            used_slots,
            np.arange(_NUM_PARTITIONS + 1) * (len(counts) // _NUM_PARTITIONS),
        )
        slots, sums = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (used_slots.astype(np.int32), counts[used_slots])
        )
        yield pa.record_batch(
            {
                "part": np.arange(_NUM_PARTITIONS, dtype=np.int32),
                "slots": slots,
                "counts": sums,
            }
        )


def _classify_partition(
    key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((1 << _SLOT_BITS) // _NUM_PARTITIONS, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            batch["slots"].flatten().to_numpy() % len(counts),
            batch["counts"].flatten().to_numpy(),
        )
    classes = np.ceil(_CLASSES_PER_DOUBLING * np.log2(counts + 1)).astype(np.uint8)
    yield pa.record_batch(
        {
            "part": [key[0].as_py()],
            "classes": [classes.tobytes()],
            "words": [int(counts.sum())],
        }
    )


@dataclass(frozen=True)
class WordRarity:
    """The frequency class of every hash slot (4 MB in total) and the total word count."""

    classes: Broadcast[np.ndarray]
    total_words: int

    @classmethod
    def of(cls, docs: DataFrame) -> WordRarity:
        """Build the frequency table by counting every word in the ``text`` column."""
        counts = docs.select("text").mapInArrow(
            _count_words, "part int, slots array<int>, counts array<bigint>"
        )
        partitions = counts.groupBy("part").applyInArrow(
            _classify_partition, "part bigint, classes binary, words bigint"
        )
        classes = np.zeros(1 << _SLOT_BITS, np.uint8)
        total_words = 0
        for partition_id, partition_classes, num_words in partitions.collect():
            classes.reshape(_NUM_PARTITIONS, -1)[partition_id] = np.frombuffer(
                partition_classes, np.uint8
            )
            total_words += num_words
        return cls(docs.sparkSession.sparkContext.broadcast(classes), total_words)

    def tokens(self, words: Words) -> np.ndarray:
        classes = self.classes.value[_hashes_to_slots(words.hashes)].astype(np.uint64)
        return classes << _HASH_BITS | words.hashes & ((1 << _HASH_BITS) - 1)


def max_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return an upper bound on the corpus frequency of each token's word."""
    return np.exp2(np.arange(256) / _CLASSES_PER_DOUBLING)[tokens >> _HASH_BITS]
