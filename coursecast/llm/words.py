"""Word tokenization for Spark expressions and Arrow batches. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from coursecast.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    enumerate_lists,
    mix,
    hash_combine,
    lengths_to_offsets,
    sum_lists,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sized so that the working arrays for one slice of text fit in a CPU core's cache.
_SLICE_BYTES = 1 << 19


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark tolerates them, but Arrow and Python reject them."""
    return F.make_valid_utf8(text).alias("text")


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_slices(texts: pa.Array, min_row_bytes: int = 16) -> Iterator[slice]:
    """Split rows into slices of at most 512 KiB and, by default, 32,768 rows. A longer text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return bounded_slices(np.maximum(sizes, min_row_bytes), _SLICE_BYTES)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """64-bit word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = utf8_bytes(texts)
        in_word = np.concatenate([[False], is_word_byte(data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            _hash_spans(data, starts, ends - starts),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram. N-grams never cross text boundaries."""
        is_valid_start = (
            np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes)) >= n
        )
        num_windows = max(len(self.hashes) - n + 1, 0)
        window_hashes = self.hashes[:num_windows].copy()
        for offset in range(1, n):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += self.hashes[offset : offset + num_windows]
        starts = np.flatnonzero(is_valid_start)
        return starts, mix(window_hashes[starts])

    def count_repeated(self, n: int) -> np.ndarray:
        """For each text, count the words covered by an n-gram that occurs more than once in that text."""
        starts, hashes = self.windows(n)
        keys = hash_combine(hashes, self.owners[starts])
        order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        duplicate_starts = starts[
            order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        is_covered = np.zeros(len(self.hashes), bool)
        for offset in range(n):
            is_covered[duplicate_starts + offset] = True
        return sum_lists(is_covered, self.offsets)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte span in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def load_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (
            np.maximum(8 - remaining_bytes, 0) * 8
        ).astype(np.uint64)

    hashes = hash_combine(load_chunks(starts, lengths), lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    parent_indices, chunk_indices = enumerate_lists(tail_chunk_counts)
    spans = long_spans[parent_indices]
    offsets = 8 * (chunk_indices + 1)
    tail_hashes = hash_combine(
        load_chunks(starts[spans] + offsets, lengths[spans] - offsets) ^ hashes[spans],
        chunk_indices,
    )
    hashes[long_spans] = sum_lists(tail_hashes, lengths_to_offsets(tail_chunk_counts))
    return hashes
