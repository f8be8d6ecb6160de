"""Executor-side logic for the line similarity join: summarize each line and find its nearest candidate match.

Each line is represented as a set of words in a global order, rarest first. A pair of lines can only reach the
threshold if it passes all of these filters, which have no false negatives (Xiao et al., 2008; Sandes et al., 2020):

* **Prefix.** The prefixes (first few words) of the two lines share a word.
* **Length.** The ratio of the smaller set size to the larger is at least the threshold.
* **Position.** Both lines have enough words left after the first shared word.
* **Bitmap.** The Hamming distance between their parity bitmaps does not exceed the allowed symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursecast.llm.arrays import (
    bounded_slices,
    enumerate_lists,
    mix,
    hash_combine,
    lengths_to_offsets,
    run_start_mask,
    sum_lists,
)
from coursecast.llm.word_rarity import TOKEN_BITS, WordRarity, max_occurrences
from coursecast.llm.words import Words, text_slices

SUMMARY_SCHEMA = """fingerprint bigint, second_fingerprint bigint, doc_id bigint, line_no bigint, version bigint,
    size bigint, low_bits bigint, high_bits bigint, prefix array<bigint>"""
PACKED_ENTRIES_SCHEMA = "shard int, entries binary"
CANDIDATE_SCHEMA = """doc_id bigint, line_no bigint, distance double, earlier_doc_id bigint, earlier_line_no bigint,
    has_more boolean"""
# Relax the filters slightly so that rounding errors cannot drop a pair that is exactly at the threshold.
TOLERANCE = 1e-6

# Each entry represents one token in a line's prefix.
_LINE_FIELDS = {
    "doc_id": "<i8",
    "line_no": "<i4",
    "size": "<i4",
    "low_bits": "<i8",
    "high_bits": "<i8",
}
_ENTRY_DTYPE = np.dtype([("token", "<i8"), ("position", "<i4"), *_LINE_FIELDS.items()])
_ENTRY_BATCH_SIZE = 1 << 19
_PAIR_BATCH_SIZE = 1 << 16


def summarize_lines(
    docs: Iterator[pa.RecordBatch], rarity: WordRarity, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each line's size, bitmap and prefix, along with a 128-bit fingerprint of its word set."""
    for batch in (
        doc_batch[rows] for doc_batch in docs for rows in text_slices(doc_batch["text"])
    ):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        doc_idx, line_numbers = enumerate_lists(
            pc.list_value_length(doc_lines).to_numpy()
        )
        doc_columns = {
            name: batch[name].take(doc_idx) for name in ("doc_id", "version")
        }
        lines = pa.record_batch(
            doc_columns | {"line_no": line_numbers, "line": doc_lines.flatten()}
        )
        for rows in text_slices(lines["line"]):
            yield _build_line_summaries(lines[rows], rarity, threshold)


def _build_line_summaries(
    lines: pa.RecordBatch, rarity: WordRarity, threshold: float
) -> pa.RecordBatch:
    words = Words.of(lines["line"])
    keys = words.owners.astype(np.uint64) << TOKEN_BITS | rarity.tokens(words)
    order = np.argsort(keys)
    distinct_idx = order[run_start_mask(keys[order])]
    sorted_keys = keys[distinct_idx].view(np.int64)
    token_line_idx = sorted_keys >> TOKEN_BITS
    tokens = sorted_keys & ((1 << TOKEN_BITS) - 1)
    offsets = np.searchsorted(token_line_idx, np.arange(len(lines) + 1))
    sizes = np.diff(offsets)
    parities = (
        np.bincount(
            token_line_idx << 7 | tokens & 127, minlength=len(lines) << 7
        ).astype(np.uint8)
        & 1
    )
    bitmaps = np.packbits(parities).view(np.int64)
    prefix_sizes = np.minimum(
        sizes - np.ceil(threshold * sizes - TOLERANCE).astype(np.int64) + 1, sizes
    )
    line_idx, position = enumerate_lists(prefix_sizes)
    # Use the full word hashes: fingerprint matches are not verified, and tokens can collide among millions of words.
    hashes = words.hashes[distinct_idx]
    return pa.record_batch(
        {
            "fingerprint": sum_lists(hashes, offsets).view(np.int64),
            "second_fingerprint": sum_lists(mix(hashes), offsets).view(np.int64),
            **{name: lines[name] for name in ("doc_id", "line_no", "version")},
            "size": sizes,
            "low_bits": bitmaps[0::2],
            "high_bits": bitmaps[1::2],
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_sizes), tokens[offsets[line_idx] + position]
            ),
        }
    )


@dataclass(frozen=True)
class ShardedSearch:
    """Candidate search that partitions entries into ``shards`` by token and compares each with ``window`` neighbours.

    A token that may have more than ``shard_entries`` entries is salted across several shards. Salted entries, and
    entries with more than ``window`` candidates, are only partially searched and are flagged with ``has_more``.
    """

    threshold: float
    shards: int
    shard_entries: float
    window: int

    def deal(self, summaries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each batch's entries into one binary value per shard, which shuffles far faster than a row per entry."""
        for batch in summaries:
            prefix_sizes = pc.list_value_length(batch["prefix"]).to_numpy()
            for rows in bounded_slices(prefix_sizes, _ENTRY_BATCH_SIZE):
                line_idx, position = enumerate_lists(prefix_sizes[rows])
                token = batch["prefix"][rows].flatten().to_numpy().view(np.uint64)
                line_columns = {
                    name: batch[name][rows].to_numpy() for name in _LINE_FIELDS
                }
                line_hash = hash_combine(
                    mix(line_columns["doc_id"].view(np.uint64)), line_columns["line_no"]
                )
                shard = (
                    hash_combine(
                        token, mix(line_hash[line_idx] ^ token) % self._salts(token)
                    )
                    % self.shards
                )
                order = np.argsort(shard)
                entries = np.empty(len(order), _ENTRY_DTYPE)
                entries["token"], entries["position"] = token[order], position[order]
                for name, values in line_columns.items():
                    entries[name] = values[line_idx[order]]
                starts = np.flatnonzero(run_start_mask(shard[order]))
                payloads = [chunk.tobytes() for chunk in np.split(entries, starts[1:])]
                yield pa.record_batch(
                    {
                        "shard": shard[order[starts]].astype(np.int32),
                        "entries": payloads,
                    }
                )

    def nearest(self, shard: pa.Table) -> pa.Table:
        """For each entry in a shard, find the earlier entry with the nearest bitmap that passes the filters, if any."""
        packed = np.frombuffer(b"".join(shard["entries"].to_pylist()), _ENTRY_DTYPE)
        order = np.lexsort(
            (packed["doc_id"], _sort_key(packed["token"], packed["size"]))
        )
        entries = {
            name: packed[name].astype(np.int64)[order] for name in _ENTRY_DTYPE.names
        }
        start, candidate_counts, has_more = self._windows(entries)
        nearest = np.full(len(order), -1)
        distance = np.zeros(len(order))
        for probe, candidate, pair_distance in self._passing_pairs(
            entries, start, candidate_counts
        ):
            by_distance = np.lexsort((pair_distance, probe))
            is_best = run_start_mask(probe[by_distance])
            best = by_distance[is_best]
            nearest[probe[best]], distance[probe[best]] = (
                candidate[best],
                pair_distance[best],
            )
            has_more[probe[by_distance[~is_best]]] = True

        output_idx = np.flatnonzero(has_more | (nearest >= 0))
        line_keys = {name: entries[name][output_idx] for name in ("doc_id", "line_no")}
        matches = {
            "distance": distance[output_idx],
            **{
                f"earlier_{name}": entries[name][nearest[output_idx]]
                for name in line_keys
            },
        }
        matches = {
            name: pa.array(values, mask=nearest[output_idx] < 0)
            for name, values in matches.items()
        }
        return pa.table({**line_keys, **matches, "has_more": has_more[output_idx]})

    def _salts(self, tokens: np.ndarray) -> np.ndarray:
        return np.ceil(max_occurrences(tokens) / self.shard_entries).astype(np.uint64)

    def _windows(
        self, entries: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and size of each entry's candidate window, and whether candidates may exist outside it."""
        token = entries["token"]
        size = entries["size"]
        threshold = self.threshold
        keys = _sort_key(token, size)
        # Entries are sorted by token and size, so the length and position filters select one contiguous range.
        max_size = (
            (size - entries["position"]) * (1 + threshold) / threshold
            - size
            + TOLERANCE
        )
        start = np.searchsorted(
            keys, _sort_key(token, np.ceil(threshold * size - TOLERANCE))
        )
        stop = np.searchsorted(keys, _sort_key(token, max_size), "right")
        has_more = (self._salts(token) > 1) | (stop - start > self.window)
        # If the range exceeds the window, start at the earliest lines with the same size as the entry.
        start = np.maximum(
            start, np.minimum(np.searchsorted(keys, keys), stop - self.window)
        )
        return start, np.clip(stop - start, 0, self.window), has_more

    def _passing_pairs(
        self,
        entries: dict[str, np.ndarray],
        start: np.ndarray,
        candidate_counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield probe indices, earlier candidate indices and Hamming distances per word for pairs passing the filters.

        All pairs for a given probe entry are yielded in the same batch.
        """
        doc_id, line_no, size, position = (
            entries[name] for name in ("doc_id", "line_no", "size", "position")
        )
        bitmap_halves = [
            entries[name].view(np.uint64) for name in ("low_bits", "high_bits")
        ]
        folded = bitmap_halves[0] ^ bitmap_halves[1]
        max_hamming = size * (1 / self.threshold - 1) + TOLERANCE
        for rows in bounded_slices(candidate_counts, _PAIR_BATCH_SIZE):
            probe, offset = enumerate_lists(candidate_counts[rows])
            probe += rows.start
            candidate = start[probe] + offset
            # Prefilter on the XOR-folded 64-bit bitmap, which prunes nearly all pairs at a fraction of the cost.
            is_near = (
                np.bitwise_count(folded[probe] ^ folded[candidate])
                <= max_hamming[probe]
            ) & (probe != candidate)
            probe, candidate = probe[is_near], candidate[is_near]
            total_size = size[probe] + size[candidate]
            min_overlap = total_size * self.threshold / (1 + self.threshold) - TOLERANCE
            hamming = sum(
                np.bitwise_count(bits[probe] ^ bits[candidate])
                for bits in bitmap_halves
            )
            passes = (
                np.where(
                    doc_id[candidate] == doc_id[probe],
                    line_no[candidate] < line_no[probe],
                    doc_id[candidate] < doc_id[probe],
                )
                & (size[candidate] - position[candidate] >= min_overlap)
                & (hamming <= total_size - 2 * min_overlap)
            )
            yield probe[passes], candidate[passes], (hamming / total_size)[passes]


def _sort_key(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack token and size into a 64-bit sort key. Sizes that overflow are clamped, which only widens a search range."""
    size_bits = 64 - TOKEN_BITS
    return tokens.astype(np.uint64) << size_bits | np.clip(
        sizes, 0, (1 << size_bits) - 1
    ).astype(np.uint64)
