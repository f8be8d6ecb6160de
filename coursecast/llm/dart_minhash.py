"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

Each element has a weight-by-rank plane containing points ("darts") at deterministic, hash-derived positions. A set
hits the darts that lie below its weight for that element. Each dart is assigned to one signature coordinate, which
stores the minimum rank hit. Two sets agree in a coordinate with probability equal to their weighted Jaccard
similarity, and only the lowest-ranked darts of each set are ever generated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursecast.llm.arrays import (
    bounded_slices,
    enumerate_lists,
    hash_combine,
    run_start_mask,
    sum_lists,
)
from coursecast.llm.words import Words

# Lookup table that maps 16 random bits to a Poisson sample with mean 1.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(n)) for n in range(12)]),
    np.arange(1 << 16) / 65536,
)
_DART_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class WeightedSets:
    """Sets of hashed elements with positive weights. Set ``i`` is stored at ``offsets[i]:offsets[i + 1]``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> WeightedSets:
        """Build shingles of ``width`` lowercased words, weighted by frequency. A shorter text is a single shingle."""
        words = Words.of(pc.utf8_lower(texts))
        set_ids, positions = enumerate_lists(words.counts)
        starts, shingles = words.windows(width)
        short_ids = np.flatnonzero((words.counts > 0) & (words.counts < width))
        short_hashes = sum_lists(hash_combine(words.hashes, positions), words.offsets)[
            short_ids
        ]
        set_ids = np.concatenate([set_ids[starts], short_ids])
        shingles = np.concatenate([shingles, short_hashes])
        order = np.argsort(shingles)
        order = order[
            np.argsort(
                set_ids[order].astype(np.min_scalar_type(len(texts))), kind="stable"
            )
        ]
        set_ids = set_ids[order]
        shingles = shingles[order]
        run_starts = np.flatnonzero(run_start_mask(set_ids) | run_start_mask(shingles))
        offsets = np.searchsorted(set_ids[run_starts], np.arange(len(texts) + 1))
        return cls(
            shingles[run_starts], np.diff(run_starts, append=len(shingles)), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    @property
    def total_weights(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, len(self))

    def signatures(self, length: int) -> np.ndarray:
        """Return the minimum dart rank for each set and coordinate. An empty set has infinite ranks."""
        min_ranks = np.full(len(self) * length, np.inf)
        sizes = np.diff(self.offsets)
        totals = self.total_weights
        # This many darts fill all coordinates with probability about 7/8. Incomplete sets retry with twice as many.
        num_darts = length * (math.log(length) + 2)
        pending = np.flatnonzero(sizes)
        while len(pending):
            for batch in bounded_slices(
                sizes[pending] + int(num_darts), _DART_BATCH_SIZE
            ):
                list_indices, positions = enumerate_lists(sizes[pending[batch]])
                set_ids = pending[batch][list_indices]
                indices = self.offsets[set_ids] + positions
                for hits, ranks, bits in _throw_darts(
                    self.elements[indices],
                    self.weights[indices],
                    num_darts / totals[set_ids],
                ):
                    np.minimum.at(
                        min_ranks, set_ids[hits] * length + (bits * length >> 16), ranks
                    )
            pending = pending[
                np.isinf(min_ranks.reshape(-1, length)[pending]).any(axis=1)
            ]
            num_darts *= 2
        return min_ranks.reshape(-1, length)


def _throw_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element index, rank and 16 random bits of the darts below each element's weight and rank limit.

    Both axes are split into regions that double in size. Each region is tiled with unit-area cells, wide for large
    weights and tall for large ranks, so that few cells extend past the limits. Each cell contains one dart on
    average.
    """
    for weight_level in range(int(math.log2(weights.max() + 1)) + 1):
        for rank_level in range(int(math.log2(rank_limits.max() + 1)) + 1):
            left = 2**weight_level - 1
            bottom = 2**rank_level - 1
            width = 2.0 ** (weight_level - rank_level)
            active = np.flatnonzero((weights > left) & (rank_limits > bottom))
            # Each element's extent into the region, measured in cells.
            right = (weights[active] - left) / width
            top = (rank_limits[active] - bottom) * width
            num_columns = np.minimum(np.ceil(right), 2**rank_level).astype(np.int64)
            num_rows = np.minimum(np.ceil(top), 2**weight_level).astype(np.int64)
            row_element, row = enumerate_lists(num_rows)
            row_seeds = hash_combine(
                elements[active][row_element],
                row << 12 | weight_level << 6 | rank_level,
            )
            cell_row, column = enumerate_lists(num_columns[row_element])
            cell_seeds = hash_combine(row_seeds[cell_row], column)
            dart_cell, dart_index = enumerate_lists(
                _POISSON_TABLE[(cell_seeds >> 48).view(np.int64)]
            )
            bits = hash_combine(cell_seeds[dart_cell], dart_index).view(np.int64)
            dart_row = cell_row[dart_cell]
            dart_element = row_element[dart_row]
            x = column[dart_cell] + (bits >> 48 & 0xFFFF) / 2**16
            y = row[dart_row] + (bits & 0xFFFFFFFF) / 2**32
            hits = np.flatnonzero((x < right[dart_element]) & (y < top[dart_element]))
            yield active[dart_element[hits]], bottom + y[hits] / width, bits[
                hits
            ] >> 32 & 0xFFFF
