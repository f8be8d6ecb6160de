"""Reproducible random splits and batches with exact sizes.

Rows are ordered by a seeded hash of their unique key, so results do not depend on input order or storage layout.
The hash is collision-free on 64-bit keys. Once the hash boundaries between splits are known, assigning rows is a
simple projection that needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.functions.labels import CLASSES
from coursecast.functions.sql import literal, quoted, with_columns
from coursecast.operators.order_statistics import values_at_ranks
from coursecast.operators.ordering import with_row_index
from coursecast.schema import ROW_KEY
from coursecast.session import run_concurrently

SEED = 42

# Each split takes this fraction, rounded down, of the rows remaining after the preceding splits.
TRAIN_VALIDATION_TEST = {
    "train": Fraction(7, 10),
    "validation": Fraction(1, 2),
    "test": Fraction(1),
}
TRAIN_TEST = {"train": Fraction(4, 5), "test": Fraction(1)}


def random_sort_key(key: str, *seeds: int | str) -> str:
    """Build a hash expression that gives a different pseudorandom row order for each combination of seeds."""
    return f"xxhash64({', '.join(map(str, seeds))}, {quoted(key)})"


def compute_split_sizes(
    row_count: int, fractions: Mapping[str, Fraction]
) -> dict[str, int]:
    sizes = {}
    for split, fraction in fractions.items():
        sizes[split] = math.floor((row_count - sum(sizes.values())) * fraction)
    return sizes


def _compute_split_offsets(
    counts: Mapping[str, int], fractions: Mapping[str, Fraction]
) -> dict[str, dict[str, int]]:
    """Return the starting rank of each non-empty split per stratum, using the largest remainder method."""
    remaining = dict(counts)
    offsets = {stratum: {} for stratum in counts}
    for split, size in compute_split_sizes(sum(counts.values()), fractions).items():
        quotas = {
            stratum: Fraction(count * size, sum(remaining.values()) or 1)
            for stratum, count in remaining.items()
        }
        unallocated = size - sum(map(math.floor, quotas.values()))
        rounded_up_strata = sorted(quotas, key=lambda stratum: -(quotas[stratum] % 1))[
            :unallocated
        ]
        for stratum in counts:
            if allocated := math.floor(quotas[stratum]) + (
                stratum in rounded_up_strata
            ):
                offsets[stratum][split] = counts[stratum] - remaining[stratum]
                remaining[stratum] -= allocated
    return offsets


@dataclass(frozen=True)
class Split:
    """A fitted dataset split: the size of each split, and the SQL expression that assigns a row to one."""

    sizes: dict[str, int]
    part: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        fractions: Mapping[str, Fraction],
        strata: Sequence[str] = ("true",),
        key: str = ROW_KEY,
        seed: int = SEED,
    ) -> Split:
        """Fit split boundaries with the same fractions per stratum. Each row must match exactly one ``strata`` predicate."""
        sort_key = random_sort_key(key, seed)
        counts, boundaries = values_at_ranks(
            df,
            {stratum: f"if({stratum}, {sort_key}, NULL)" for stratum in strata},
            lambda counts: {
                stratum: offsets.values()
                for stratum, offsets in _compute_split_offsets(
                    counts, fractions
                ).items()
            },
        )
        cases = [
            f"WHEN ({stratum}) AND {sort_key} >= {literal(boundaries[stratum, rank])} THEN {literal(split)}"
            for stratum, offsets in _compute_split_offsets(counts, fractions).items()
            for split, rank in reversed(offsets.items())
        ]
        split_expr = f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS STRING)"
        return cls(compute_split_sizes(sum(counts.values()), fractions), split_expr)

    @classmethod
    def stratified(cls, df: DataFrame, key: str = ROW_KEY, seed: int = SEED) -> Split:
        """Fit a 70/15/15 train/validation/test split, stratified by ``label``."""
        strata = [f"label <=> {literal(label)}" for label in (*CLASSES, None)]
        return cls.fit(df, TRAIN_VALIDATION_TEST, strata, key, seed)

    @classmethod
    def holdout(cls, df: DataFrame, key: str = ROW_KEY, seed: int = SEED) -> Split:
        """Fit an 80/20 train/test split."""
        return cls.fit(df, TRAIN_TEST, key=key, seed=seed)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column to the rows this split was fitted on."""
        return with_columns(df, {"split": self.part})


def assign_batches(
    df: DataFrame, batch_size: int, epochs: int, key: str = ROW_KEY, seed: int = SEED
) -> DataFrame:
    """Return one row per epoch and key, with its batch index in that epoch's random order and in key order.

    Only the last batch can be partial. Only the keys are sorted, once per ordering.
    """
    ordered_df = with_row_index(df.select(key), [key]).select(
        key, F.expr(f"position DIV {batch_size} AS ordered_batch")
    )

    def assign_epoch_batches(epoch: int) -> DataFrame:
        return with_row_index(
            ordered_df, [F.expr(random_sort_key(key, seed, epoch))]
        ).selectExpr(
            f"{epoch} AS epoch",
            quoted(key),
            f"position DIV {batch_size} AS shuffled_batch",
            "ordered_batch",
        )

    epoch_dfs = run_concurrently(
        df.sparkSession,
        *[partial(assign_epoch_batches, epoch) for epoch in range(1, epochs + 1)],
    )
    return reduce(DataFrame.unionByName, epoch_dfs)
