"""Exact order statistics, computed without sorting or shuffling the input rows.

The first scan builds a coarse histogram to locate the bin containing the target rank. Each later scan refines
only that bin. Only per-bin aggregates are shuffled, so ties and skew add no cost, and three or four scans are
enough for a trillion distinct values. Values must be finite; nulls are ignored. Ranks are zero-based.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.sql import (
    array_expr,
    literal,
    to_aliased_columns,
    with_columns,
)
from coursecast.operators.columns import select_by_slot, unpivot_columns
from coursecast.operators.joins import Lookup
from coursecast.session import checkpoint_table

FINE_BINS = 1 << 14
_COARSE_BITS = 8
_BIN_CONTENT = {"size": "count(*)", "low": "min(value)", "high": "max(value)"}


def _coarse_bin(value: str) -> str:
    """Round to the leading bits with Veltkamp splitting, giving at most 70,000 bins without knowing the range."""
    float32_value = f"double(float(least(greatest({value}, -1e38D), 1e38D)))"
    scaled = f"{float32_value} * {literal(2.0 ** (53 - _COARSE_BITS) + 1)}"
    return f"{scaled} - ({scaled} - {float32_value})"


def _fine_bin(value: str, low: str, high: str, size: str) -> str:
    """Split a bin into equal-width sub-bins, or one per distinct value if it has at most ``FINE_BINS`` rows."""
    return f"if({size} <= {FINE_BINS}, {value}, floor(({value} - {low}) / ({high} - {low}) * {FINE_BINS}))"


class _Bin(NamedTuple):
    """A histogram bin holding ``size`` values of one column, from ``low`` to ``high``, starting at rank ``first``."""

    column: str
    first: int
    size: int
    low: float
    high: float

    def only_inside(self, value: str) -> str:
        return f"if({value} >= {literal(self.low)} AND {value} <= {literal(self.high)}, {value}, NULL)"

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bin's bounds determine it, otherwise None."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.first + self.size - 1 else None


def _compute_histograms(
    df: DataFrame, values: Sequence[str], bin_expr: str
) -> list[pa.Table]:
    """Return the non-empty bins of each expression, in ascending order."""
    non_null_df = unpivot_columns(df, values).filter("value IS NOT NULL")
    bins = (
        non_null_df.groupBy("slot", F.expr(f"{bin_expr} AS bin"))
        .agg(*to_aliased_columns(_BIN_CONTENT))
        .toArrow()
    )
    return [
        bins.filter(pc.equal(bins["slot"], slot)).sort_by("low")
        for slot in range(len(values))
    ]


def _find_bin_for_rank(column: str, histogram: pa.Table, first: int, rank: int) -> _Bin:
    end_ranks = first + np.cumsum(histogram["size"].to_numpy())
    index = int(np.searchsorted(end_ranks, rank, side="right"))
    size, low, high = (histogram[name][index].as_py() for name in _BIN_CONTENT)
    return _Bin(column, int(end_ranks[index]) - size, size, low, high)


def values_at_ranks(
    df: DataFrame,
    columns: Mapping[str, str],
    choose_ranks: Callable[[dict[str, int]], Mapping[str, Iterable[int]]],
) -> tuple[dict[str, int], dict[tuple[str, int], float]]:
    """Compute order statistics for several expressions of the same type, sharing scans between them.

    ``choose_ranks`` takes each column's non-null count and returns the ranks to find. Returns those counts
    and the value for each (column, rank). Later scans read only the columns with unresolved ranks.
    """
    coarse_histograms = dict(
        zip(
            columns,
            _compute_histograms(df, list(columns.values()), _coarse_bin("value")),
        )
    )
    counts = {
        column: pc.sum(histogram["size"], min_count=0).as_py()
        for column, histogram in coarse_histograms.items()
    }
    target_bins = {
        (column, rank): _find_bin_for_rank(column, coarse_histograms[column], 0, rank)
        for column, ranks in choose_ranks(counts).items()
        for rank in ranks
    }
    while unresolved := {
        key: bin_ for key, bin_ in target_bins.items() if bin_.value_at(key[1]) is None
    }:
        bins = sorted(set(unresolved.values()))
        in_bin_exprs = [bin_.only_inside(columns[bin_.column]) for bin_ in bins]
        bounds = {
            name: select_by_slot(getattr(bin_, name) for bin_ in bins)
            for name in _BIN_CONTENT
        }
        fine_histograms = dict(
            zip(
                bins,
                _compute_histograms(df, in_bin_exprs, _fine_bin("value", **bounds)),
            )
        )
        for (column, rank), bin_ in unresolved.items():
            target_bins[column, rank] = _find_bin_for_rank(
                column, fine_histograms[bin_], bin_.first, rank
            )
    return counts, {
        (column, rank): bin_.value_at(rank)
        for (column, rank), bin_ in target_bins.items()
    }


def grouped_values_at_ranks(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Sequence[str]
) -> DataFrame:
    """Compute order statistics of a column per group, for any number of groups.

    ``ranks`` are SQL expressions over ``n``, the group's non-null count. The result has the keys, ``n``, ``rank``
    and ``value``. Unresolved bins stay in a DataFrame, since their number grows with the number of groups.
    """
    values = df.select(*keys, F.col(column).alias("value")).filter("value IS NOT NULL")
    coarse_bins = values.groupBy(*keys, F.expr(f"{_coarse_bin('value')} AS bin")).agg(
        *to_aliased_columns(_BIN_CONTENT)
    )
    bins_with_totals = coarse_bins.withColumn(
        "n", F.sum("size").over(Window.partitionBy(*keys))
    ).withColumn("first", F.expr("0L"))
    bins = _with_first_rank(bins_with_totals, keys).withColumn(
        "rank", F.expr(f"explode(array_distinct({array_expr(ranks)}))")
    )
    value_at_rank = "CASE WHEN rank = first OR low = high THEN low WHEN rank = first + size - 1 THEN high END"
    resolved_dfs = []
    while True:
        target_bins = bins.filter("rank >= first AND rank < first + size").drop("bin")
        evaluated_bins = checkpoint_table(
            with_columns(target_bins, {"found": value_at_rank})
        )
        resolved_dfs.append(
            evaluated_bins.filter("found IS NOT NULL").selectExpr(
                *keys, "n", "rank", "found AS value"
            )
        )
        unresolved = Lookup.of_stored(evaluated_bins.filter("found IS NULL"))
        if unresolved.is_empty:
            return reduce(DataFrame.unionByName, resolved_dfs)
        in_bin_df = unresolved.join(values, keys).filter(
            "value >= low AND value <= high"
        )
        fine_bin_expr = F.expr(f"{_fine_bin('value', 'low', 'high', 'size')} AS bin")
        fine_bins = in_bin_df.groupBy(*keys, "n", "rank", "first", fine_bin_expr).agg(
            *to_aliased_columns(_BIN_CONTENT)
        )
        bins = _with_first_rank(fine_bins, [*keys, "rank"])


def _with_first_rank(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert ``first`` from the histogram's starting rank to each bin's. The bin count per window is bounded."""
    cumulative_size = F.sum("size").over(Window.partitionBy(*keys).orderBy("low"))
    return bins.withColumn("first", cumulative_size + F.expr("first - size"))
