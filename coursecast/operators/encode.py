"""Categorical encoding of string columns: label encoding, or one-hot encoding for low-cardinality columns."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.sql import (
    array_expr,
    literal,
    literal_array,
    literal_map,
    to_aliased_columns,
    quoted,
    with_columns,
)
from coursecast.operators.columns import value_counts
from coursecast.operators.impute import MODE
from coursecast.operators.joins import (
    Lookup,
    get_broadcast_limit,
    counted_hot_keys,
    row_bytes,
    sketched_hot_keys,
)
from coursecast.operators.ordering import with_row_index
from coursecast.session import checkpoint_table
from coursecast.sources.tables import create_small_table

# Columns with at most this many distinct values are one-hot encoded; the rest are label encoded.
ONE_HOT_LIMIT = 10
UNSEEN_CODE = -1
# Replaces nulls when they are encoded as a category instead of being imputed.
NULL_PLACEHOLDER = "nan"

VOCABULARY_TYPES = {"column_name": "string", "value": "string", "code": "bigint"}
# Vocabularies up to this size are collected to the driver and inlined into the query as literals.
_MAX_INLINE_BYTES = 256 << 10
_VALUES_PER_BUCKET = 4


class Vocabulary(NamedTuple):
    """A summary of one column's distinct values. ``values`` is None if the vocabulary is too large to collect."""

    size: int = 0
    size_bytes: int = 0
    mode: str | None = None
    occurrences: int = 0
    values: tuple[str, ...] | None = ()


class Indicator(NamedTuple):
    """A one-hot feature that is 1 where ``column`` equals ``value``."""

    column: str
    value: str

    @property
    def name(self) -> str:
        return f"{self.column}_{self.value}"

    @property
    def is_set(self) -> str:
        return f"{quoted(self.column)} <=> {literal(self.value)}"


def _in_columns(columns: Iterable[str]) -> Column:
    return F.col("column_name").isin(list(columns))


def _nested_array_literal(lists: list[list], element_type: str) -> str:
    """Encode nested lists as one JSON literal. One literal per element would slow query planning for large lists."""
    return f"from_json({literal(json.dumps(lists))}, 'array<array<{element_type}>>', map('mode', 'FAILFAST'))"


def _lookup_code(expr: str, values: Sequence[str]) -> str:
    """Build SQL to look up a value's code. Spark scans arrays linearly, so large vocabularies are bucketed by CRC32."""
    if 0 < len(values) <= ONE_HOT_LIMIT:
        return f"coalesce(array_position({literal_array(values)}, {expr}), 0) - 1"
    code_buckets = [[] for _ in range(len(values) // _VALUES_PER_BUCKET + 1)]
    for code, value in enumerate(values):
        code_buckets[zlib.crc32(value.encode()) % len(code_buckets)].append(code)
    value_buckets = [[values[code] for code in bucket] for bucket in code_buckets]
    bucket = f"int(crc32(binary({expr})) % {len(code_buckets)})"
    position = f"int(array_position({_nested_array_literal(value_buckets, 'string')}[{bucket}], {expr})) - 1"
    return f"coalesce(get({_nested_array_literal(code_buckets, 'bigint')}[{bucket}], {position}), {UNSEEN_CODE})"


def _summarize_vocabularies(
    entries: DataFrame, columns: Sequence[str] | None, mode: str, occurrences: str
) -> dict[str, Vocabulary]:
    """Compute statistics for each column's vocabulary, and collect the values of the small ones only."""
    size_bytes = f"sum({row_bytes(entries)})"
    aggregates = to_aliased_columns(
        {
            "size": "count(*)",
            "size_bytes": size_bytes,
            "mode": mode,
            "occurrences": occurrences,
        }
    )
    stats = {
        name: Vocabulary(*rest)
        for name, *rest in entries.groupBy("column_name").agg(*aggregates).collect()
    }
    vocabularies = {
        column: stats.get(column, Vocabulary())
        for column in (stats if columns is None else columns)
    }
    max_bytes = min(_MAX_INLINE_BYTES, get_broadcast_limit(entries.sparkSession))
    inlined = {
        column: []
        for column, v in vocabularies.items()
        if v.size <= ONE_HOT_LIMIT or v.size_bytes <= max_bytes
    }
    for column, value in (
        entries.filter(_in_columns(inlined)).select("column_name", "value").collect()
    ):
        inlined[column].append(value)
    return {
        c: v._replace(values=tuple(sorted(inlined[c])) if c in inlined else None)
        for c, v in vocabularies.items()
    }


@dataclass(frozen=True)
class Vocabularies:
    """The distinct values of several string columns. A value's code is its index when sorted by code point.

    A high-cardinality vocabulary, such as that of an ID column, is never collected to the driver. It is ranked with a
    distributed sort and applied with a join. The codes are the same either way.

    Attributes:
        columns: The vocabulary summary for each column.
        entries: Rows of ``column_name`` and ``value``, with either the fitted ``frequency`` or the stored ``code``.
    """

    columns: dict[str, Vocabulary]
    entries: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Vocabularies:
        """Fit all vocabularies and modes from a single frequency table."""
        counts = checkpoint_table(value_counts(df, columns))
        return cls(
            _summarize_vocabularies(counts, columns, MODE, "sum(frequency)"), counts
        )

    @classmethod
    def from_table(
        cls, table: DataFrame, columns: Sequence[str] | None = None
    ) -> Vocabularies:
        """Load stored vocabularies, for all columns by default. The table does not store modes or frequencies."""
        return cls(_summarize_vocabularies(table, columns, "NULL", "0"), table)

    @cached_property
    def unlisted(self) -> DataFrame | None:
        """The codes of the vocabularies that are too large to collect, computed on first access."""
        large_columns = sorted(
            column
            for column, vocabulary in self.columns.items()
            if vocabulary.values is None
        )
        if not large_columns:
            return None
        entries = self.entries.filter(_in_columns(large_columns))
        if "code" in entries.columns:
            return entries
        ranked = with_row_index(entries.drop("frequency"), ["column_name", "value"])
        offsets = accumulate(
            (self.columns[column].size for column in large_columns[:-1]), initial=0
        )
        offset_expr = f"{literal_map(dict(zip(large_columns, offsets)))}[column_name]"
        return ranked.selectExpr(
            "column_name", "value", f"position - {offset_expr} AS code"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return all vocabularies as rows of ``column_name``, ``value`` and ``code``."""
        entries = [
            (c, value, code)
            for c, v in self.columns.items()
            for code, value in enumerate(v.values or ())
        ]
        inlined_df = create_small_table(spark, entries, VOCABULARY_TYPES)
        return inlined_df if self.unlisted is None else inlined_df.union(self.unlisted)

    @property
    def modes(self) -> dict[str, str]:
        return {
            column: v.mode for column, v in self.columns.items() if v.mode is not None
        }

    @property
    def coded_columns(self) -> list[str]:
        """The columns with too many distinct values for one-hot encoding."""
        return [
            column
            for column, vocabulary in self.columns.items()
            if vocabulary.size > ONE_HOT_LIMIT
        ]

    @property
    def indicators(self) -> list[Indicator]:
        """One-hot indicators for low-cardinality columns. Each column's first value is dropped (all zeros)."""
        categories = {
            column: v.values
            for column, v in self.columns.items()
            if v.size <= ONE_HOT_LIMIT
        }
        return [
            Indicator(column, value)
            for column, values in categories.items()
            for value in values[1:]
        ]

    def indicator_vector(self, data_type: str = "int") -> str:
        """Return a SQL expression for a row's indicators as a 0/1 array. Null and unseen values encode as all zeros."""
        return f"CAST({array_expr(indicator.is_set for indicator in self.indicators)} AS ARRAY<{data_type}>)"

    def encode(
        self,
        df: DataFrame,
        columns: Iterable[str] | None = None,
        fitted_rows: bool = False,
    ) -> DataFrame:
        """Label encode ``columns`` (default: all fitted columns), mapping null and unseen values to ``UNSEEN_CODE``.

        Set ``fitted_rows`` if ``df`` is the data used for fitting. Hot keys then come from the fitted frequencies,
        which avoids another scan.
        """
        vocabularies = {
            column: self.columns[column]
            for column in (self.columns if columns is None else columns)
        }
        inline_exprs = {
            c: _lookup_code(quoted(c), v.values)
            for c, v in vocabularies.items()
            if v.values is not None
        }
        # Apply inlined vocabularies first, so that most strings are replaced by codes before any shuffle.
        encoded = with_columns(df, inline_exprs)
        for column in sorted(vocabularies.keys() - inline_exprs.keys()):
            column_filter = _in_columns([column])
            entries = self.unlisted.filter(column_filter).select(
                to_aliased_columns({column: "value", "_code": "code"})
            )
            if fitted_rows:
                hot_keys = partial(
                    counted_hot_keys,
                    self.entries.filter(column_filter),
                    ["value"],
                    vocabularies[column].occurrences,
                )
            else:
                hot_keys = partial(sketched_hot_keys, df, [column])
            lookup = Lookup(
                entries, vocabularies[column].size_bytes, one_per_key=fitted_rows
            )
            joined = lookup.join(encoded, [column], "left", hot_keys)
            code_expr = f"coalesce(_code, {UNSEEN_CODE}) AS {quoted(column)}"
            encoded = joined.selectExpr(
                *[code_expr if name == column else quoted(name) for name in df.columns]
            )
        return encoded


def fill_nulls_with_placeholder(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with ``NULL_PLACEHOLDER`` so that they are encoded as their own category."""
    return with_columns(
        df,
        {
            column: f"coalesce({quoted(column)}, {literal(NULL_PLACEHOLDER)})"
            for column in columns
        },
    )


def choose_encoding_by_cardinality(profile: DataFrame) -> DataFrame:
    """Choose one-hot or label encoding for each column in a profile, and report the number of output features."""
    is_low_cardinality = f"unique_values <= {ONE_HOT_LIMIT}"
    return profile.selectExpr(
        "column_name",
        "unique_values AS distinct_values",
        f"if({is_low_cardinality}, 'one_hot', 'label_code') AS route",
        f"int(if({is_low_cardinality}, greatest(unique_values - 1, 0), 1)) AS output_columns",
    )
