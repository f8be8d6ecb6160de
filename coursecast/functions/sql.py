"""Helpers for building Spark SQL expression strings.

Most steps apply the same transformation to forty or more columns. Their expressions are built as SQL strings because
a string needs one JVM call, whereas the equivalent chain of ``Column`` operators needs dozens.
"""

from __future__ import annotations

import datetime
import math
import re
from collections.abc import Iterable, Mapping
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLAIN_TEXT_PATTERN = re.compile(r"[\w .,&/#<>-]*", re.ASCII)


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | float | datetime.date | None) -> str:
    """Format a value as an exact SQL literal.

    Strings with special characters are hex-encoded to bypass escape processing and ``${}`` variable substitution.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT_PATTERN.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, Integral):
        return f"{value}L"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array_expr(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def vector_expr(expressions: Iterable[str]) -> str:
    """Build an expression for a large array of doubles.

    Whole-stage codegen would put every element into one method, too large to JIT-compile and several times slower.
    A projection containing a lambda is generated separately, in small methods, so a no-op lambda is appended.
    """
    return f"concat({array_expr(expressions)}, filter(array(0D), nothing -> false))"


def literal_array(values: Iterable[str | float | None]) -> str:
    return array_expr(map(literal, values))


def literal_map(entries: Mapping[str | int, str | float]) -> str:
    return (
        f"map_from_arrays({literal_array(entries)}, {literal_array(entries.values())})"
    )


def struct_of(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{value} AS {quoted(name)}' for name, value in fields.items())})"


def explode_rows_expr(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` expression that explodes each input row into the given rows."""
    return f"inline({array_expr(map(struct_of, rows))})"


def to_ddl_schema(dtypes: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in dtypes.items()
    )


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a name-to-expression mapping into aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
