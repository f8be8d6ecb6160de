"""Synthetic text generators and pure-Python reference implementations of shared operator logic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with output and intermediate columns, plus one that needs quoting."""
    return df.selectExpr(
        "*",
        *[
            f"'given' AS `{name}`"
            for name in ("row", "result", "version", "a.b", *names)
        ],
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, tokens: Sequence[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of ``tokens`` with random substitutions, deletions and insertions."""
    result = list(tokens)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(result)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        result[index : index + num_removed] = random_words(rng, num_added, vocabulary)
    return result


def shingles(text: str | None, width: int = 5) -> Counter:
    tokens = words(text and text.lower())
    return Counter(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / max(left.total() + right.total() - intersection_size, 1)


def smallest_connected(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
