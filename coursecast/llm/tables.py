"""Helpers for reading corpus tables, fetching documents, and adding result columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators.joins import HotKeys, Lookup, get_broadcast_limit, no_hot_keys
from coursecast.sources.tables import read_with_inferred_schema, table_path

# Blocked Bloom filter of up to 2^20 64-bit words: each id's hash selects one word and three bits within it.
_BLOOM_WORD_INDEX = "shiftrightunsigned(xxhash64(doc_id), 64 - 20)"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64(doc_id), {shift}) & 63))"
    for shift in (0, 6, 12)
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return read_with_inferred_schema(spark, table_path(data_dir, table))


def fetch_documents(docs: DataFrame, lookup: Lookup) -> DataFrame:
    """Inner join ``docs`` with ``lookup`` on a bigint ``doc_id``. Intended for lookups that match few documents.

    If the lookup is too large to broadcast, a Bloom filter drops most unmatched documents before the shuffle. Its
    false positive rate is 6 percent at ten million ids and increases beyond that.
    """
    if lookup.size_bytes > get_broadcast_limit(docs.sparkSession):
        docs = bloom_filter_by_doc_id(docs, lookup.facts)
    return lookup.join(docs, ["doc_id"], hot_keys=no_hot_keys)


def bloom_filter_by_doc_id(df: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``doc_ids``, plus some false positives, without shuffling ``df``."""
    bloom_filter = doc_ids.groupBy(F.expr(f"{_BLOOM_WORD_INDEX} AS _word")).agg(
        F.expr(f"bit_or({_BLOOM_BIT_MASK}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {_BLOOM_WORD_INDEX} AND (_bits | {_BLOOM_BIT_MASK}) = _bits"),
        "semi",
    )


def aliased(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def to_struct(**columns: Column) -> Column:
    return F.struct(*aliased(columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it for each use in a lambda."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]


def with_fields(
    df: DataFrame, value: Column, transform: Callable[[Column], Column] = lambda x: x
) -> DataFrame:
    """Add the fields of the struct ``transform(value)`` as columns, replacing existing columns with the same names."""
    packed = df.select(F.struct("*").alias("row"), value.alias("value"))
    return _unpack_result(
        packed.select("row", transform(F.col("value")).alias("result"))
    )


def enrich_with_lookup(
    df: DataFrame,
    lookup: Lookup,
    join_keys: Mapping[str, Column],
    result: Column,
    hot_keys: HotKeys | None = no_hot_keys,
) -> DataFrame:
    """Left join ``lookup`` and add the fields of the struct ``result`` as columns, like ``with_fields``.

    ``join_keys`` maps the lookup's key columns to expressions on ``df``. ``result`` can reference the lookup's columns,
    which are null for unmatched rows, and the input columns as fields of ``row``, so their names never collide.
    """
    joined = lookup.join(
        df.select(F.struct("*").alias("row"), *aliased(join_keys)),
        list(join_keys),
        "left",
        hot_keys,
    )
    return _unpack_result(joined.select("row", result.alias("result")))


def _unpack_result(packed: DataFrame) -> DataFrame:
    input_names, result_names = (
        packed.schema[struct_name].dataType.names for struct_name in ("row", "result")
    )
    columns = {
        name: F.col("row")[name]
        for name in input_names
        if name in result_names or name.lower() not in result_names
    }
    return packed.select(
        aliased(columns | {name: F.col("result")[name] for name in result_names})
    )
