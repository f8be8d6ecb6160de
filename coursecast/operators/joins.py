"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from coursecast.functions.sql import literal_map, quoted
from coursecast.operators.sketches import estimate_frequent_values
from coursecast.schema import numeric_columns
from coursecast.session import checkpoint_table, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.coursecast.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 << 20
_BYTES_PER_FIELD = 16
# A key with fewer rows than this cannot cause a straggler task, even if it dominates a small table.
_MIN_HOT_KEY_ROWS = 200

# Called only for shuffle joins. Maps the hash of each hot key to its number of salt buckets.
HotKeys = Callable[[], Mapping[int, int]]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def _value_bytes(expr: str, data_type: DataType) -> str:
    terms = [f"{_BYTES_PER_FIELD}L"]
    if isinstance(data_type, StringType | BinaryType):
        terms.append(f"coalesce(octet_length({expr}), 0)")
    elif isinstance(data_type, StructType):
        terms += [
            _value_bytes(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        element_bytes = _value_bytes("_element", data_type.elementType)
        terms.append(
            f"coalesce(aggregate({expr}, 0L, (_bytes, _element) -> _bytes + {element_bytes}), 0)"
        )
    return " + ".join(terms)


def row_bytes(df: DataFrame) -> str:
    """Return a SQL expression for the approximate in-memory size of a row, in bytes."""
    return " + ".join(
        _value_bytes(quoted(field.name), field.dataType) for field in df.schema
    )


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, on))})"


def no_hot_keys() -> dict[int, int]:
    """Return no hot keys, for joins on a unique key."""
    return {}


def _salts(counts: Mapping[int, int], rows_per_partition: float) -> dict[int, int]:
    hot_key_counts = {
        key: count
        for key, count in counts.items()
        if count > max(rows_per_partition, _MIN_HOT_KEY_ROWS)
    }
    return {
        key: math.ceil(count / rows_per_partition)
        for key, count in hot_key_counts.items()
    }


def sketched_hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Detect keys with more rows than an average shuffle partition, in one scan that shuffles only sketches.

    Hot keys cannot outnumber the partitions, so only that many of the most frequent keys are checked.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    total, counts = estimate_frequent_values(rows, _key_hash(on), num_partitions)
    return _salts(counts, total / num_partitions)


def counted_hot_keys(
    frequencies: DataFrame, on: Sequence[str], total: int
) -> dict[int, int]:
    """Detect hot keys among ``total`` rows from the precomputed counts in the ``frequency`` column."""
    rows_per_partition = total / get_shuffle_partitions(frequencies.sparkSession)
    hot_key_counts = frequencies.filter(
        F.col("frequency") > rows_per_partition
    ).selectExpr(_key_hash(on), "frequency")
    return _salts(dict(hot_key_counts.collect()), rows_per_partition)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
    join_hint: str = "merge",
) -> DataFrame:
    """Perform an inner, left or semi shuffle join, salting each hot key of ``rows`` across as many tasks as it needs.

    Only lookup rows with hot keys are replicated, to at most twice the number of shuffle partitions. The join keys
    must have the same types on both sides. If ``hot_keys`` is not given, they are detected from a sketch of ``rows``.
    ``join_hint`` is the Spark join strategy hint.
    """
    lookup_df = lookup_df.hint(join_hint)
    salt_counts = hot_keys() if hot_keys else sketched_hot_keys(rows, on)
    if not salt_counts:
        return rows.join(lookup_df, list(on), how)
    num_salts = (
        f"coalesce(try_element_at({literal_map(salt_counts)}, {_key_hash(on)}), 1)"
    )
    # Derive the salt from the partition ID and numeric columns rather than the row's position in the partition,
    # so that a task retried after executor loss assigns the same salts.
    salt_inputs = ", ".join(
        ["spark_partition_id()", *map(quoted, numeric_columns(rows.schema))]
    )
    salted_rows = rows.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({salt_inputs}), {num_salts})")
    )
    replicated_lookup = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {num_salts} - 1))")
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose size is measured from the data rather than estimated by the optimizer.

    Set ``one_per_key`` if the table contains exactly the distinct keys of the rows it is joined to. A shuffle then
    distributes it evenly, and no task receives many more lookup rows than input rows.
    """

    facts: DataFrame
    size_bytes: float
    one_per_key: bool = False

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Checkpoint a table and measure its size."""
        return cls.of_stored(checkpoint_table(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> Lookup:
        """Measure the size of a table that is cheap to re-read."""
        return cls(
            df, df.selectExpr(f"coalesce(sum({row_bytes(df)}), 0)").collect()[0][0]
        )

    @classmethod
    def of_numbers(cls, df: DataFrame, max_rows: int) -> Lookup:
        """Derive the size of an all-numeric table from a known upper bound on its row count."""
        return cls(df, max_rows * len(df.columns) * _BYTES_PER_FIELD)

    @classmethod
    def of_large(cls, df: DataFrame) -> Lookup:
        """Wrap a table with an entry for nearly every input row. It is not worth measuring and is never broadcast."""
        return cls(df, math.inf)

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, using a broadcast join if it is small and a salted shuffle join otherwise.

        If each lookup partition is known to be small, a shuffle hash join is used to avoid sorting either side.
        """
        broadcast_limit = get_broadcast_limit(rows.sparkSession)
        if self.size_bytes <= broadcast_limit:
            return rows.join(F.broadcast(self.facts), list(on), how)
        use_hash_join = (
            self.one_per_key
            and self.size_bytes
            <= broadcast_limit * get_shuffle_partitions(rows.sparkSession)
        )
        return salted_join(
            rows,
            self.facts,
            on,
            how,
            hot_keys,
            "shuffle_hash" if use_hash_join else "merge",
        )
