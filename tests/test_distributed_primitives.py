"""Test joins, row indexes, running totals and order statistics against brute force, including skewed keys."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coursecast.operators import order_statistics
from coursecast.operators.joins import Lookup, salted_join
from coursecast.operators.order_statistics import (
    grouped_values_at_ranks,
    values_at_ranks,
)
from coursecast.operators.ordering import (
    latest_per_key,
    with_row_index,
    with_running_aggregates,
)
from tests.support import physical_plan, rows

ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 1001 > 0 THEN id END"
    return spark.range(ROWS, numPartitions=8).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def facts(spark):
    return spark.range(ROWS - 4000).selectExpr("id AS key", "string(id) AS fact")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join(skewed, facts, how):
    salted_df = salted_join(skewed, facts, ["key"], how)
    unsalted_df = skewed.join(facts, "key", how)
    assert rows(salted_df.sort("id")) == rows(unsalted_df.sort("id"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "shape",
    [lambda df: df.coalesce(1), lambda df: df.drop("id")],
    ids=["one source", "copies"],
)
def test_hot_key_is_spread_across_partitions(skewed, facts, shape):
    joined_df = (
        Lookup.of(facts)
        .join(shape(skewed), ["key"], "left")
        .withColumn("task", F.spark_partition_id())
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert (
        len(
            {
                partition_id
                for key, partition_id in joined_df.select("key", "task").collect()
                if key == 0
            }
        )
        >= 3
    )


def test_lookup_is_broadcast_only_if_measured_size_is_small(spark, skewed, facts):
    small_lookup = Lookup.of(facts)
    assert "BroadcastHashJoin" in physical_plan(small_lookup.join(skewed, ["key"]))
    wide_lookup = Lookup.of(
        spark.range(40).selectExpr("id AS key", "repeat(string(id), 1000000) AS fact")
    )
    assert wide_lookup.size_bytes > 40_000_000
    assert "Broadcast" not in physical_plan(wide_lookup.join(skewed, ["key"]))


def test_join_with_empty_lookup_returns_no_rows(skewed, facts):
    assert Lookup.of(facts.filter("false")).join(skewed, ["key"]).isEmpty()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [0, 1, 5, 3000])
def test_row_indexes_are_contiguous(spark, count):
    keys_df = spark.range(count).selectExpr("xxhash64(id) AS key")
    indexed_rows = sorted(rows(with_row_index(keys_df, ["key"])))
    assert [index for _, index in indexed_rows] == list(range(count))


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(600).selectExpr(
        "id", "nullif(least(id % 9, 2), 1) AS team", "id * id % 17 AS points"
    )
    result = with_running_aggregates(
        df, ["team"], [F.desc("id")], {"points": "sum"}
    ).collect()
    for team in (0, None, 2):
        team_rows = sorted((row for row in result if row.team == team), reverse=True)
        *prefix_sums, total = accumulate(row.points for row in team_rows)
        assert [row.points_before for row in team_rows] == [None, *prefix_sums]
        assert {row.points_total for row in team_rows} == {total}
    assert len(result) == 600


def test_latest_row_per_key(spark):
    versions = [("a", 1, 2, "x"), ("a", 1, 3, None), ("a", 0, 9, "z")]
    df = spark.createDataFrame(versions, "k string, t int, n int, v string")
    assert rows(latest_per_key(df, ["k"], ["t", "n"])) == [("a", 1, 3, None)]


def make_edge_case_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "normal": rng.normal(size=2000),
        "crowded": 1e9 + rng.random(2000) * 1e-3,
        "tied": np.where(rng.random(2000) < 0.6, 0.1, rng.random(2000)),
        "vast": rng.choice([-1, 1], 2000) * 10.0 ** rng.uniform(-45, 45, 2000),
        "extreme": rng.choice([-1.7e308, -0.0, 0.0, 5e-324, 1.7e308], 2000),
    }


@pytest.fixture
def many_scans(monkeypatch):
    """Reduce the bin count so that 2,000 values need as many scans as billions normally would."""
    monkeypatch.setattr(order_statistics, "FINE_BINS", 16)


@pytest.mark.usefixtures("many_scans")
def test_values_at_ranks_match_full_sort(spark):
    columns = make_edge_case_distributions()
    ranks = [0, 1, 499, 999, 1000, 1998, 1999]
    df = spark.createDataFrame(pa.table(columns))
    counts, actual = values_at_ranks(
        df, {name: name for name in columns}, lambda _: dict.fromkeys(columns, ranks)
    )
    assert counts == dict.fromkeys(columns, 2000)
    assert actual == {
        (name, rank): np.sort(values)[rank]
        for name, values in columns.items()
        for rank in ranks
    }


@pytest.mark.usefixtures("many_scans")
def test_ranks_distinguish_integers_beyond_double_precision(spark):
    values = [
        2**63 - 1 - offset for offset in random.Random(2).sample(range(400), 300)
    ] + [-(2**63), None]
    df = spark.createDataFrame(pa.table({"v": values}))
    _, actual = values_at_ranks(
        df, {"v": "v"}, lambda counts: {"v": [0, counts["v"] // 2]}
    )
    assert actual == {("v", 0): -(2**63), ("v", 150): sorted(values[:-1])[150]}


@pytest.mark.usefixtures("many_scans")
def test_grouped_values_at_ranks_match_full_sort(spark):
    groups = make_edge_case_distributions() | {"single": np.array([4.0])}
    records = [
        {"g": group, "v": value} for group, values in groups.items() for value in values
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records))
    actual = grouped_values_at_ranks(df, ["g"], "v", ["n DIV 4", "n DIV 2"])
    expected = {
        (g, len(v), rank, np.sort(v)[rank])
        for g, v in groups.items()
        for rank in (len(v) // 4, len(v) // 2)
    }
    assert sorted(rows(actual)) == sorted(expected)
