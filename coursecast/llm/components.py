"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a salted join, so a node's neighbours are never collected in a single task. Each step
shortens chains by at least half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.operators.joins import Lookup
from coursecast.sources.folders import Store


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Map each linked ``doc_id`` to its ``root``, the smallest id in its connected component.

    ``pairs`` has two id columns. Roots get no row of their own. ``store`` materializes the edges between steps.
    """
    id_columns = pairs.columns
    edges = pairs.select(
        F.greatest(*id_columns).alias("high"), F.least(*id_columns).alias("low")
    ).filter("high > low")
    while True:
        edges = store(edges.distinct())
        edge_count, converged = _check_convergence(edges)
        if converged:
            return edges.toDF("doc_id", "root")
        edges = _small_star_step(store(_large_star_step(edges, edge_count)), edge_count)


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether all components are stars (every node with a smaller neighbour has degree 1)."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
    nodes = endpoints.groupBy("node").agg(
        F.sum("downward").alias("downward"), F.count("*").alias("degree")
    )
    edge_count, unconverged_count = nodes.selectExpr(
        "sum(downward)", "count_if(downward > 0 AND degree > 1)"
    ).collect()[0]
    return edge_count or 0, unconverged_count == 0


def _min_neighbours(edges: DataFrame, join_key: str, edge_count: int) -> Lookup:
    return Lookup.of_numbers(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest"), edge_count
    )


def _large_star_step(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _min_neighbours(edges, "low", edge_count).join(edges, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star_step(edges: DataFrame, edge_count: int) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    joined = _min_neighbours(edges, "high", edge_count).join(edges, ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
