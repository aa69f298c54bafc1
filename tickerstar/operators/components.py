"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the path length, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerstar.functions.sql import exprs
from tickerstar.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Roots and isolated nodes are omitted.
    """
    src, dst = edges.columns
    edges = edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    edges = materialize(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_lowest_neighbour(edges, "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_lowest_neighbour(edges, "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _with_lowest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `lowest`, the smallest neighbour below each edge's `endpoint`, or null if there is none.

    Spark's skew join optimization splits a high-degree node's edges only if both sides come directly
    from a shuffle. The null-safe join ensures that: it cannot reuse the aggregation's partitioning.
    """
    min_neighbours = (
        edges.groupBy("high").agg(*exprs("min(low)")).toDF("node", "lowest")
    )
    return edges.join(min_neighbours, expr(f"{endpoint} <=> node"), "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        *exprs("max(is_high) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
