"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from stationcast.llm.common.joins import with_group_aggregates
from stationcast.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the smallest node reachable over `input_edges` (`left`, `right`).

    The smallest node of a component is omitted. The edge count never grows, the number of iterations is
    O(log^2 n) in the size of the largest component, and high-degree nodes are split across tasks.
    """
    oriented_edges = input_edges.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))).distinct())
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, "high", "low", F.min("low").alias("least")
    )
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest among the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", F.min("other").alias("least")
    )
    return edges_with_min.filter("other > node").selectExpr(
        "other AS high", "least(node, least) AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
