"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
shortens paths by a constant factor, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from airledger.distributed.frames import join_summary, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    adjacency = _symmetrize_edges(edges)
    min_nodes = adjacency.groupBy("node").agg(
        expr("least(min(neighbour), node) AS low")
    )
    larger_neighbours = adjacency.where("neighbour > node")
    return join_summary(larger_neighbours, min_nodes, ["node"]).selectExpr(
        "neighbour AS high", "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = join_summary(edges, min_nodes, ["high"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_flags = by_node.agg(
        expr("count(*) > 1 AND min(neighbour) < node AS unsettled")
    )
    return node_flags.where("unsettled").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    The smallest node itself is omitted from the result.
    """
    canonical_edges = edges.where(f"{src_col} != {dst_col}").select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    canonical_edges = materialize(canonical_edges.distinct())
    while not _has_converged(canonical_edges):
        canonical_edges = materialize(_small_star(_large_star(canonical_edges)))
    return canonical_edges.selectExpr("high AS node", "low AS component")
