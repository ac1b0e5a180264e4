"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In
practice it converges in a logarithmic number of iterations regardless of graph diameter. It never
increases the edge count, and never collects a component or an adjacency list in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.storage.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the two columns of ``raw_edges``.

    Each component is identified by its minimum node. Self-loops are ignored.
    """
    node_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.selectExpr("high AS node", "low AS component")
    return members.union(edges.select("low", "low").distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each ``high`` node.

    The result is materialized so joins to it are plain shuffles in which AQE can split hot keys.
    """
    return materialize(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    targets = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(targets, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge."""
    return (
        edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
        .groupBy("node")
        .agg(F.expr("sum(downward) > 0 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
