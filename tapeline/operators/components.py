"""Connected components of a graph represented as an edge DataFrame.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of the component
size rather than with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapeline.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's minimum node.

    ``input_edges`` must have two columns, the endpoints of each edge.
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "nvl(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum node among them."""
    return (
        edges.join(_min_neighbours(edges), "node")
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(root) AS least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, points_down)")
        .groupBy("node")
        .agg(expr("bool_or(points_down) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
