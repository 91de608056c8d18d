"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
needs a logarithmic number of iterations even for long chains, and never builds adjacency lists.
"""

from pyspark.sql import DataFrame

from afterbell.functions.sql import summarize
from afterbell.operators.skew import salted_join
from afterbell.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parents = summarize(edges, ["node AS parent"], smallest="min(parent)")
    joined = salted_join(edges, min_parents, ["parent"], spread_by="node", how="left")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_parents = summarize(edges, ["node"], smallest="min(parent)")
    joined = salted_join(edges, min_parents, ["node"], spread_by="parent")
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = summarize(
        endpoints, ["id"], is_child="bool_or(is_child)", links="count(*)"
    )
    return degrees.where("is_child AND links > 1").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's minimum node.

    Roots get no row of their own. Each iteration is materialized, so losing an executor
    recomputes only that iteration.
    """
    directed_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    parent_edges = materialize(directed_edges.distinct(), "links")
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)), "links")
    return parent_edges.withColumnRenamed("parent", "root")
