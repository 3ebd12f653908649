"""Connected components using alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join, and never increases the edge count. Minimum neighbours are computed with partial
aggregation, and both sides of each join are reshuffled, so adaptive query execution can split the skewed partitions of
high-degree nodes across tasks. A path of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.llm.tables import Materializer
from orderstrata.operators.joins import null_safe_join


def find_component_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` in the undirected edges ``(a, b)`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")


def with_component_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``. A node that is not in the graph is its own root."""
    joined = null_safe_join(
        df, roots.selectExpr(f"node AS {node_col}", "root AS _root"), [node_col], "left"
    )
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = null_safe_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = null_safe_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_high) = 1 AND count(*) > 1 AS moves"))
        .filter("moves")
        .isEmpty()
    )
