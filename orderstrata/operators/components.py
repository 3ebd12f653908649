"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the lowest-hash node among itself and its neighbours, then relabels the edge
endpoints. The graph shrinks by a constant factor on average, so a chain of n nodes needs about log n iterations,
a star needs two, and fully contracted components require no further work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstrata.operators.joins import HotKeys
from orderstrata.session import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, a representative node id.

    Nodes that have only self-loops are excluded.
    """
    edges = materialized(_normalize_edges(edges))
    iterations = []
    while not edges.isEmpty():
        node_mapping = _choose_contractions(edges, seed=len(iterations))
        hot_keys = HotKeys(edges.select("a").union(edges.select("b")), "a")
        iterations.append((node_mapping, hot_keys))
        a_relabelled = _relabel_nodes(edges, "a", node_mapping, hot_keys, spread_by="b")
        edges = materialized(
            _normalize_edges(
                _relabel_nodes(a_relabelled, "b", node_mapping, hot_keys, spread_by="a")
            )
        )

    # Compose the mappings in reverse so that each join is no larger than the graph at that iteration.
    labels = iterations.pop()[0] if iterations else edges.toDF("node", "component")
    for node_mapping, hot_keys in reversed(iterations):
        labels = _relabel_nodes(
            node_mapping, "component", labels, hot_keys, spread_by="node"
        )
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_contractions(edges: DataFrame, seed: int) -> DataFrame:
    # A string seed is not inlined by codegen, so all iterations can reuse the same generated code.
    min_hash_endpoint = f"IF(xxhash64('{seed}', a) <= xxhash64('{seed}', b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64('{seed}', offer)) AS component")
    )


def _relabel_nodes(
    df: DataFrame,
    column: str,
    node_mapping: DataFrame,
    hot_keys: HotKeys,
    spread_by: str,
) -> DataFrame:
    """Replace the node ids in ``column`` using ``node_mapping``, leaving unmapped ids unchanged."""
    targets = node_mapping.selectExpr(f"node AS {column}", "component AS _target")
    joined = hot_keys.join(df, targets, column, "left", spread_by)
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
