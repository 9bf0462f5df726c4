"""Connected components of a graph of any diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfdelta.operators.forest import ChainResolver
from perfdelta.sources.folders import materialize, materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the edge list (a, b), labelling each component with its smallest node.

    Each pass hooks every node to its smallest neighbour and contracts the resulting trees to
    their roots. The node count at least halves every two passes, regardless of path length.
    """
    edges = materialize(edges)
    labels = roots = _find_roots(edges)
    while True:
        edges = materialize_table(_contract_edges(edges, roots))
        if edges.isEmpty():
            return labels
        roots = _find_roots(edges)
        merged = labels.join(roots.toDF("component", "root"), "component", "left")
        labels = merged.select(
            "node", F.coalesce("root", "component").alias("component")
        )


def _find_roots(edges: DataFrame) -> DataFrame:
    parent_links = (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least("a", "b").alias("next_node"),
        )
        .groupBy("node")
        .agg(F.min("next_node").alias("next_node"))
        .withColumn("done", F.col("node") == F.col("next_node"))
    )
    return materialize(
        ChainResolver(["node"])
        .follow(parent_links)
        .selectExpr("node", "next_node AS component")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        edges.join(roots.toDF("a", "a_root"), "a")
        .join(roots.toDF("b", "b_root"), "b")
        .filter("a_root != b_root")
        .select(
            F.least("a_root", "b_root").alias("a"),
            F.greatest("a_root", "b_root").alias("b"),
        )
        .distinct()
    )
