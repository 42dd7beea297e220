"""Connected components over a DataFrame of edges.

Large-star and small-star steps alternate, as in Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected components in MapReduce and beyond" (2014). The edge count never grows,
and a path of n nodes converges in about log n iterations. Each step is a min aggregation, with
partial aggregation before the shuffle, and a join of two materialized tables, which lets Spark
split partitions skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit

from scrollgauge.llm.frames import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges are (node, root) pairs with root < node. The result has one row per connected node,
    excluding the smallest node of each component.
    """
    edges = store(edges.distinct())
    while not _has_converged(edges):
        edges_with_min = edges.join(
            store(_min_root_per_node(edges).toDF("root", "lowest")), "root", "left"
        )
        edges = store(
            edges_with_min.select("node", coalesce("lowest", "root").alias("root"))
        )

        min_roots = store(_min_root_per_node(edges))
        root_edges = (
            edges.join(min_roots, "node")
            .filter("root > lowest")
            .select("root", "lowest")
        )
        edges = store(min_roots.union(root_edges).toDF("node", "root").distinct())
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has no other edge in either direction."""
    endpoints = edges.select("node", lit(True).alias("leaves")).union(
        edges.select("root", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("leaves") & (count("*") > 1)).alias("unsettled")
    )
    return not nodes.filter("unsettled").count()
