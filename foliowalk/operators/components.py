"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from foliowalk.operators.skew import join_lookup
from foliowalk.storage.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in its component.

    ``edge_list`` has two columns. The number of iterations is logarithmic in the length of the longest path. Each one
    uses min aggregations and joins, so a node's neighbours are never collected into a single task.
    """
    src, dst = map(col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        edges = materialize(edges.distinct())
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_root_by_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    joined = join_lookup(
        edges, _min_root_by_node(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, _min_root_by_node(edges), "node", "inner")
    return joined.select(node.alias("node"), col("lowest").alias("root"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that every node points to exactly one root and is not itself a root."""
    occurrences = edges.select("node").union(edges.select("root").distinct())
    return occurrences.groupBy("node").count().filter(col("count") > 1).isEmpty()
