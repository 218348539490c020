"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges are always directed from ``high`` to ``low``. Each node's minimum neighbour is computed with an
aggregation and joined back, so a high-degree node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest reachable node as its ``component``.

    Component roots are omitted. Each iteration is materialized, so losing an executor costs at most one iteration.
    """
    node_pairs = edge_list.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = materialize(
        node_pairs.select(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
    )
    while True:
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)).distinct())
        release(previous_edges)
        if _is_star_forest(edges):
            return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = join_skewed(edges, _min_neighbours(edges).toDF("low", "lowest"), "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_skewed(edges, _min_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "is_high"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("is_unsettled")
    )
    return nodes.filter("is_unsettled").count() == 0
