"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never grows, and in practice the number of iterations is logarithmic in the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.plans.joins import salted_join
from barloom.plans.lineage import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the lowest node in its connected component.

    ``edges_df`` has two columns, the endpoints of an undirected edge. Roots get no row of their own.
    """
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("neighbour"),
    )
    edges_df = materialize(oriented_df.filter("node != neighbour").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("neighbour", "node"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree"))
        .filter("lowest < node and degree > 1")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("neighbour")).toDF("neighbour", "lowest")
    )
    joined_df = salted_join(
        edges_df, min_neighbour_df, ["neighbour"], spread_by="node", how="left"
    )
    return joined_df.select(
        "node", F.coalesce("lowest", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    source_node = F.expr("if(neighbour = lowest, node, neighbour)")
    joined_df = salted_join(edges_df, min_neighbour_df, ["node"], spread_by="neighbour")
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("neighbour")
    ).distinct()
