"""Merge the partial trees found by individual tasks into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.workspace import Materializer


def find_connected_components(
    edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Map each ``node`` to the lowest id in its component, given edges to a lower ``root``.

    In each iteration, a node with several roots links the others to its lowest root. Pointer
    jumping then redirects every edge to its grandparent, halving path lengths. Tasks have already
    reduced their edges to stars, so few iterations are needed, and each takes a third of the
    shuffles that a general graph would require.
    """
    while True:
        min_roots = materializer(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        is_extra_root = F.col("root") != F.col("lowest")
        relinked = edges.join(min_roots, "node").select(
            F.when(is_extra_root, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("lowest").alias("root"),
            is_extra_root.alias("moved"),
        )
        compressed = materializer(
            relinked.join(min_roots.toDF("root", "higher_up"), "root", "left").select(
                "node",
                F.coalesce("higher_up", "root").alias("root"),
                (F.col("moved") | F.col("higher_up").isNotNull()).alias("moved"),
            )
        )
        if compressed.filter("moved").isEmpty():
            return min_roots.toDF("node", "root")
        edges = compressed.drop("moved")
