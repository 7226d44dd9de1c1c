"""Connected components of a graph whose edges may be many, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, folder: str) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, onto its smallest neighbour.

    `edges` has rows (a, b) with a < b.  Both steps keep the components and never add edges.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = (both.filter("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
             .filter("a != b").distinct())
    large.write.parquet(f"{folder}-large")
    large = edges.sparkSession.read.parquet(f"{folder}-large")
    # Each node b hangs its smaller neighbours, and itself, onto the smallest of them.
    least = large.groupBy("b").agg(F.min("a").alias("least"))
    small = (large.join(least, "b").select(F.col("least"), F.explode(F.array("a", "b")).alias("b"))
             .select(F.col("least").alias("a"), "b").filter("a != b").distinct())
    small.write.parquet(f"{folder}-small")
    return edges.sparkSession.read.parquet(f"{folder}-small")


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of an edge table (a long, b long); the component is its smallest node.

    Each pass is written to `folder`, which keeps the lineage short.  An empty table gives no rows.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a != b").distinct()
    turn = 0
    while True:
        edges = _star(edges, f"{folder}/{turn}")
        turn += 1
        # Done when every node hangs on a node that hangs on none.
        if edges.select("b").join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and \
                edges.groupBy("b").count().filter("count > 1").isEmpty():
            break
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
