"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmirror.sources.workspace import new_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so no later step repeats its work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (a, b) is connected with: node, component.

    Alternating star contraction: every node's larger neighbours are linked to its smallest one, then
    its smaller ones too, until only stars around each component's smallest node remain. A node's
    neighbours are never gathered; only minima are aggregated. Rounds grow with the logarithm of the
    number of nodes. Nodes that only link to themselves come out alone; null ends are ignored.
    """
    edges = saved(links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).withColumnRenamed("a", "node")
        # Larger neighbours move to the smallest neighbour (or the node itself, if it is smaller).
        large = both.join(least, F.col("a") == F.col("node")).filter(F.col("b") > F.col("a"))
        large = saved(large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        # Smaller neighbours, and the node itself, move to the smallest one.
        least = large.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "node")
        small = large.join(least, F.col("a") == F.col("node"))
        moved = small.filter(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = saved(moved.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        # Done once every node has one edge, to a node that has none of its own.
        heads = after.select(F.col("b").alias("head")).distinct()
        if after.count() == after.select("a").distinct().count() and after.join(heads, F.col("a") == F.col("head")).isEmpty():
            break
        edges = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        heads.select(F.col("head").alias("node"), F.col("head").alias("component"))
    )
