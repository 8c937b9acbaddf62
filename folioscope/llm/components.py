"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.common import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Each linked node with the smallest node reachable: columns ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``. Links are turned over to the
    smallest node around, by turns as seen from the larger and from the
    smaller end, until they form stars; the number of rounds grows with the
    logarithm of the longest path. Rounds are written under ``folder``, so
    that none is computed twice.
    """
    def to_least(edges: DataFrame) -> DataFrame:
        """Link a node and its smaller neighbours to the smallest of them."""
        around = edges.withColumn("m", F.min("b").over(Window.partitionBy("a")))
        ends = F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        return around.select(F.explode(ends).alias("end")).select("end.*").where("a != b").distinct()

    def spread(edges: DataFrame) -> DataFrame:
        """Link the larger neighbours of a node to the smallest node it knows (itself, or a smaller neighbour)."""
        known = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        return edges.join(known, "b", "left").select("a", F.coalesce("m", "b").alias("b")).union(
            known.select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()

    def is_stars(edges: DataFrame) -> bool:
        """Whether every node is either a centre or linked to exactly one centre."""
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("outer"), F.lit(0).alias("centre")).union(
            edges.select("b", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("outer").alias("n"), F.max("centre").alias("centre")).where(
            "n > 1 or n = 1 and centre = 1").isEmpty()

    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, turn = stored(to_least(ordered), f"{folder}/0"), 0
    while not is_stars(edges):
        turn += 1
        edges = stored(to_least(spread(edges)), f"{folder}/{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
