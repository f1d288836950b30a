"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node on an edge ``(a, b)``; the root is the smallest node reachable.

    Each turn first hangs the larger neighbours of every node, and then the
    smaller ones, onto its smallest neighbour. Paths shorten by about half in a
    turn, so few turns are needed, and each only joins and groups edges.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a > b").distinct())
        counts = edges.agg(F.count("a"), F.countDistinct("a")).first()
        if counts[0] == counts[1] and edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            break  # every node hangs on one root, and no root on another
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
