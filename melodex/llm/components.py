"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (a, b) to the smallest node it is connected with: node, component.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest one,
    then its smaller neighbours. Rows stay as many as edges, and a node with many neighbours is only ever
    a key of joins and minimums.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = edges.join(least, "a")
        edges = (down.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                 .union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        before, state = state, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
