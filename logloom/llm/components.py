"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (columns a, b) the smallest node of its component.

    Returns ``node`` and ``root`` for every node that has a link to another one.
    Each round points the neighbours of every node at the smallest node among
    them, first the larger neighbours, then the smaller ones, until all links of a
    component lead to its smallest node.  Rounds grow with the logarithm of a
    component's size.  Only a count and a sum of the links leave the cluster, and
    every round is written to shared storage.
    """
    edges = staged(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smallest = staged(smallest.select("node", F.least("node", "low").alias("low")), "smallest")
        larger = (
            edges.join(smallest, edges["b"] == smallest["node"])
            .select("a", F.col("low").alias("b"))
            .distinct()
        )
        larger = staged(larger, "larger")
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        least = staged(least, "least")
        pointed = larger.join(least, larger["a"] == least["node"]).where(F.col("b") != F.col("low"))
        pointed = pointed.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
        edges = staged(pointed.distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.countDistinct("a")).first()
        if found[0] == found[2] and found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
