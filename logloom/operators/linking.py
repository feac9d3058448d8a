"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import checkpointed


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest neighbour (``low``) of every ``item``."""
    return links.groupBy("item").agg(F.min("other").alias("low"))


def smallest_linked(links: DataFrame) -> DataFrame:
    """For each ``item`` linked to a smaller one, the smallest item (``root``) of its group.

    ``links`` holds pairs ``item``, ``other`` in any order, repeated or not.  Items that are
    the smallest of their group, or only linked to themselves, are not returned.

    Links always lead from an item to a smaller one.  A round first hands the larger
    neighbours of every item to its smallest neighbour, then does so with the smaller ones.
    No group falls apart, and long chains shrink by a factor in every round, until each item
    leads straight to its root.  Every round is checkpointed, so lost executors cost one round.
    """
    pair = [F.greatest("item", "other").alias("item"), F.least("item", "other").alias("other")]
    links = checkpointed(links.where("item <> other").select(*pair).distinct())
    # Done when no item has two smaller neighbours and none that items lead to leads on.
    while not (_inner_links(links).isEmpty() and _smallest(links).count() == links.count()):
        both = links.unionByName(links.select(F.col("other").alias("item"), F.col("item").alias("other")))
        low = _smallest(both).select(F.col("item").alias("other"), F.least("item", "low").alias("low"))
        links = checkpointed(links.join(low, "other").select("item", F.col("low").alias("other")).distinct())
        low = _smallest(links)
        moved = links.join(low, "item").where("other <> low").select(F.col("other").alias("item"), F.col("low").alias("other"))
        links = checkpointed(moved.unionByName(low.withColumnRenamed("low", "other")).distinct())
    return links.withColumnRenamed("other", "root")


def _inner_links(links: DataFrame) -> DataFrame:
    """Links to items that have a smaller neighbour themselves."""
    return links.join(links.select(F.col("item").alias("other")), "other", "left_semi")
