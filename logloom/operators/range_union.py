"""Union of intervals: the fewest ranges that cover the same whole numbers.

The ranges are sorted by key and start and kept as they lie in their partitions, so a
key with many ranges is spread over several tasks.  Whether a range begins a new run
depends on how far all earlier ones reach.  Within a partition a window tells; what
earlier partitions hand on is one row for each key and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import checkpointed


def _handed_on(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """For each key and partition the greatest ``value`` of the key's earlier partitions."""
    parts = rows.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_at")).agg(F.max(value).alias("_own"))
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("_key", "_at", F.max("_own").over(earlier).alias(name))


def _with_handed_on(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    handed = _handed_on(rows, key, value, name)
    same = rows[key].eqNullSafe(handed["_key"]) & (rows["_part"] == handed["_at"])
    return rows.join(handed, same).drop("_key", "_at")


def merge_ranges(ranges: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """One row per key and maximal run of whole numbers in any of the key's ranges.

    Bounds are inclusive.  Ranges that repeat, overlap, contain each other or touch (one
    ends at n, another starts at n + 1) become one.  Ranges with a null bound or that end
    before they start hold no number and are left out.  NULL is a key like others.
    """
    valid = ranges.where(F.col(start) <= F.col(end)).select(key, start, end)
    laid = valid.repartitionByRange(key, start).sortWithinPartitions(key, start)
    # Kept, so that the partitions are the same each time they are read.
    rows = checkpointed(laid).withColumn("_part", F.spark_partition_id())
    before = Window.partitionBy("_part", key).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    rows = _with_handed_on(rows, key, F.col(end), "_earlier")
    reach = F.greatest(F.max(end).over(before), "_earlier")
    rows = rows.withColumn("_begins", F.when(reach.isNull() | (F.col(start) - 1 > reach), F.col(start)))
    rows = _with_handed_on(rows, key, F.col("_begins"), "_open")
    # Starts rise within a key, so the greatest beginning so far is the latest one.
    so_far = Window.partitionBy("_part", key).orderBy(start).rowsBetween(Window.unboundedPreceding, 0)
    run = F.greatest(F.max("_begins").over(so_far), "_open")
    return rows.withColumn("_run", run).groupBy(key, F.col("_run").alias(start)).agg(F.max(end).alias(end))
