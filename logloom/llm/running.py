"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Every group is cut into at least 2**MIN_BITS ranges of its order, and into more
# as the table grows, so that one task holds about this many rows of a group.
MIN_BITS = 10
RANGE_ROWS = 50_000


def range_bits(rows: int) -> int:
    return max(MIN_BITS, (rows // RANGE_ROWS).bit_length())


def running_total(
    rows: DataFrame, sized: DataFrame, group: str, order: str, ties: Sequence[str | Column], amount: str, bits: int
) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over a group's rows up to and including this one.

    Rows are ordered by the hash ``order``, then by ``ties``.  A group is cut into
    ranges of its hashes: the totals of whole ranges are summed first, so that no
    task ever holds a large group.  ``sized`` has the same rows, with at least the
    columns group, order and amount; it may be a cheaper table than ``rows``.
    ``group`` must not be null.
    """
    reach = F.shiftright(order, 64 - bits)
    ranges = sized.groupBy(F.col(group).alias("_group"), reach.alias("_range")).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_group", "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_reach", reach)
    placed = placed.join(starts, (placed[group] == starts["_group"]) & (placed["_reach"] == starts["_range"]))
    within = Window.partitionBy(group, "_reach").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("total", F.col("_before") + F.sum(amount).over(within)).drop(
        "_group", "_range", "_before", "_reach"
    )
