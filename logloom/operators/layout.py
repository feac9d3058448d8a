"""Controlling which partition a row lands in, and looking at it.

``repartition(n, key)`` hashes keys, so two keys may share a partition and some
partitions stay empty.  :func:`partition_per_key` gives every distinct key a
dense id and places rows by that id with ``repartitionById``, so each key owns
exactly one partition.  The key-to-id table has one row per distinct key and is
broadcast only when it is proven small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.operators.ranking import global_position
from logloom.session import broadcast_if_small


def dense_key_ids(df: DataFrame, key: str, id_col: str = "_key_id") -> DataFrame:
    """Distinct values of ``key`` numbered 0, 1, ... in ascending order."""
    keys = df.select(key).distinct()
    ranked = global_position(keys, [F.col(key).asc_nulls_first()], "_pos")
    return ranked.select(key, (F.col("_pos") - 1).cast("int").alias(id_col))


def partition_per_key(df: DataFrame, key: str) -> DataFrame:
    """Lay ``df`` out with each distinct ``key`` alone in its own partition.

    Partition ``i`` holds exactly the rows of the ``i``-th key in ascending order.
    """
    ids = dense_key_ids(df, key).persist()
    try:
        n = ids.count()
    except Exception:
        ids.unpersist()
        raise
    right = broadcast_if_small(ids)
    placed = df.join(right, df[key].eqNullSafe(right[key])).drop(right[key])
    return placed.repartitionById(max(n, 1), F.col("_key_id")).drop("_key_id")


def tag_partition(df: DataFrame, template: str = "regionNo:%d  value=%s", column: str = "value") -> DataFrame:
    """Label each row with the index of the partition holding it."""
    return df.select(F.format_string(template, F.spark_partition_id(), F.col(column)).alias("tagged"))


def map_partitions_with_index(
    df: DataFrame,
    fn: Callable[[int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``fn(partition_index, batches)`` once over each whole partition.

    For per-partition logic that no column expression can state.  ``batches`` yields
    the partition's rows in order as pandas frames, so ``fn`` can carry values from one
    batch to the next and never needs to hold the whole partition.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return fn(TaskContext.get().partitionId(), batches)

    return df.mapInPandas(run, schema)
