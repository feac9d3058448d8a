"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest row count a dimension table may have to be broadcast to every task.
# Beyond it the join falls back to a shuffle on the join key.
DEFAULT_BROADCAST_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``.  Only when the session names none (a
    local run or a test) is a fresh private folder created and recorded, so a
    cluster's own setting always wins.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="logloom-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=False)
    return path


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark takes it for, for readers besides Spark."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    address = found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toUri().toString()
    return "file://" + address.removeprefix("file:") if address.startswith("file:/") and "://" not in address else address


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most ``max_rows``.

    Larger tables are returned unchanged so the planner shuffles both sides on
    the join key instead of shipping an unbounded table to every executor.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
