"""Daily active and new users maintained from click lines read as a stream.

* :func:`upsert_daily_active` merges each micro-batch into the daily active
  table keyed by ``(day, uid)``: a key's row is replaced when the incoming visit
  ranks higher.  Picking the first row per key under the last-visit order is
  idempotent, so a replayed batch leaves the table unchanged.
* :func:`stream_new_users` keeps, per uid, its best row of the first day it was
  seen in the checkpointed state store; NULL uids are never matched, so each
  day's NULL-uid row is its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.ordering import asc, desc
from logloom.operators.ranking import first_per_key
from logloom.plans.activity import LOG_COLUMNS, daily_active, load_weblog
from logloom.streaming.batch_table import BatchTable
from logloom.streaming.sources import run_until_caught_up

LOG_SCHEMA = "ip string, uid string, access_time string, url string, day string"


def active_table(path: str) -> BatchTable:
    return BatchTable(path, LOG_SCHEMA, daily_active, partition_by=["day"])


def upsert_daily_active(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    processing_time: str | None = None,
):
    """Merge streamed ``(day, value)`` click lines into the day-partitioned active table."""
    table = active_table(table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.add(daily_active(load_weblog(batch)), batch_id)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer, processing_time)


def read_daily_active(spark: SparkSession, table_path: str) -> DataFrame:
    return active_table(table_path).read(spark).select(*LOG_COLUMNS)


NEW_USER_SCHEMA = "uid string, slot string, ip string, access_time string, url string, day string"


def _first_visits(rows: DataFrame) -> DataFrame:
    """Per uid (and per day's NULL uid) the last visit of its first day."""
    order = [asc("day"), desc("access_time"), asc("ip"), asc("url")]
    return first_per_key(rows, ["uid", "slot"], order, ["ip", "access_time", "url", "day"])


def new_user_table(path: str) -> BatchTable:
    return BatchTable(path, NEW_USER_SCHEMA, _first_visits)


def stream_new_users(
    lines: DataFrame,
    output_dir: str,
    checkpoint: str,
    processing_time: str | None = None,
):
    """New users of each day as click lines stream in; updated rows written per batch.

    The state is a built-in aggregate, so a crawler's rows shrink to one per task
    before they are shuffled.
    """
    rows = load_weblog(lines).withColumn(
        "slot", F.when(F.col("uid").isNull(), F.col("day")).otherwise(F.lit(""))
    )
    writer = (
        _first_visits(rows)
        .writeStream.outputMode("update")
        .foreachBatch(new_user_table(output_dir).add)
        .option("checkpointLocation", checkpoint)
    )
    return run_until_caught_up(writer, processing_time)


def read_new_users(spark: SparkSession, output_dir: str) -> DataFrame:
    """The new-user row of every uid (and of every day's NULL uid)."""
    return new_user_table(output_dir).read(spark).select(*LOG_COLUMNS)
