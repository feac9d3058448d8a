"""The access log read as a stream: requests per province, and runs of failed requests.

The rules are a static table joined to every micro-batch with the bucketed
range join (a stream-static left join, broadcast when the rules are proven
small); running counts live in the checkpointed state store.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import field, split_fields
from logloom.operators.range_join import range_lookup
from logloom.plans.access import ACCESS_IP_FIELD, UNKNOWN_PROVINCE, access_points, rule_ranges
from logloom.streaming.batch_table import BatchTable, PublishedTable
from logloom.streaming.keyed_state import fold_by_key
from logloom.streaming.sources import run_until_caught_up

PROVINCE_SCHEMA = "province string, cnts long"
STATUS_FIELD = 4
FAILED_STATUS = r"\A[45][0-9]{2}\z"
STREAK_SCHEMA = "ip string, failures long, first_line_id long"
RUN_SCHEMA = "run long, run_start long, failures long, first_line_id long"


def _labelled(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Each well-formed line's province; overlapping distinct rules are an error."""
    points = access_points(access_lines)
    return range_lookup(points, rule_ranges(rule_lines), "ip_num", "ip_start", "ip_end", "province", UNKNOWN_PROVINCE)


def running_province_traffic(
    access_lines: DataFrame,
    rule_lines: DataFrame,
    output_path: str,
    checkpoint: str,
    processing_time: str | None = None,
):
    """Keep per-province counts of well-formed lines; publish the full table each batch."""
    counts = _labelled(access_lines, rule_lines).groupBy("province").agg(F.count(F.lit(1)).alias("cnts"))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(PublishedTable(output_path, PROVINCE_SCHEMA).publish)
        .option("checkpointLocation", checkpoint)
    )
    return run_until_caught_up(writer, processing_time)


def read_province_traffic(spark: SparkSession, output_path: str) -> DataFrame:
    return PublishedTable(output_path, PROVINCE_SCHEMA).read(spark)


def batch_province_traffic(
    access_lines: DataFrame,
    rule_lines: DataFrame,
    output_dir: str,
    checkpoint: str,
    show_rows: int = 20,
    processing_time: str | None = None,
):
    """Requests per province within each micro-batch, printed busiest first.

    Each batch is written under its id with overwrite, so a batch replayed after a
    failure replaces its own counts.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        out = os.path.join(output_dir, f"batch_id={batch_id}")
        batch.groupBy("province").agg(F.count(F.lit(1)).alias("cnts")).write.mode("overwrite").parquet(out)
        if show_rows:
            print(f"batch {batch_id}")
            counts = batch.sparkSession.read.schema(PROVINCE_SCHEMA).parquet(out)
            counts.orderBy(F.col("cnts").desc(), "province").show(show_rows, truncate=False)

    writer = _labelled(access_lines, rule_lines).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer, processing_time)


def read_batch_traffic(spark: SparkSession, output_dir: str) -> DataFrame:
    rows = spark.read.schema("province string, cnts long, batch_id long").parquet(output_dir)
    return rows.select("batch_id", "province", "cnts")


def extend_streaks(lines: Mapping[str, Iterable], state: tuple | None) -> tuple:
    """Fold an address's new lines into (present run of failures, its first line, longest run, its first line)."""
    run, run_start, longest, longest_start = state or (0, 0, 0, 0)
    for line_id, failed in zip(lines["line_id"], lines["failed"]):
        if not failed:
            run, run_start = 0, 0
            continue
        run, run_start = run + 1, run_start if run else line_id
        if run > longest:
            longest, longest_start = run, run_start
    return run, run_start, longest, longest_start


def _streaks_if_any(lines: Mapping[str, Iterable], state: tuple | None) -> tuple | None:
    """Addresses that never failed, most of them as a rule, need no state."""
    streaks = extend_streaks(lines, state)
    return streaks if streaks[2] else None


def _longest(rows: DataFrame) -> DataFrame:
    """Runs only get longer, and of equal ones the first stays."""
    best = F.max(F.struct("failures", (-F.col("first_line_id")).alias("first"))).alias("best")
    return rows.groupBy("ip").agg(best).select("ip", "best.failures", (-F.col("best.first")).alias("first_line_id"))


def streak_table(path: str) -> BatchTable:
    return BatchTable(path, STREAK_SCHEMA, _longest)


def error_streaks(access_lines: DataFrame, output_dir: str, checkpoint: str, processing_time: str | None = None):
    """Per address, keep the longest run of failed requests, whatever others do in between.

    Lines must arrive in the order of their line_id; a run goes on across batches and restarts.
    """
    f = split_fields("value", "|")
    failed = field(f, STATUS_FIELD).rlike(FAILED_STATUS)
    lines = access_lines.where(F.size(f) > STATUS_FIELD).select(
        field(f, ACCESS_IP_FIELD).alias("ip"), "line_id", failed.alias("failed")
    )
    streaks = fold_by_key(lines, ["ip"], ["line_id"], _streaks_if_any, RUN_SCHEMA)
    found = streaks.select("ip", "failures", "first_line_id")
    writer = found.writeStream.outputMode("update").foreachBatch(streak_table(output_dir).add)
    return run_until_caught_up(writer.option("checkpointLocation", checkpoint), processing_time)


def read_error_streaks(spark: SparkSession, output_dir: str) -> DataFrame:
    return streak_table(output_dir).read(spark)
