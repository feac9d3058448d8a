"""Top teachers per subject, kept up to date over the visit log read as a stream.

Pair counts live in the checkpointed state store; after every micro-batch the
complete (small) pair table is ranked as a batch and the top rows published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.ranking import top_n_per_group
from logloom.plans.visits import by_count, visits
from logloom.streaming.batch_table import PublishedTable
from logloom.streaming.sources import run_until_caught_up

TOP_SCHEMA = "subject string, teacher string, cnts long, rk long"


def running_top_teachers(
    visit_lines: DataFrame,
    output_path: str,
    checkpoint: str,
    n: int = 2,
    processing_time: str | None = None,
):
    """Publish the ``n`` most visited teachers of each subject after every batch."""
    counts = visits(visit_lines).groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnts"))

    table = PublishedTable(output_path, TOP_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        top = top_n_per_group(batch, ["subject"], by_count(), n)
        table.publish(top.select("subject", "teacher", "cnts", "rk"), batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return run_until_caught_up(writer, processing_time)


def read_top_teachers(spark: SparkSession, output_path: str) -> DataFrame:
    return PublishedTable(output_path, TOP_SCHEMA).read(spark)
