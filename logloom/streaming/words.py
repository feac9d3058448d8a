"""Word counts over the message stream.

A record is identified by ``(topic, part, pos)``; a redelivered copy is dropped
by a streaming ``dropDuplicates`` whose seen keys live in the checkpointed state
store, so a copy arriving any number of batches later is still recognised.

Outputs are written per batch id (``.../batch_id=N``) with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import tokens
from logloom.streaming.batch_table import BatchTable, PublishedTable
from logloom.streaming.sources import run_until_caught_up
from logloom.streaming.store import CounterStore

RECORD_KEY = ["topic", "part", "pos"]
COUNTS_SCHEMA = "word string, cnts long"


def distinct_records(records: DataFrame) -> DataFrame:
    """Records with redelivered copies dropped (seen keys kept in state)."""
    return records.dropDuplicates(RECORD_KEY)


def _batch_words(batch: DataFrame) -> DataFrame:
    return batch.select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnts")
    )


def batch_word_counts(
    records: DataFrame,
    output_dir: str,
    checkpoint: str,
    show_rows: int = 0,
    processing_time: str | None = None,
):
    """Word counts within each micro-batch, and the source offsets each batch read.

    Writes ``<output_dir>/counts/batch_id=N`` and ``<output_dir>/offsets/batch_id=N``;
    batches with no new record write nothing.  With ``show_rows`` each batch's
    busiest words and its offsets are printed.
    """
    counts_dir = os.path.join(output_dir, "counts")
    offsets_dir = os.path.join(output_dir, "offsets")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            counts = _batch_words(batch)
            counts.write.mode("overwrite").parquet(os.path.join(counts_dir, f"batch_id={batch_id}"))
            offsets = batch.groupBy("part").agg(
                F.min("pos").alias("from_offset"), (F.max("pos") + 1).alias("until_offset")
            )
            offsets.write.mode("overwrite").parquet(os.path.join(offsets_dir, f"batch_id={batch_id}"))
            if show_rows:
                print(f"batch {batch_id}")
                offsets.orderBy("part").show(truncate=False)
                counts.orderBy(F.col("cnts").desc(), "word").show(show_rows, truncate=False)
        finally:
            batch.unpersist()

    writer = distinct_records(records).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer, processing_time)


def read_batch_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("word string, cnts long, batch_id long").parquet(
        os.path.join(output_dir, "counts")
    ).select("batch_id", "word", "cnts")


def read_batch_offsets(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("part int, from_offset long, until_offset long, batch_id long").parquet(
        os.path.join(output_dir, "offsets")
    ).select("batch_id", "part", "from_offset", "until_offset")


def running_word_counts(
    records: DataFrame,
    output_path: str,
    checkpoint: str,
    processing_time: str | None = None,
):
    """All-time word counts kept in state; the full table is published after every batch."""
    counts = (
        distinct_records(records)
        .select(F.explode(tokens("value")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnts"))
    )

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(PublishedTable(output_path, COUNTS_SCHEMA).publish)
        .option("checkpointLocation", checkpoint)
    )
    return run_until_caught_up(writer, processing_time)


def read_running_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return PublishedTable(output_path, COUNTS_SCHEMA).read(spark)


def counter_store_word_counts(
    records: DataFrame,
    store: CounterStore,
    checkpoint: str,
    processing_time: str | None = None,
):
    """Add each batch's word counts to external counters, each batch at most once."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        store.apply(_batch_words(batch).withColumnRenamed("word", "key").withColumnRenamed("cnts", "delta"), batch_id)

    writer = distinct_records(records).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer, processing_time)


PRODUCER_SCHEMA = "msg_key string, records long, words long"


def _latest_totals(rows: DataFrame) -> DataFrame:
    """Totals only grow, so a producer's greatest ones are its latest."""
    return rows.groupBy("msg_key").agg(F.max("records").alias("records"), F.max("words").alias("words"))


def producer_table(path: str) -> BatchTable:
    return BatchTable(path, PRODUCER_SCHEMA, _latest_totals)


def words_per_producer(
    records: DataFrame,
    output_dir: str,
    checkpoint: str,
    processing_time: str | None = None,
):
    """Per producer key (NULL one key), records and words folded batch by batch.

    Totals are kept in state.  A batch sums its records per task before the
    shuffle, so a busy producer travels as a few rows, and only the keys with new
    data are updated and written.
    """
    totals = (
        distinct_records(records)
        .groupBy("msg_key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.size(tokens("value"))), F.lit(0)).cast("long").alias("words"),
        )
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(producer_table(output_dir).add)
        .option("checkpointLocation", checkpoint)
    )
    return run_until_caught_up(writer, processing_time)


def read_producer_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest state of every producer key."""
    return producer_table(output_dir).read(spark)
