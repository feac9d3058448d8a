"""Streaming sources and the run helper.

Every streaming job takes a streaming DataFrame, so it runs unchanged on any
source.  Two are provided:

* :func:`kafka_records`: a Kafka topic, from the earliest offset when the
  checkpoint holds none, with Kafka's columns renamed to the record columns
  ``topic, part, pos, ts, msg_key, value``.  Needs the Kafka connector on the
  cluster.
* :func:`file_records` / :func:`text_lines`: files landing in a folder, taken
  oldest first, ``max_files`` per micro-batch.

Progress lives in the query's checkpoint folder together with its state, so a
restart resumes exactly where the last committed batch ended and nothing is
committed back to the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

RECORD_SCHEMA = "topic string, part int, pos bigint, ts timestamp_ntz, msg_key string, value string"


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Kafka records as ``(topic, part, pos, ts, msg_key, value)``; endpoint and credentials from the caller."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        F.col("partition").alias("part"),
        F.col("offset").alias("pos"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def file_records(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    fmt: str = "parquet",
    max_files: int = 1,
) -> DataFrame:
    """Files landing in ``path`` with a declared schema, oldest first."""
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
        .load(path)
    )


def text_lines(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """Text files landing in ``path``, one ``value`` row per line."""
    return spark.readStream.option("maxFilesPerTrigger", max_files).text(path)


def run_until_caught_up(writer: DataStreamWriter, processing_time: str | None = None) -> StreamingQuery:
    """Start a query; with no ``processing_time`` it drains what is available and stops.

    Production runs pass ``processing_time`` (for example ``"10 seconds"``) and
    keep the returned query running.
    """
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
