"""Landing the message stream into a table, each record exactly once.

The stream is read with its declared schema, from the earliest offset when the
checkpoint holds none.  Redelivered copies are dropped by record key with the
seen keys in the state store, and the file sink's own commit log makes a
replayed batch invisible, so after any number of stops and restarts the table
holds every record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.streaming.sources import RECORD_SCHEMA, run_until_caught_up
from logloom.streaming.words import distinct_records


def ingest_records(records: DataFrame, table_path: str, checkpoint: str, processing_time: str | None = None):
    """Append distinct records to a Parquet table at ``table_path``."""
    writer = (
        distinct_records(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    return run_until_caught_up(writer, processing_time)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table, read through the sink's commit log."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path)
