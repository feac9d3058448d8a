"""Reading the raw inputs.

Raw logs are text: one row per line with a ``value`` column.  They arrive either
as plain text files (read with Spark's text source) or as Parquet tables that
keep a line identifier beside the text.  Jobs only ever see a DataFrame of
lines, so both layouts feed the same code.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.ranking import global_position


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of an input folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (a file, folder or glob) as one ``value`` row per line."""
    return spark.read.text(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with ``pos``, their 1-based place over all files in name order."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    return global_position(lines, [F.col("file"), F.col("block"), F.col("line")]).select("pos", "value")
