"""Writing results: text lines, JSON lines and one folder per key.

Every writer is a single distributed write; nothing passes through the driver.
Writers refuse to overwrite an existing path unless asked to, like the classic
``saveAsTextFile``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row, rendered by the ``line`` expression."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_sorted_lines(
    df: DataFrame,
    line: Column,
    order: Sequence[Column],
    path: str,
    mode: str = "errorifexists",
) -> None:
    """Write lines in a global order: range-partitioned sort, files in order."""
    df.orderBy(*order).select(line.alias("value")).write.mode(mode).text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines to a new folder."""
    df.write.mode(mode).json(path)


def write_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
) -> None:
    """Write one folder per value of ``key``, a text, with rows in ``order`` inside it.

    The folders are ``<path>/<key>=<value>``, so a filter on the key reads only its own.
    Spark reads an empty key back as NULL; :func:`read_per_key` makes it empty again, and
    NULL keys with it.  Rows are dealt out by ranges of key and order, so several tasks
    share a large key, and its files follow each other in that order.
    """
    # Of a column that can't be null Spark keeps the order as it is.  Otherwise the write
    # would sort once more, by the key alone.
    named = df.withColumn(key, F.coalesce(F.col(key), F.lit("")))
    laid = named.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    laid.write.mode(mode).partitionBy(key).format(fmt).save(path)


def read_per_key(spark: SparkSession, path: str, schema: str, key: str, fmt: str = "parquet") -> DataFrame:
    """The rows written by :func:`write_per_key`, with the columns of ``schema``."""
    rows = spark.read.format(fmt).schema(schema).load(path)
    named = rows.withColumn(key, F.coalesce(F.col(key), F.lit("")))
    return named.select(*StructType.fromDDL(schema).names)


def fan_out(df: DataFrame, writers: Sequence[Callable[[DataFrame], None]]) -> None:
    """Compute ``df`` once and feed several outputs from the cached result."""
    cached = df.persist()
    try:
        for write in writers:
            write(cached)
    finally:
        cached.unpersist()
