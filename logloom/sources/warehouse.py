"""Catalog tables: create, overwrite partitions, append, and query delimited files in place.

Tables are Parquet data-source tables at an explicit location in shared
storage, partitioned by a day-like column.  Inputs are never moved or deleted.
Overwrites replace only the partitions being written, so a rerun of one day
leaves every other day untouched.

:func:`create_delimited_table` makes a table over text files instead.  Its partitions
are folders that stay where they are; :func:`attach_new_folders` adds those that arrived.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.text import HIVE_NULL, quote_regex

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_NAME = re.compile(r"\A[A-Za-z_][A-Za-z0-9_]*\Z")
_PARTITION_VALUE = re.compile(r"\A[0-9A-Za-z_\-:./ ]+\Z")


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def partition_literal(value: str) -> str:
    """A partition value quoted for SQL text, refusing anything unusual."""
    if not _PARTITION_VALUE.match(value):
        raise ValueError(f"unexpected partition value: {value!r}")
    return "'" + value + "'"


def text_literal(value: str) -> str:
    """Any text as a literal of SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)} LOCATION '{location}'")


def create_table(
    spark: SparkSession,
    table: str,
    columns: Sequence[tuple[str, str]],
    location: str,
    partition_by: str | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS ... USING parquet [PARTITIONED BY (col)]``."""
    cols = ", ".join(f"{_ident(c)} {t}" for c, t in columns)
    part = f" PARTITIONED BY ({_ident(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{part} LOCATION '{location}'")


def create_table_like(spark: SparkSession, table: str, like: str, location: str) -> None:
    """An empty table with the columns and partitioning of ``like``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} LIKE {like} LOCATION '{location}'")


def overwrite_partition(df: DataFrame, table: str, column: str, value: str, view: str) -> None:
    """Replace one static partition with ``df`` (``df`` holds the non-partition columns)."""
    spark = df.sparkSession
    df.createOrReplaceTempView(view)
    cols = ", ".join(_ident(c) for c in df.columns)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({_ident(column)} = {partition_literal(value)}) "
        f"SELECT {cols} FROM {_ident(view)}"
    )
    spark.catalog.dropTempView(view)


def overwrite_partitions(df: DataFrame, table: str, column: str, stale: DataFrame | None = None) -> None:
    """Replace exactly the partitions present in ``df`` (columns in table order).

    ``stale`` may name, in ``column``, partitions that were computed anew as well:
    those for which ``df`` has no rows are emptied.  Other partitions stay as they are.
    """
    spark = df.sparkSession
    # insertInto takes the mode from the session, not from the writer's options.
    mode = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, mode)
    if stale is not None:
        # One value per partition; only those without any row are gone over.
        empty = spark.createDataFrame([], spark.table(table).drop(column).schema)
        for row in stale.select(column).distinct().join(df.select(column).distinct(), column, "left_anti").collect():
            overwrite_partition(empty, table, column, row[0], f"_empty_{uuid.uuid4().hex[:8]}")


def append(df: DataFrame, table: str) -> None:
    """Append rows, matching columns by position."""
    df.write.insertInto(table)


def create_delimited_table(
    spark: SparkSession, table: str, columns: Sequence[str], location: str, partition_by: str, delimiter: str = ","
) -> None:
    """A table of text columns over delimited files, partitioned and at first empty.

    Lines are split without quoting.  Missing fields and those that are exactly ``\\N``
    are NULL, further fields are dropped, empty text stays.  The files' lines lie in the
    table ``<table>_lines``; ``table`` is a view that splits them, and reads only the
    folders of the partitions asked for.
    """
    part = _ident(partition_by)
    fields = f"split(value, {text_literal(quote_regex(delimiter))}, -1)"
    split = ", ".join(f"nullif(get({fields}, {i}), {text_literal(HIVE_NULL)}) AS {_ident(c)}" for i, c in enumerate(columns))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table}_lines (value string, {part} string) USING text "
        f"PARTITIONED BY ({part}) LOCATION '{location}'"
    )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS SELECT {split}, {part} FROM {table}_lines")


def attached_partitions(spark: SparkSession, table: str) -> list[str]:
    """Partition values of a delimited table."""
    return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}_lines").collect()]


def attach_new_folders(spark: SparkSession, table: str, column: str, folder: str, through: str | None = None) -> list[str]:
    """Add the folders below ``folder`` as partitions of a delimited table, in place, and return the new ones.

    A folder is called by its partition value or by ``<column>=<value>``.  Only those up to
    ``through`` are added, if it is given.  Folders already attached are left alone, and no
    file is copied, moved or changed.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    folders = {f.getPath().getName().removeprefix(f"{column}="): f.getPath().toString() for f in listed if f.isDirectory()}
    known = set(attached_partitions(spark, table))
    added = sorted(v for v in folders if v not in known and v[0] not in "._" and (through is None or v <= through))
    for value in added:
        spark.sql(
            f"ALTER TABLE {table}_lines ADD IF NOT EXISTS PARTITION ({_ident(column)} = {partition_literal(value)}) "
            f"LOCATION {text_literal(folders[value])}"
        )
    return added
