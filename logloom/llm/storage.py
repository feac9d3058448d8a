"""Intermediate tables on shared storage, and the package's code on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

from logloom.session import fresh_dir

ARCHIVE = "logloom-code.zip"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This computes the rows once, cuts their lineage in a way that survives lost
    executors, and gives the planner the table's true size.
    """
    path = os.path.join(fresh_dir(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_code(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Python functions run by Spark are imported by name on the executors, which
    need not have the package installed.
    """
    context = spark.sparkContext
    if any(f.endswith(ARCHIVE) for f in context.listFiles):
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="logloom-code-")), ARCHIVE)
    with zipfile.ZipFile(target, "w") as archive:
        for folder, _, files in os.walk(package):
            for name in sorted(files):
                if name.endswith((".py", ".txt")):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(target)
