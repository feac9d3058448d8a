"""Tables that micro-batches write, safe against crashes, replays and readers at work.

:class:`BatchTable` is added to.  Every batch writes its rows to a folder of its own, so
nothing stored is ever overwritten by other rows; a replayed batch replaces only what it
wrote itself.  Rows are merged when the table is read.  After every ``merge_every``
batches they are also merged for good, so that a reader opens a bounded number of folders.

:class:`PublishedTable` is written anew by every batch, each time to a new folder.

A folder counts once Spark has marked it as complete.  Folders that are no longer needed
are removed by the run that wrote them, but not before the next ones have replaced them
as well, so that readers have time to finish.  What an interrupted run left behind stays.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

MERGE_EVERY = 64


def _file_system(spark: SparkSession, path: str) -> tuple:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches with a complete folder ``<folder>/batch_id=<id>``."""
    pattern, system = _file_system(spark, os.path.join(folder, "batch_id=*", "_SUCCESS"))
    found = system.globStatus(pattern) or []
    return [int(f.getPath().getParent().getName().partition("=")[2]) for f in found]


class OwnFolders:
    """The folders that this run wrote, and which of them are to go next."""

    def __init__(self) -> None:
        self.written: set[str] = set()
        self.outdated: list[str] = []

    def replace(self, spark: SparkSession, folders: Sequence[str]) -> None:
        """Remove what was replaced last time; ``folders`` go next time."""
        for folder in self.outdated:
            path, system = _file_system(spark, folder)
            system.delete(path, True)
            self.written.discard(folder)
        self.outdated = [f for f in folders if f in self.written]


class BatchTable:
    """Rows of ``schema`` under ``path``; ``merge`` makes one table of the rows of several batches.

    ``merge`` must give the same result when it is applied to parts first and then
    to their results, and must keep the columns.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        merge_every: int = MERGE_EVERY,
    ):
        self.path = path
        self.schema = schema
        self.merge = merge
        self.partition_by = list(partition_by)
        self.merge_every = merge_every
        self.own = OwnFolders()
        self.last_merge = -1

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch; storing a batch again changes nothing."""
        spark = rows.sparkSession
        self._write(rows, "added", batch_id)
        folders = self._folders(spark, batch_id)
        if len(folders) > self.merge_every:
            self._write(self._merged(spark, folders), "merged", batch_id)
            if batch_id != self.last_merge:
                self.own.replace(spark, folders)
            self.last_merge = batch_id

    def read(self, spark: SparkSession) -> DataFrame:
        return self._merged(spark, self._folders(spark))

    def _folder(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.path, f"kind={kind}", f"batch_id={batch_id}")

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        folder = self._folder(kind, batch_id)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(folder)
        self.own.written.add(folder)

    def _complete(self, spark: SparkSession, kind: str) -> list[int]:
        return complete_batches(spark, os.path.join(self.path, f"kind={kind}"))

    def _folders(self, spark: SparkSession, batch_id: int | None = None) -> list[str]:
        """The last merged folder and all added since, as they stood when ``batch_id`` had been added."""
        merged = [n for n in self._complete(spark, "merged") if batch_id is None or n < batch_id]
        last = max(merged, default=-1)
        added = [n for n in self._complete(spark, "added") if n > last and (batch_id is None or n <= batch_id)]
        return [self._folder("merged", n) for n in merged if n == last] + [self._folder("added", n) for n in sorted(added)]

    def _merged(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return self.merge(rows.drop("kind", "batch_id"))


class PublishedTable:
    """Rows of ``schema`` under ``path``, all written anew by each batch."""

    def __init__(self, path: str, schema: str):
        self.path = path
        self.schema = schema
        self.own = OwnFolders()

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the table's contents once they are all written."""
        folder = self._folder(batch_id)
        rows.write.mode("overwrite").parquet(folder)
        self.own.replace(rows.sparkSession, sorted(self.own.written - {folder}))
        self.own.written.add(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of the last batch that was written to its end."""
        last = max(complete_batches(spark, self.path), default=None)
        if last is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self._folder(last))

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={batch_id}")
