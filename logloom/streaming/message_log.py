"""A stored message log that streams read by part and offset, without a server.

:func:`write_message_log` keeps records in folders named by topic, part and the first
offset of a segment.  :class:`MessageLog` is a streaming source over them: a query
starts at a given offset of every part, or at the earliest one, and its checkpoint
holds how far it has read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import dataset
from pyarrow import fs as files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from logloom.session import full_address
from logloom.streaming.sources import RECORD_SCHEMA, run_until_caught_up

# Offsets in one folder of the log; a task reads one folder at a time.
SEGMENT_OFFSETS = 1_000_000
STORED = pa.schema([("pos", pa.int64()), ("ts", pa.timestamp("us")), ("msg_key", pa.string()), ("value", pa.string())])
COLUMNS = ["topic", "part", "pos", "ts", "msg_key", "value"]


def write_message_log(records: DataFrame, path: str, segment_offsets: int = SEGMENT_OFFSETS) -> None:
    """Append records to the log, each (topic, part, pos) once.

    What is appended must lie behind what the log holds of its part.
    """
    segment = F.floor(F.col("pos") / segment_offsets) * segment_offsets
    once = records.select(*COLUMNS).dropDuplicates(["topic", "part", "pos"]).withColumn("segment", segment)
    laid = once.repartitionByRange("topic", "part", "pos").sortWithinPartitions("topic", "part", "pos")
    laid.write.mode("append").partitionBy("topic", "part", "segment").parquet(path)


def start_offsets(records: DataFrame, since: str | None = None) -> dict[str, int]:
    """Where to start in every part to get all records with a time at or after ``since``.

    Producers' clocks drift, so later offsets may have earlier times.  A part without such
    a record starts behind its last one.  Without ``since`` parts start at their first record.
    """
    wanted = F.lit(True) if since is None else F.col("ts") >= F.lit(since).cast("timestamp_ntz")
    first = F.coalesce(F.min(F.when(wanted, F.col("pos"))), F.max("pos") + 1)
    # One row for each part of the log.
    parts = records.groupBy("topic", "part").agg(first.alias("first")).collect()
    return {f"{r.topic}/{r.part}": r.first for r in sorted(parts)}


class Segment(InputPartition):
    """Offsets from ``start`` up to ``end`` in one folder of the log."""

    def __init__(self, folder: str, topic: str, part: int, start: int, end: int) -> None:
        self.folder, self.topic, self.part, self.start, self.end = folder, topic, part, start, end


class MessageLog(DataSource):
    """Streaming source ``message_log`` with options ``path`` and ``startingOffsets`` (JSON, by topic/part)."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return MessageLogReader(self.options["path"], json.loads(self.options.get("startingOffsets", "{}")))


class MessageLogReader(DataSourceStreamReader):
    def __init__(self, path: str, starting: dict[str, int]) -> None:
        self.path, self.starting = path, starting

    def _segments(self) -> dict[str, list[tuple[int, str]]]:
        """Folders of every part with their first possible offsets, in order."""
        system, root = files.FileSystem.from_uri(self.path)
        found: dict[str, list[tuple[int, str]]] = {}
        for info in system.get_file_info(files.FileSelector(root, recursive=True, allow_not_found=True)):
            names = dict(name.split("=", 1) for name in info.path[len(root) :].split("/") if "=" in name)
            if info.type == files.FileType.Directory and "segment" in names:
                key = f"{_unescaped(names['topic'])}/{names['part']}"
                found.setdefault(key, []).append((int(names["segment"]), info.path))
        return {key: sorted(segments) for key, segments in found.items()}

    def initialOffset(self) -> dict:
        return {key: self.starting.get(key, 0) for key in {*self._segments(), *self.starting}}

    def latestOffset(self) -> dict:
        """One past the last record of every part; never before the start asked for."""
        system, _ = files.FileSystem.from_uri(self.path)
        ends = dict(self.starting)
        for key, segments in self._segments().items():
            last = dataset.dataset(segments[-1][1], schema=STORED, filesystem=system, format="parquet")
            groups = [group for piece in last.get_fragments() for group in piece.row_groups]
            ends[key] = max(ends.get(key, 0), *(group.statistics["pos"]["max"] + 1 for group in groups))
        return ends

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        pieces = []
        for key, segments in self._segments().items():
            topic, part = key.rsplit("/", 1)
            low, high = start.get(key, self.starting.get(key, 0)), end.get(key, 0)
            for (first, folder), after in zip(segments, [*segments[1:], (high, "")]):
                if max(low, first) < min(high, after[0]):
                    pieces.append(Segment(folder, topic, int(part), max(low, first), min(high, after[0])))
        return pieces

    def read(self, partition: Segment) -> Iterator[pa.RecordBatch]:
        system, _ = files.FileSystem.from_uri(self.path)
        stored = dataset.dataset(partition.folder, schema=STORED, filesystem=system, format="parquet")
        pos = dataset.field("pos")
        for batch in stored.to_batches(filter=(pos >= partition.start) & (pos < partition.end)):
            same = [pa.array([partition.topic] * len(batch), pa.string()), pa.array([partition.part] * len(batch), pa.int32())]
            yield pa.RecordBatch.from_arrays([*same, *batch.columns], COLUMNS)


def _unescaped(name: str) -> str:
    """A folder's value without the escapes that Spark writes for special characters."""
    return unquote(name)


def stored_messages(spark: SparkSession, path: str, starting: dict[str, int] | None = None) -> DataFrame:
    """The log at ``path`` as a stream of records."""
    spark.dataSource.register(MessageLog)
    reader = spark.readStream.format("message_log").option("path", full_address(spark, path))
    return reader.option("startingOffsets", json.dumps(starting or {})).load()


def replay_messages(
    spark: SparkSession,
    log_path: str,
    starting: dict[str, int],
    output_path: str,
    checkpoint: str,
    processing_time: str | None = None,
):
    """Write the records from the given offsets on to a Parquet table, each exactly once.

    The offsets hold for a new checkpoint; a restarted replay goes on where it stopped.
    """
    for part, first in starting.items():
        print(f"{part} starts at {first}")
    writer = stored_messages(spark, log_path, starting).writeStream.format("parquet").outputMode("append")
    return run_until_caught_up(writer.option("path", output_path).option("checkpointLocation", checkpoint), processing_time)
