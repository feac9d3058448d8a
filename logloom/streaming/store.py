"""External counter stores fed from micro-batches, replay-safe.

A micro-batch can be delivered again after a failure.  A store therefore records
which batch ids it has applied together with the increments, so applying a batch
twice changes nothing.

* :class:`BatchLogCounterStore` keeps each batch's increments on shared storage
  under its batch id; writing a batch again replaces its own increments, and a
  counter is the sum over batches.  Every executor can reach it.
* :class:`ClientCounterStore` increments counters of an external service with the
  caller's client, opened once per partition.  :class:`RedisCounters` is such a client
  around a Redis connection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logloom.streaming.batch_table import BatchTable


class CounterStore:
    """Adds ``(key, delta)`` rows of one batch to counters, at most once per batch id."""

    def apply(self, increments: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError


def _sums(increments: DataFrame) -> DataFrame:
    return increments.groupBy("key").agg(F.sum("delta").alias("delta"))


class BatchLogCounterStore(CounterStore):
    """Counters kept as per-batch increments in a shared folder, merged from time to time."""

    def __init__(self, path: str):
        self.table = BatchTable(path, "key string, delta long", _sums)

    def apply(self, increments: DataFrame, batch_id: int) -> None:
        self.table.add(increments.select("key", F.col("delta").cast("long")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).withColumnRenamed("delta", "value")


class CounterClient(Protocol):
    """A connection to an external counter service."""

    def add_once(self, batch_id: int, increments: Iterable[tuple[str, int]]) -> None:
        """Add to each key's counter, unless this key has seen ``batch_id`` or a later one.

        The batch id must be stored together with the counter, so that no failure can
        come between them.
        """

    def close(self) -> None: ...


class ClientCounterStore(CounterStore):
    """Counters in an external service, reached by the caller's own client.

    ``connect`` opens a client; it is called once for every partition, in the task.
    Endpoint and credentials stay with the caller.  A batch that fails halfway is
    delivered again: counters that it had reached stay, the others catch up.
    """

    def __init__(self, connect: Callable[[], CounterClient]):
        self.connect = connect

    def apply(self, increments: DataFrame, batch_id: int) -> None:
        connect = self.connect

        def add(rows: Iterator[Row]) -> None:
            first = next(rows, None)
            if first is None:
                return
            client = connect()
            try:
                client.add_once(batch_id, ((row["key"], int(row["delta"])) for row in chain([first], rows)))
            finally:
                client.close()

        increments.select("key", "delta").foreachPartition(add)

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError("read the counters with the service's own client")


# Increment KEYS[1] by ARGV[1] unless this key already saw batch ARGV[2] or a later one.
_INCREMENT_ONCE = """
local last = tonumber(redis.call('HGET', KEYS[2], KEYS[1]) or '-1')
if last < tonumber(ARGV[2]) then
  redis.call('INCRBY', KEYS[1], ARGV[1])
  redis.call('HSET', KEYS[2], KEYS[1], ARGV[2])
  return 1
end
return 0
"""


class RedisCounters:
    """Counters ``<prefix><key>`` through a Redis client; applied batch ids are kept per key in a hash.

    The check and the increment run as one script in the service.
    """

    def __init__(self, client, prefix: str = "", applied_hash: str = "applied_batches", at_once: int = 1000):
        self.client, self.prefix, self.applied_hash, self.at_once = client, prefix, applied_hash, at_once
        self.script = client.register_script(_INCREMENT_ONCE)

    def add_once(self, batch_id: int, increments: Iterable[tuple[str, int]]) -> None:
        increments = iter(increments)
        while some := list(islice(increments, self.at_once)):
            pipe = self.client.pipeline(transaction=False)
            for key, delta in some:
                self.script(keys=[self.prefix + key, self.applied_hash], args=[delta, batch_id], client=pipe)
            pipe.execute()

    def close(self) -> None:
        self.client.close()
