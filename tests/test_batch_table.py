"""Tables fed by micro-batches: replays, crashes and merges change no result."""

import pytest
from pyspark.sql import functions as F

from logloom.session import fresh_dir
from logloom.streaming.activity import active_table
from logloom.streaming.batch_table import BatchTable
from logloom.streaming.store import BatchLogCounterStore


def _sums(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merges_for_good_and_replays_change_nothing(spark):
    table = BatchTable(fresh_dir(spark, "sums"), "key string, n long", _sums, merge_every=2)
    batches = [[("a", 1)], [("a", 2), (None, 5)], [("b", 7)], [], [("a", 10)], [("b", 1)]]
    assert _rows(table.read(spark)) == []
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "key string, n long")
        table.add(df, batch_id)
        once = {tuple(r) for r in table.read(spark).collect()}
        table.add(df, batch_id)
        assert {tuple(r) for r in table.read(spark).collect()} == once
    assert once == {("a", 13), ("b", 8), (None, 5)}
    assert len(table._folders(spark)) <= 3


def test_interrupted_batch_leaves_stored_rows_and_is_made_up_for(spark):
    # Visits made up for the test.
    schema = "ip string, uid string, access_time string, url string, day string"
    first = [("1.1.1.1", "u", "2025-03-01 08:00:00", "/a", "2025-03-01"), ("1.1.1.1", None, None, "/a", "2025-03-01")]
    later = [("1.1.1.2", "u", "2025-03-01 09:00:00", "/b", "2025-03-01")]
    table = active_table(fresh_dir(spark, "active"))
    table.add(spark.createDataFrame(first, schema), 0)

    fail = F.udf(lambda t: 1 / 0 if t else t, "string")
    with pytest.raises(Exception):
        table.add(spark.createDataFrame(later, schema).withColumn("url", fail("url")), 1)
    assert {r.url for r in table.read(spark).collect()} == {"/a"}

    table.add(spark.createDataFrame(later, schema), 1)
    assert {(r.uid, r.url) for r in table.read(spark).collect()} == {("u", "/b"), (None, "/a")}


def test_counter_store_applies_a_batch_once(spark):
    store = BatchLogCounterStore(fresh_dir(spark, "counters"))
    for batch_id, delta in [(0, 3), (1, 4), (1, 4)]:
        store.apply(spark.createDataFrame([("w", delta)], "key string, delta int"), batch_id)
    assert _rows(store.read(spark)) == [("w", 7)]
