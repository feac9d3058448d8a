"""Keyed state, the stored message log and published tables, over several runs of one query."""

import os
import random

import pandas as pd
from pyspark.sql import functions as F

from logloom.session import fresh_dir
from logloom.streaming import message_log, sources, traffic
from logloom.streaming.batch_table import BatchTable, PublishedTable
from logloom.streaming.keyed_state import fold_by_key


def streaks(lines):
    """Longest run of failures and its first line for each address."""
    best, run = {}, {}
    for line_id, ip, failed in lines:
        start, length = run.get(ip, (line_id, 0))
        run[ip] = (start if length else line_id, length + 1) if failed else (line_id, 0)
        if run[ip][1] > best.get(ip, (0, 0))[0]:
            best[ip] = run[ip][1], run[ip][0]
    return best


def test_streaks_run_on_across_batches():
    rng = random.Random(1)
    for _ in range(200):
        lines = [(3 * i, "a", rng.random() < 0.7) for i in range(rng.randrange(1, 40))]
        state, at = None, 0
        while at < len(lines):
            more = rng.randrange(1, 8)
            part = pd.DataFrame(lines[at : at + more], columns=["line_id", "ip", "failed"])
            state, at = traffic.extend_streaks(part, state), at + more
        assert tuple(map(int, state[2:])) == streaks(lines).get("a", (0, 0))


def test_error_streaks_survive_a_restart(spark):
    rng = random.Random(2)
    lines = [(i, f"10.0.0.{rng.randrange(4)}", rng.random() < 0.8) for i in range(600)]
    root = fresh_dir(spark, "streaks")
    landing, out, checkpoint = (os.path.join(root, name) for name in ("landing", "out", "checkpoint"))
    for part in range(3):
        rows = [(i, f"t|{ip}|h|r|{'503' if failed else '200'}|1") for i, ip, failed in lines[200 * part : 200 * part + 200]]
        rows.append((1000 + part, "t|10.0.0.1"))
        spark.createDataFrame(rows, "line_id long, value string").coalesce(1).write.mode("append").parquet(landing)
        traffic.error_streaks(sources.file_records(spark, landing, "line_id long, value string"), out, checkpoint)
    found = {r.ip: (r.failures, r.first_line_id) for r in traffic.read_error_streaks(spark, out).collect()}
    assert found == streaks(lines)


def test_many_keys_share_few_store_entries(spark):
    schema = "zone long, key string, n long"
    root = fresh_dir(spark, "folded")
    landing, out, checkpoint = (os.path.join(root, name) for name in ("landing", "out", "checkpoint"))
    big = 2**60 + 1
    first = [(f"k{i}", big + i) for i in range(300)] + [(None, 5), ("", 6), ("gone", 1), ("k0", None), ("k0", 3)]
    second = [("k1", 2), ("k1", 1), (None, 7), ("gone", 0)]

    def append(rows, state):
        return None if 0 in rows["n"] else ((state[0] if state else []) + rows["n"],)

    for batch_id, rows in enumerate([first, second]):
        zoned = [(big if key else None, key, n) for key, n in rows]
        spark.createDataFrame(zoned, schema).coalesce(1).write.mode("append").parquet(landing)
        lines = sources.file_records(spark, landing, schema)
        folded = fold_by_key(lines, ["zone", "key"], ["n"], append, "seen array<long>", shards=8)
        writer = folded.writeStream.outputMode("update").foreachBatch(lambda b, i: b.write.parquet(f"{out}/{i}"))
        query = sources.run_until_caught_up(writer.option("checkpointLocation", checkpoint))
        entries = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)
        assert 0 < entries <= 8
    found = [{(r.zone, r.key): r.seen for r in spark.read.parquet(f"{out}/{i}").collect()} for i in range(2)]
    singles = {(big, f"k{i}"): [big + i] for i in range(1, 300)}
    assert found[0] == singles | {(None, None): [5], (None, ""): [6], (big, "gone"): [1], (big, "k0"): [3, big, None]}
    assert found[1] == {(big, "k1"): [big + 1, 1, 2], (None, None): [5, 7]}


def test_message_log_is_read_once_from_given_offsets(spark):
    schema = "topic string, part int, pos long, ts timestamp_ntz, msg_key string, value string"
    rows = spark.range(300).select(
        F.when(F.col("id") % 3 == 0, "a b").otherwise("t=1").alias("topic"),
        (F.col("id") % 2).cast("int").alias("part"),
        (F.col("id") + 1000).alias("pos"),
        F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("string").alias("msg_key"),
        F.concat(F.lit("word "), "id").alias("value"),
    )
    root = fresh_dir(spark, "log")
    log, checkpoint = os.path.join(root, "log"), os.path.join(root, "checkpoint")
    starting = message_log.start_offsets(rows, "1970-01-01 02:00:00")
    assert set(starting.values()) <= set(range(1120, 1126)) and len(starting) == 4
    assert set(message_log.start_offsets(rows, "2000-01-01 00:00:00").values()) <= set(range(1295, 1301))
    for low, high in [(1000, 1100), (1100, 1200), (1200, 1300)]:
        part = rows.where(F.col("pos").between(low, high - 1))
        message_log.write_message_log(part.union(part), log, segment_offsets=50)
        message_log.replay_messages(spark, log, starting, os.path.join(root, "out"), checkpoint)
    found = spark.read.schema(schema).parquet(os.path.join(root, "out")).collect()
    assert sorted(map(str, found)) == sorted(map(str, rows.where("pos >= 1120").collect()))
    everything = message_log.stored_messages(spark, log)
    query = everything.writeStream.format("memory").queryName("everything").option("checkpointLocation", checkpoint + "-2")
    sources.run_until_caught_up(query)
    assert spark.table("everything").count() == 300


def test_published_versions_replace_each_other(spark):
    table = PublishedTable(fresh_dir(spark, "published"), "n long")
    assert table.read(spark).collect() == []
    for batch_id in range(5):
        reader = table.read(spark)
        table.publish(spark.range(batch_id, batch_id + 1).withColumnRenamed("id", "n"), batch_id)
        assert [r.n for r in reader.collect()] == ([batch_id - 1] if batch_id else [])
    assert [r.n for r in table.read(spark).collect()] == [4]
    assert len(os.listdir(table.path)) <= 2


def test_folders_stay_bounded_over_many_batches(spark):
    table = BatchTable(fresh_dir(spark, "many"), "key string, n long", lambda r: r.groupBy("key").agg(F.sum("n").alias("n")), merge_every=3)
    most = 0
    for batch_id in range(24):
        table.add(spark.createDataFrame([("a", 1)], table.schema), batch_id)
        most = max(most, sum(len(os.listdir(os.path.join(table.path, kind))) for kind in os.listdir(table.path)))
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 24)]
    assert most <= 12
