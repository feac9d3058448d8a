"""Unions of ranges, work on whole partitions, folders per key and delimited files in place."""

import os
import random
import sqlite3

import pytest
from pyspark.sql import functions as F

from logloom import jobs
from logloom.operators.layout import map_partitions_with_index
from logloom.operators.range_union import merge_ranges
from logloom.plans import students, traffic, visits
from logloom.session import fresh_dir
from logloom.streaming.store import ClientCounterStore


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merged_ranges_hold_the_same_numbers(spark):
    rng = random.Random(4)
    ranges = [(rng.choice(["a", "a", "a", "b", None]), s, s + rng.choice([-1, 0, 1, 5, 40])) for s in (rng.randrange(3000) for _ in range(900))]
    ranges += ranges[:50] + [("a", None, 5), ("c", 7, 7), ("c", 8, 9), ("c", 11, 12)]
    covered = {}
    for key, start, end in ranges:
        covered.setdefault(key, set()).update(range(start, end + 1) if start is not None else [])
    want = []
    for key, numbers in covered.items():
        starts = sorted(n for n in numbers if n - 1 not in numbers)
        want += [(key, a, b) for a, b in zip(starts, sorted(n for n in numbers if n + 1 not in numbers))]
    df = spark.createDataFrame(ranges, "name string, low long, high long")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with _settings(spark, settings):
        assert _rows(merge_ranges(df, "name", "low", "high")) == sorted(want, key=repr)


class _settings:
    def __init__(self, spark, values):
        self.spark, self.values = spark, values

    def __enter__(self):
        self.old = {k: self.spark.conf.get(k) for k in self.values}
        for k, v in self.values.items():
            self.spark.conf.set(k, v)

    def __exit__(self, *_):
        for k, v in self.old.items():
            self.spark.conf.set(k, v)


def test_function_sees_a_whole_partition(spark):
    """A running count carried from batch to batch ends at the partition's size."""

    def count(index, batches):
        seen = 0
        for batch in batches:
            seen += len(batch)
            yield batch.assign(part=index, seen=seen)

    with _settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        df = spark.range(0, 100, 1, 3).withColumn("own", F.spark_partition_id())
        found = map_partitions_with_index(df, count, "id long, own int, part int, seen int").collect()
    assert all(r.own == r.part for r in found)
    assert sorted({r.part: r.seen for r in found}.values()) == [33, 33, 34]


@pytest.mark.parametrize("records_per_batch", ["3", "10000"])
def test_stretches_cross_batches_and_partitions(spark, records_per_batch):
    rng = random.Random(9)
    ips = []
    while len(ips) < 2000:
        ips += [rng.choice(["1.1.1.1", "2.2.2.2", None])] * rng.choice([1, 1, 2, 30])
    ips[500:1400] = ["3.3.3.3"] * 900
    lines = [(10 * i, "t" if ip is None else f"t|{ip}|x") for i, ip in enumerate(ips)]
    want, begin = [], 0
    for i in range(1, len(ips) + 1):
        if i == len(ips) or ips[i] != ips[begin]:
            if ips[begin] and i - begin >= 2:
                want.append((10 * begin, 10 * (i - 1), ips[begin], i - begin))
            begin = i
    rng.shuffle(lines)
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": records_per_batch, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with _settings(spark, settings):
        found = traffic.address_floods(spark.createDataFrame(lines, "line_id long, value string"))
        assert sorted(map(tuple, found.collect())) == want


def test_subject_folders_are_in_order_and_read_alone(spark):
    """More rows than a sort keeps before it spills; see the session's settings."""
    lines = spark.range(40_000).select("id", F.concat(F.lit("http://big.x.test/t"), "id").alias("value"))
    more = spark.createDataFrame([(1, "http://ui.x.test/ann"), (2, "http:///bob")], "id long, value string")
    positions = visits.teacher_positions(lines.union(more).withColumnRenamed("id", "line_id"))
    out = os.path.join(fresh_dir(spark, "folders"), "out")
    visits.write_teacher_folders(positions, out)
    folders = [f for f in os.listdir(out) if "=" in f]
    assert sorted(folders) == ["subject=__HIVE_DEFAULT_PARTITION__", "subject=big", "subject=ui"]
    for folder in folders:
        for name in sorted(f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".json")):
            places = [r.pos for r in spark.read.json(os.path.join(out, folder, name)).coalesce(1).collect()]
            assert places == sorted(places)
    back = visits.read_teacher_folders(spark, out)
    assert {os.path.dirname(f).rpartition("/")[2] for f in back.where("subject = 'ui'").select("_metadata.file_path").distinct().toPandas()["file_path"]} == {"subject=ui"}
    assert {r.subject for r in back.select("subject").distinct().collect()} == {"", "big", "ui"}


class FileCounters:
    """Counters in a database file; the first client that reaches the word ``fails`` breaks down."""

    def __init__(self, path, fails):
        self.path, self.fails = path, fails
        self.db = sqlite3.connect(path, timeout=60, isolation_level=None)

    def add_once(self, batch_id, increments):
        for word, delta in increments:
            if word == self.fails and not os.path.exists(self.path + ".failed"):
                open(self.path + ".failed", "w").close()
                raise ConnectionError("made up for the test")
            self.db.execute(
                "INSERT INTO counters VALUES (?, ?, ?) ON CONFLICT (word) DO UPDATE "
                "SET n = n + excluded.n, batch = excluded.batch WHERE batch < excluded.batch",
                (word, delta, batch_id),
            )

    def close(self):
        self.db.close()


def test_clients_counters_survive_a_failure_halfway(spark):
    path = os.path.join(fresh_dir(spark, "counters"), "counters.db")
    with sqlite3.connect(path) as db:
        db.execute("CREATE TABLE counters (word TEXT PRIMARY KEY, n INT, batch INT)")
    store = ClientCounterStore(lambda: FileCounters(path, "w25"))
    batch = spark.createDataFrame([(f"w{i}", i) for i in range(50)], "key string, delta long").repartition(3)
    store.apply(batch.where("key != 'w25'"), 0)
    with pytest.raises(Exception, match="made up for the test"):
        store.apply(batch, 1)
    store.apply(batch, 1)
    store.apply(batch, 1)
    with sqlite3.connect(path) as db:
        assert dict(db.execute("SELECT word, n FROM counters")) == {f"w{i}": i if i == 25 else 2 * i for i in range(50)}


def test_text_file_jobs_count_malformed_lines(spark, small_dir):
    root = fresh_dir(spark, "texts")
    texts = {"urls": ["http://a.x.test/t"] * 3 + ["http://a.x.test/s", "http://b.x.test/t", "nothing", ""],
             "access": ["t|1.2.3.4|x", "t|1.2.3.5|x", "t|9.9.9.9|x", "t|-|x", "t"], "rules": ["a|b|16909060|16909061|x|y|North", "broken"]}
    for name, lines in texts.items():
        with open(os.path.join(root, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    found = visits.top_teachers_job(spark, os.path.join(root, "urls"), os.path.join(root, "top"), 1)
    assert found["malformed"] == 2 and [tuple(r) for r in found["shown"]] == [("a", "t", 3, 1), ("b", "t", 1, 1)]
    assert spark.read.json(os.path.join(root, "top")).count() == 2
    report = traffic.province_traffic_files(spark, os.path.join(root, "access"), os.path.join(root, "rules"), os.path.join(root, "out"))
    assert report == {"lines": 5, "counted": 3, "malformed": 2}
    assert sorted(r.value for r in spark.read.text(os.path.join(root, "out")).collect()) == ["(North,2)", "(未知,1)"]


def test_partition_tags_name_the_partition(spark):
    from logloom.operators.layout import tag_partition

    df = spark.range(0, 9, 1, 3).select(F.col("id").cast("string").alias("value"))
    assert [r.tagged for r in tag_partition(df).collect()] == [f"regionNo:{i // 3}  value={i}" for i in range(9)]


def test_average_age_is_lowest_first(spark, small_dir):
    ages = [r.ageavg for r in jobs.average_age_by_sex(spark, small_dir).collect() if r.ageavg is not None]
    assert len(ages) > 2 and ages == sorted(ages)
    assert students.sort_students(spark.createDataFrame([(1, "a 22 80"), (2, "b 20 85"), (3, "c 20 95")], "line_id long, value string")).orderBy("pos").first().name == "c"
