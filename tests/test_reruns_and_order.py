"""Reruns leave other days alone, total orders hold for wide rows, and odd keys survive a round trip."""

import random

from pyspark.sql import functions as F

from logloom.functions.ip import ipv4_to_long
from logloom.operators.ranking import global_position
from logloom.plans import visits
from logloom.plans.daily_job import fresh_warehouse
from logloom.session import fresh_dir


def test_backfilling_one_day_again_leaves_all_tables_unchanged(spark):
    days = ["2025-03-01", "2025-03-02", "2025-03-03"]
    rows = [(d, f"1.1.1.{u},u{u},{d} 10:00:0{i},/p{i}") for n, d in enumerate(days) for u in range(n + 2) for i in range(2)]
    lines = spark.createDataFrame(rows, "day string, value string")
    wh = fresh_warehouse(spark, fresh_dir(spark, "warehouse"))
    tables = lambda: [sorted(map(str, t.collect())) for t in (wh.log_rows(), wh.active_rows(), wh.new_rows(), wh.history_rows())]
    wh.backfill(lines)
    before = tables()
    assert [len(t) for t in before] == [18, 9, 4, 4]
    wh.backfill(lines.where(F.col("day") == days[1]))
    assert tables() == before


def test_day_without_new_users_is_cleared(spark):
    # Made-up log: on the rerun the second day's new user turns out to be a known one.
    first = [("2025-03-01", "ip,a,t,u"), ("2025-03-02", "ip,b,t,u")]
    wh = fresh_warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.backfill(spark.createDataFrame(first, "day string, value string"))
    wh.backfill(spark.createDataFrame([("2025-03-02", "ip,a,t,u")], "day string, value string"))
    assert [r.uid for r in wh.new_rows().collect()] == ["a"]
    assert [tuple(r) for r in wh.history_rows().collect()] == [("a", "2025-03-01")]


def test_places_are_right_with_an_extra_column_and_without_exchange_reuse(spark):
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = spark.range(400_000).select(F.xxhash64("id").alias("a"), F.col("id").cast("string").alias("extra"))
        placed = global_position(df, [F.col("a")])
        pairs = placed.agg(F.count("*"), F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
        assert tuple(pairs) == (400_000, 400_000, 1, 400_000)
        sample = random.Random(3).sample(placed.select("a", "pos").collect(), 2000)
        ordered = sorted(sample, key=lambda r: r.a)
        assert [r.pos for r in ordered] == sorted(r.pos for r in sample)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_long_address_parts(spark):
    texts = ["1.2.3.0000000000000000000004", "1.2.3.99999999999999999999", "9223372036854775807"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    assert [r[0] for r in df.select(ipv4_to_long("ip")).collect()] == [16909060, None, 2**63 - 1]


def test_subject_folders_keep_empty_and_large_subjects(spark):
    urls = ["http:///ann"] + [f"http://big.x.test/t{i}" for i in range(3000)]
    lines = spark.createDataFrame(list(enumerate(urls)), "line_id long, value string")
    positions = visits.teacher_positions(lines)
    out = fresh_dir(spark, "folders") + "/out"
    visits.write_teacher_folders(positions, out)
    back = visits.read_teacher_folders(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, positions.select(*back.columns).collect()))


def test_quarantined_visits_keep_their_line(spark):
    lines = spark.createDataFrame([(1, "http://a.x.test/t"), (2, "nothing"), (3, None)], "line_id long, value string")
    assert sorted(r.line_id for r in visits.visit_quarantine(lines).collect()) == [2, 3]


def test_ranked_list_lines(spark):
    urls = ["http://ui.x.test//"] + ["http://py.x.test/bob"] * 3 + ["http://py.x.test/ann?a=1"] * 3 + ["http://ui.x.test//q"]
    lines = spark.createDataFrame(list(enumerate(urls)), "line_id long, value string")
    out = fresh_dir(spark, "lists") + "/out"
    visits.write_teacher_ranked_lists(visits.teacher_ranked_lists(lines), out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == [
        "(py,List((ann?a=1,3), (bob,3)))",
        "(ui,List((,1)))",
    ]
