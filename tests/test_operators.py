"""Operators against brute-force versions on small rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from logloom.operators.layout import partition_per_key
from logloom.operators.range_join import (
    OverlappingRangesError,
    overlapping_pairs,
    range_join,
    range_lookup,
)
from logloom.operators.ranking import global_position, ranked_list, top_n_distinct_values
from logloom.plans.words import approx_top_words


def _ranges():
    rng = random.Random(7)
    out = [(i, s, s + rng.randrange(0, 5000), f"p{i % 5}") for i, s in enumerate(rng.randrange(0, 1 << 32) for _ in range(60))]
    out += [(100, 0, (1 << 32) - 1, "all"), (101, 5, 4, "empty"), (102, 70000, 70000, "point")]
    return out


def test_range_join_equals_brute_force(spark):
    ranges = _ranges()
    rng = random.Random(3)
    points = [p for _, s, e, _ in ranges for p in (s - 1, s, e, e + 1)] + [rng.randrange(0, 1 << 33) for _ in range(200)] + [None]
    pdf = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "pid long, x long")
    rdf = spark.createDataFrame(ranges, "rid long, lo long, hi long, label string")
    for bits in (None, 20, 28):
        got = sorted((r.pid, r.rid) for r in range_join(pdf, rdf, "x", "lo", "hi", "left", bits=bits).collect())
        want = []
        for i, p in enumerate(points):
            hits = [rid for rid, lo, hi, _ in ranges if p is not None and lo <= p <= hi]
            want += [(i, h) for h in hits] or [(i, None)]
        assert got == sorted(want, key=lambda t: (t[0], -1 if t[1] is None else t[1]))


def test_range_join_never_plans_a_nested_loop(spark):
    pdf = spark.createDataFrame([(1,)], "x long")
    rdf = spark.createDataFrame([(0, 10, "a")], "lo long, hi long, label string")
    plan = range_join(pdf, rdf, "x", "lo", "hi")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "HashJoin" in plan


def test_overlapping_pairs_equal_brute_force(spark):
    ranges = _ranges() + [(200, 10, 20, "a"), (201, 10, 20, "a"), (202, 20, 30, "b")]
    rdf = spark.createDataFrame(ranges, "rid long, lo long, hi long, label string")
    got = sorted(tuple(r) for r in overlapping_pairs(rdf, "rid", "lo", "hi", same=["lo", "hi", "label"]).collect())
    want = sorted(
        (a[0], b[0])
        for a in ranges for b in ranges
        if a[0] < b[0] and a[1] <= a[2] and b[1] <= b[2] and a[1] <= b[2] and b[1] <= a[2] and a[1:] != b[1:]
    )
    assert got == want


def test_lookup_rejects_overlapping_distinct_ranges(spark):
    pdf = spark.createDataFrame([(5,)], "x long")
    bad = spark.createDataFrame([(0, 10, "a"), (10, 20, "b")], "lo long, hi long, label string")
    with pytest.raises(OverlappingRangesError):
        range_lookup(pdf, bad, "x", "lo", "hi", "label", "none")
    same = spark.createDataFrame([(0, 10, "a"), (0, 10, "a"), (11, 20, "b")], "lo long, hi long, label string")
    got = range_lookup(spark.createDataFrame([(10,), (11,), (21,)], "x long"), same, "x", "lo", "hi", "label", "none")
    assert sorted(tuple(r) for r in got.collect()) == [(10, "a"), (11, "b"), (21, "none")]


def test_top_n_distinct_values_collapses_ties(spark):
    df = spark.createDataFrame([("s", "ann", 5), ("s", "bob", 5), ("s", "cy", 3), ("t", "dee", 1)], "g string, item string, n long")
    got = sorted(tuple(r) for r in top_n_distinct_values(df, "g", "item", "n", 2).collect())
    assert got == [("s", "ann", 5, 1), ("s", "cy", 3, 2), ("t", "dee", 1, 1)]


def test_ranked_list_orders_by_count_then_item(spark):
    df = spark.createDataFrame([("s", "b", 2), ("s", "a", 2), ("s", "c", 9)], "g string, item string, n long")
    row = ranked_list(df, "g", "item", "n", "items").first()
    assert [(e["item"], e["n"]) for e in row["items"]] == [("c", 9), ("a", 2), ("b", 2)]


def test_global_position_is_a_total_order(spark):
    rng = random.Random(1)
    rows = [(i, rng.randrange(5), rng.randrange(5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, a long, b long").repartition(7)
    got = [r.id for r in global_position(df, [F.col("a"), F.col("b").desc(), F.col("id")]).orderBy("pos").collect()]
    assert got == [r[0] for r in sorted(rows, key=lambda r: (r[1], -r[2], r[0]))]


def test_partition_per_key_gives_each_key_one_partition(spark):
    rows = [(k, i) for i, k in enumerate(["a", "b", "B", "c", "a", "a", None, "b"])]
    laid = partition_per_key(spark.createDataFrame(rows, "k string, v long").repartition(3), "k")
    tagged = laid.withColumn("pid", F.spark_partition_id()).collect()
    by_key = {}
    for r in tagged:
        by_key.setdefault(r.k, set()).add(r.pid)
    assert all(len(p) == 1 for p in by_key.values())
    ids = sorted(next(iter(p)) for p in by_key.values())
    assert ids == list(range(len(by_key)))
    assert laid.rdd.getNumPartitions() == len(by_key)


def test_approximate_top_words_keep_their_error(spark):
    """Made-up messages of one word each: some just above, some just below one in a hundred."""
    rng = random.Random(5)
    items = ["hot"] * 30_000 + ["warm"] * 1100 + ["cool"] * 850 + [f"w{rng.randrange(40_000)}" for _ in range(68_050)]
    rng.shuffle(items)
    rows = [("t", 0, i, " ".join(items[i : i + 50])) for i in range(0, len(items), 50)]
    records = spark.createDataFrame(rows, "topic string, part int, pos long, value string").repartition(6)
    found = {r.word: r.est_cnts for r in approx_top_words(records).collect()}
    assert set(found) == {"hot", "warm"}
    assert abs(found["hot"] - 30_000) <= 100 and abs(found["warm"] - 1100) <= 100


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_per_group_limits_before_the_shuffle(spark):
    from logloom.operators.ranking import top_n_per_group

    df = spark.createDataFrame([("a", i) for i in range(50)], "g string, n long")
    plan = _plan(top_n_per_group(df, ["g"], [F.col("n").desc()], 2))
    assert "WindowGroupLimit" in plan


def test_first_per_key_is_an_aggregate_not_a_window(spark):
    from logloom.functions.ordering import desc
    from logloom.operators.ranking import first_per_key

    df = spark.createDataFrame([("k", "t1", "x")], "k string, t string, v string")
    plan = _plan(first_per_key(df, ["k"], [desc("t")], ["t", "v"]))
    assert "Window" not in plan and "Aggregate" in plan


def test_traffic_plan_has_no_python_and_no_nested_loop(spark, small_dir):
    from logloom.plans import traffic
    from logloom.sources.tables import read_table

    df = traffic.province_traffic(read_table(spark, small_dir, "access_lines"), read_table(spark, small_dir, "ip_rule_lines"))
    plan = _plan(df)
    assert "NestedLoop" not in plan and "Python" not in plan and "ArrowEval" not in plan
