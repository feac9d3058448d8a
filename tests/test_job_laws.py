"""Jobs whose results SQL cannot pin down, checked against the laws they promise."""

import math
import os

import pytest
from pyspark.sql import functions as F

from logloom import jobs
from logloom.plans import activity, traffic, words
from logloom.plans.daily_job import fresh_warehouse
from logloom.session import fresh_dir
from logloom.sources.tables import read_table
from tests.oracle import duck

FOLDERS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_rows_size_subset_and_repeatability(spark, request, folder):
    base = request.getfixturevalue(folder)
    n = read_table(spark, base, "access_lines").count()
    first = sorted(tuple(r) for r in jobs.sample_rows(spark, base).collect())
    again = sorted(tuple(r) for r in jobs.sample_rows(spark, base).collect())
    assert first == again
    assert abs(len(first) - 0.3 * n) <= 5 * math.sqrt(0.21 * n) + 1
    everything = {tuple(r) for r in read_table(spark, base, "access_lines").collect()}
    assert set(first) <= everything and len(set(first)) == len(first)


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimates_within_stated_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact_traffic = {r.province: r.cnts for r in jobs.province_traffic(spark, base).collect()}
    sampled = {r.province: r.est_cnts for r in jobs.sampled_province_traffic(spark, base).collect()}
    for p, n in exact_traffic.items():
        assert abs(sampled.get(p, 0) - n) <= 10 + 15 * math.sqrt(n)
    exact_ips = {r.province: r.ips for r in jobs.province_distinct_ips(spark, base).collect()}
    approx_ips = {r.province: r.approx_ips for r in jobs.approx_distinct_ips_per_province(spark, base).collect()}
    assert set(approx_ips) == set(exact_ips)
    for p, n in exact_ips.items():
        assert abs(approx_ips[p] - n) <= max(1, round(0.05 * n))
    con = duck(base)
    exact_words = con.execute(
        "SELECT count(DISTINCT w) FROM (SELECT unnest(CASE WHEN value = '' THEN [''] "
        "WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS w "
        "FROM (SELECT DISTINCT ON (topic, part, pos) value FROM word_records))"
    ).fetchall()[0][0]
    approx_words = jobs.approx_distinct_words(spark, base).first()[0]
    assert abs(approx_words - exact_words) <= 0.02 * exact_words


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_words_finds_heavy_hitters(spark, request, folder):
    base = request.getfixturevalue(folder)
    counts = {r.word: r.cnts for r in words.word_counts(read_table(spark, base, "word_records")).collect()}
    n = sum(counts.values())
    est = {r.word: r.est_cnts for r in jobs.approx_top_words(spark, base).collect()}
    for w, c in counts.items():
        if c >= 0.01 * n:
            assert w in est
        if c < 0.009 * n:
            assert w not in est
    for w, e in est.items():
        assert abs(e - counts[w]) <= 0.001 * n


def test_one_partition_per_subject_laws(spark, small_dir):
    rows = jobs.one_partition_per_subject(spark, small_dir).collect()
    by_subject = {}
    for r in rows:
        by_subject.setdefault(r.subject, set()).add(r.part_id)
    assert all(len(v) == 1 for v in by_subject.values())
    assert sorted(next(iter(v)) for v in by_subject.values()) == list(range(len(by_subject)))


def test_ranked_lists_hold_every_pair(spark, small_dir):
    counts = sorted(tuple(r) for r in jobs.subject_teacher_counts(spark, small_dir).collect())
    lists = jobs.teacher_ranked_lists(spark, small_dir).collect()
    flat = sorted((r.subject, e.teacher, e.cnts) for r in lists for e in r.teachers)
    assert flat == counts
    for r in lists:
        keys = [(-e.cnts, e.teacher) for e in r.teachers]
        assert keys == sorted(keys)


def test_rules_do_not_overlap_in_given_tables(spark, small_dir):
    assert jobs.overlapping_ip_rules(spark, small_dir).count() == 0


def test_province_function_counts_equal_traffic(spark, small_dir):
    via_function = {r.province: r["count"] for r in jobs.ip_province_function(spark, small_dir).groupBy("province").count().collect()}
    assert via_function == {r.province: r.cnts for r in jobs.province_traffic(spark, small_dir).collect()}


def test_day_by_day_equals_backfill_and_rerun_is_stable(spark, odd_dir):
    lines = read_table(spark, odd_dir, "weblog_lines")
    days = sorted(r.day for r in lines.select("day").distinct().collect())[:5]
    subset = lines.where(F.col("day").isin(days))
    stepwise = fresh_warehouse(spark, fresh_dir(spark, "stepwise"))
    for d in days:
        stepwise.run_day(subset, d)
    rerun_before = sorted(tuple(r) for r in stepwise.history_rows().collect())
    stepwise.run_day(subset, days[2])
    bulk = fresh_warehouse(spark, fresh_dir(spark, "bulk"))
    bulk.backfill(subset)
    for read in ("log_rows", "active_rows", "new_rows", "history_rows"):
        a = sorted(map(tuple, getattr(stepwise, read)().collect()), key=repr)
        b = sorted(map(tuple, getattr(bulk, read)().collect()), key=repr)
        assert a == b, read
    assert sorted(tuple(r) for r in stepwise.history_rows().collect()) == rerun_before
    expected_new = sorted(map(tuple, activity.new_users(activity.daily_active(activity.load_weblog(subset))).collect()), key=repr)
    assert sorted(map(tuple, stepwise.new_rows().collect()), key=repr) == expected_new


def test_overlapping_rules_fail_the_lookup(spark, small_dir):
    from logloom.operators.range_join import OverlappingRangesError

    # Made-up rule lines: two distinct rules sharing the address 150.
    rules = spark.createDataFrame(
        [(1, "a|b|100|200|x|y|P1"), (2, "a|b|150|300|x|y|P2")], "rule_no long, value string"
    )
    with pytest.raises(OverlappingRangesError):
        traffic.province_traffic(read_table(spark, small_dir, "access_lines"), rules).collect()


def test_partition_counts_add_up_to_the_log(spark, small_dir):
    counts = jobs.partition_ip_counts(spark, small_dir).collect()
    per_ip = {}
    for r in counts:
        assert r.pair_key == f"{'null' if r.ip is None else r.ip} {r.part_id}"
        per_ip[r.ip] = per_ip.get(r.ip, 0) + r.cnts
    assert per_ip == {r.ip: r.cnts for r in jobs.requests_per_ip(spark, small_dir).collect()}
    assert len({(r.part_id, r.ip) for r in counts}) == len(counts)
