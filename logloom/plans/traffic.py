"""Traffic by region: label each access line's address with a province and count.

The province of an address is the label of the rule range that contains it
(bounds inclusive), or ``未知`` when none does.  Labels come from the bucketed
range join, never from a nested loop; the rule table is broadcast when its size
is proven small.  Counts are aggregated partially on the map side, so the hot
address that owns a tenth of the log costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.format import tuple_text
from logloom.operators.layout import map_partitions_with_index
from logloom.operators.range_join import overlapping_pairs, range_join, range_lookup
from logloom.operators.range_union import merge_ranges
from logloom.operators.ranking import top_n, top_n_per_group
from logloom.operators.udfs import register_range_lookup
from logloom.plans.access import (
    UNKNOWN_PROVINCE,
    access_points,
    parse_access_ips,
    parse_ip_rules,
    rule_ranges,
)
from logloom.session import checkpointed
from logloom.sources.sinks import write_sorted_lines
from logloom.sources.tables import read_text_lines

# Relative standard error of the distinct-address sketch (5 sigma inside 5 %).
DISTINCT_IPS_RSD = 0.01
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def labelled_lines(
    access_lines: DataFrame,
    rule_lines: DataFrame,
    keep: tuple[str, ...] = (),
    check_disjoint: bool = True,
) -> DataFrame:
    """Well-formed access lines with exactly one province each."""
    points = access_points(access_lines, keep)
    return range_lookup(
        points,
        rule_ranges(rule_lines),
        "ip_num",
        "ip_start",
        "ip_end",
        "province",
        UNKNOWN_PROVINCE,
        check_disjoint=check_disjoint,
    )


def province_traffic(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Requests per province, ``未知`` included; overlapping distinct rules are an error."""
    labelled = labelled_lines(access_lines, rule_lines)
    return labelled.groupBy("province").agg(F.count(F.lit(1)).alias("cnts"))


def write_province_traffic(traffic: DataFrame, path: str) -> None:
    """Write ``(province,cnts)`` lines, busiest first, then by province."""
    write_sorted_lines(
        traffic,
        tuple_text("province", "cnts"),
        [F.col("cnts").desc(), F.col("province")],
        path,
    )


def province_traffic_files(spark: SparkSession, access_path: str, rules_path: str, output_path: str) -> dict:
    """Job entry point over text files: count, write, and report skipped lines."""
    access = read_text_lines(spark, access_path).withColumn("line_id", F.monotonically_increasing_id())
    rules = read_text_lines(spark, rules_path).withColumn("rule_no", F.monotonically_increasing_id())
    traffic = province_traffic(access, rules).persist()
    try:
        write_province_traffic(traffic, output_path)
        counted = traffic.agg(F.sum("cnts")).first()[0] or 0
    finally:
        traffic.unpersist()
    total = access.count()
    return {"lines": total, "counted": counted, "malformed": total - counted}


def province_traffic_join(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Requests per province through a left range join; misses count under NULL."""
    joined = range_join(access_points(access_lines), rule_ranges(rule_lines), "ip_num", "ip_start", "ip_end", "left")
    return joined.groupBy("province").agg(F.count(F.lit(1)).alias("cnts"))


def busiest(traffic: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest provinces, in order, for display."""
    return traffic.orderBy(F.col("cnts").desc(), F.col("province").asc_nulls_last()).limit(n)


def ip_range_matches(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Every well-formed line with each rule containing it; misses once with NULLs."""
    joined = range_join(access_points(access_lines), rule_ranges(rule_lines), "ip_num", "ip_start", "ip_end", "left")
    return joined.select("line_id", "ip_num", "ip_start", "ip_end", "province")


def ip_range_lookup(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """One province per well-formed line; fails on overlapping distinct rules."""
    return labelled_lines(access_lines, rule_lines).select("line_id", "ip_num", "province")


def ip_province_function(spark: SparkSession, access_lines: DataFrame, rule_lines: DataFrame,
                         name: str = "ip2Province") -> DataFrame:
    """Register ``ip2Province`` for SQL text and apply it to every well-formed line."""
    register_range_lookup(spark, rule_ranges(rule_lines), "ip_start", "ip_end", "province", name, UNKNOWN_PROVINCE)
    view = f"_access_points_{name}"
    access_points(access_lines, keep=("ip",)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_id, ip, ip_num, {name}(ip_num) AS province FROM {view}")


def requests_per_ip(access_lines: DataFrame) -> DataFrame:
    """Lines per IP field text, malformed and missing (NULL) values included."""
    return parse_access_ips(access_lines).groupBy("ip").agg(F.count(F.lit(1)).alias("cnts"))


def _count_addresses(index: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lines in batches:
        counts = lines.groupby("ip", dropna=False).size().reset_index(name="cnts")
        yield counts.assign(part_id=index, ip=counts["ip"].astype(object).where(counts["ip"].notna(), None))


def partition_ip_counts(access_lines: DataFrame) -> DataFrame:
    """Lines per address within each partition of the log, to find where a busy address piles up."""
    ips = parse_access_ips(access_lines).select("ip")
    counted = map_partitions_with_index(ips, _count_addresses, "part_id int, ip string, cnts long")
    totals = counted.groupBy("part_id", "ip").agg(F.sum("cnts").alias("cnts"))
    key = F.concat_ws(" ", F.coalesce("ip", F.lit("null")), "part_id")
    return totals.select("part_id", "ip", key.alias("pair_key"), "cnts")


FLOOD_LINES = 2
STRETCH_SCHEMA = "part int, at_edge boolean, first_line_id long, last_line_id long, ip string, lines long"


def _stretches(index: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of one address within a partition.

    Single lines are left out, but for the first and last run, which may go on in other partitions.
    """
    names = ["first_line_id", "last_line_id", "ip", "lines"]
    held, begun = None, False
    for batch in batches:
        if batch.empty:
            continue
        ips = batch["ip"].astype(object).where(batch["ip"].notna(), None)
        run_no = (ips.ne(ips.shift()) & ~(ips.isna() & ips.shift().isna())).cumsum()
        runs = batch.assign(ip=ips).groupby(run_no).agg(
            first_line_id=("line_id", "first"), last_line_id=("line_id", "last"), ip=("ip", "first"), lines=("line_id", "size")
        )
        runs["ip"] = runs["ip"].where(runs["ip"].notna(), None)
        if held is not None and held["ip"].iloc[0] == runs["ip"].iloc[0]:
            runs.iloc[0, 0] = held["first_line_id"].iloc[0]
            runs.iloc[0, 3] += held["lines"].iloc[0]
        elif held is not None:
            runs = pd.concat([held, runs])
        held, done = runs.iloc[-1:], runs.iloc[:-1]
        edge = np.arange(len(done)) == (-1 if begun else 0)
        begun = begun or len(done) > 0
        yield done.assign(part=index, at_edge=edge)[edge | (done["lines"] > 1)][["part", "at_edge", *names]]
    if held is not None:
        yield held.assign(part=index, at_edge=True)[["part", "at_edge", *names]]


def address_floods(access_lines: DataFrame, min_lines: int = FLOOD_LINES) -> DataFrame:
    """Stretches of the log, in the order of line_id, in which one address alone fills ``min_lines`` lines or more.

    A line without an address ends a stretch.  Each partition is gone over once; only
    its first and last stretch, which may go on next door, are looked at together.
    """
    ips = parse_access_ips(access_lines).select("line_id", "ip")
    ordered = ips.repartitionByRange("line_id").sortWithinPartitions("line_id")
    found = checkpointed(map_partitions_with_index(ordered, _stretches, STRETCH_SCHEMA))
    # Two rows for each partition at most.
    in_order = Window.orderBy("first_line_id")
    goes_on = F.col("ip").eqNullSafe(F.lag("ip").over(in_order)) & (F.col("part") != F.lag("part").over(in_order))
    edges = found.where("at_edge").withColumn("new", F.when(goes_on, 0).otherwise(1))
    joined = edges.withColumn("stretch", F.sum("new").over(in_order)).groupBy("stretch").agg(
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
        F.first("ip").alias("ip"),
        F.sum("lines").alias("lines"),
    )
    columns = ["first_line_id", "last_line_id", "ip", "lines"]
    every = found.where("NOT at_edge").select(*columns).union(joined.select(*columns))
    return every.where(F.col("ip").isNotNull() & (F.col("lines") >= min_lines))


def compact_ip_rules(rule_lines: DataFrame) -> DataFrame:
    """The fewest ranges per province that give every address the same provinces as the rules."""
    return merge_ranges(parse_ip_rules(rule_lines), "province", "ip_start", "ip_end")


def top_provinces(access_lines: DataFrame, rule_lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest provinces with their 1-based place."""
    traffic = province_traffic(access_lines, rule_lines)
    return top_n(traffic, [F.col("cnts").desc(), F.col("province")], n).select("pos", "province", "cnts")


def province_traffic_by_day(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Requests per (request day, province)."""
    labelled = labelled_lines(access_lines, rule_lines, keep=("day",))
    return labelled.groupBy("day", "province").agg(F.count(F.lit(1)).alias("cnts"))


def _per_address(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Lines per address, labelled: the join runs once per distinct address."""
    per_ip = access_points(access_lines).groupBy("ip_num").agg(F.count(F.lit(1)).alias("cnts"))
    return range_lookup(per_ip, rule_ranges(rule_lines), "ip_num", "ip_start", "ip_end", "province", UNKNOWN_PROVINCE)


def top_ips_per_province(access_lines: DataFrame, rule_lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most active addresses of each province."""
    ranked = top_n_per_group(
        _per_address(access_lines, rule_lines), ["province"], [F.col("cnts").desc(), F.col("ip_num")], n
    )
    return ranked.select("province", "ip_num", "cnts", "rk")


def province_distinct_ips(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Exact number of distinct addresses per province."""
    return _per_address(access_lines, rule_lines).groupBy("province").agg(F.count(F.lit(1)).alias("ips"))


def approx_distinct_ips_per_province(access_lines: DataFrame, rule_lines: DataFrame,
                                     rsd: float = DISTINCT_IPS_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per province (no distinct shuffle)."""
    labelled = labelled_lines(access_lines, rule_lines)
    return labelled.groupBy("province").agg(F.approx_count_distinct("ip_num", rsd).cast("long").alias("approx_ips"))


def unmatched_ip_counts(access_lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Addresses in no rule range, with their line counts."""
    per_ip = access_points(access_lines).groupBy("ip_num").agg(F.count(F.lit(1)).alias("cnts"))
    return range_join(per_ip, rule_ranges(rule_lines), "ip_num", "ip_start", "ip_end", "left_anti")


def sampled_province_traffic(access_lines: DataFrame, rule_lines: DataFrame,
                             fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Requests per province estimated from a Bernoulli sample of well-formed lines."""
    sampled = access_points(access_lines).sample(False, fraction, seed)
    labelled = range_lookup(sampled, rule_ranges(rule_lines), "ip_num", "ip_start", "ip_end", "province",
                            UNKNOWN_PROVINCE)
    return labelled.groupBy("province").agg((F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("est_cnts"))


def overlapping_ip_rules(rule_lines: DataFrame) -> DataFrame:
    """Pairs of parsed rule lines whose ranges overlap and that are not identical."""
    rules = parse_ip_rules(rule_lines)
    return overlapping_pairs(rules, "rule_no", "ip_start", "ip_end", same=["ip_start", "ip_end", "province"])
