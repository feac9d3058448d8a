"""Course page popularity: which teachers' pages are visited most in each subject.

A visit line is a URL ``http://<subject>.<domain>/<teacher>``.  It is split on
``/`` with trailing empty fields dropped; a line needs at least four fields.  The
subject is field 2 up to its first ``.`` (so a port or an upper-case host stays
part of it), the teacher is field 3 verbatim, query string included.  Every line
counts, repeated text included.

All rankings start from one aggregate of lines per (subject, teacher), which is
partially combined on the map side, so the teacher who draws a sixth of all
lines costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.format import list_text, tuple_text
from logloom.functions.text import field, split_fields
from logloom.operators.layout import partition_per_key
from logloom.operators.ranking import ranked_list, top_n, top_n_distinct_values, top_n_per_group, with_rank
from logloom.sources.sinks import fan_out, read_per_key, write_json_lines, write_per_key

VISIT_MIN_FIELDS = 4
HOST_FIELD = 2
PATH_FIELD = 3


def parse_visit_urls(visit_lines: DataFrame) -> DataFrame:
    """Every line with ``subject``, ``teacher`` and ``valid``; malformed lines flagged.

    ``line_id`` is kept when the input has one (plain text streams do not).  The fields
    are a column of their own, so that a line is not split again wherever they are used.
    """
    kept = [c for c in ("line_id",) if c in visit_lines.columns]
    f = F.col("fields")
    valid = F.coalesce(F.size(f) >= VISIT_MIN_FIELDS, F.lit(False))
    return visit_lines.select(*kept, split_fields("value", "/").alias("fields")).select(
        *kept,
        F.when(valid, F.substring_index(field(f, HOST_FIELD), ".", 1)).alias("subject"),
        F.when(valid, field(f, PATH_FIELD)).alias("teacher"),
        valid.alias("valid"),
    )


def visits(visit_lines: DataFrame) -> DataFrame:
    """Well-formed visits as ``(subject, teacher)``; malformed lines skipped."""
    return parse_visit_urls(visit_lines).where("valid").select("subject", "teacher")


def visit_quarantine(visit_lines: DataFrame) -> DataFrame:
    """Malformed visit lines with their line id, kept aside."""
    well_formed = F.coalesce(F.size(split_fields("value", "/")) >= VISIT_MIN_FIELDS, F.lit(False))
    return visit_lines.where(~well_formed)


def subject_teacher_counts(visit_lines: DataFrame) -> DataFrame:
    """Lines per (subject, teacher)."""
    return visits(visit_lines).groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnts"))


def by_count() -> list:
    """Most visited first, then teacher in code-point order."""
    return [F.col("cnts").desc(), F.col("teacher")]


def top_teachers_per_subject(visit_lines: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` most visited teachers of each subject, ties broken by teacher."""
    ranked = top_n_per_group(subject_teacher_counts(visit_lines), ["subject"], by_count(), n)
    return ranked.select("subject", "teacher", "cnts", "rk")


def top_teachers_job(spark: SparkSession, input_path: str, output_path: str, n: int = 2) -> dict:
    """Entry point over text files: rank once, show it and write JSON lines.

    Returns the number of malformed lines skipped and of rows written.
    """
    lines = spark.read.text(input_path).withColumn("line_id", F.monotonically_increasing_id())
    parsed = parse_visit_urls(lines).persist()
    try:
        malformed = parsed.where(~F.col("valid")).count()
        counts = parsed.where("valid").groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnts"))
        result = top_n_per_group(counts, ["subject"], by_count(), n).select("subject", "teacher", "cnts", "rk")
        shown = []
        fan_out(
            result,
            [
                lambda df: shown.append(df.orderBy("subject", "rk").limit(20).collect()),
                lambda df: write_json_lines(df, output_path),
            ],
        )
    finally:
        parsed.unpersist()
    return {"malformed": malformed, "shown": shown[0] if shown else []}


def teacher_ranked_lists(visit_lines: DataFrame) -> DataFrame:
    """Per subject, all its teachers with counts, most visited first."""
    return ranked_list(subject_teacher_counts(visit_lines), "subject", "teacher", "cnts", "teachers")


def ranked_list_line(ranked: DataFrame) -> DataFrame:
    """Render ``(subject,List((teacher,cnts), ...))`` lines."""
    line = tuple_text(
        "subject", list_text("teachers", lambda e: tuple_text(e["teacher"], e["cnts"]))
    )
    return ranked.select(line.alias("value"))


def write_teacher_ranked_lists(ranked: DataFrame, path: str) -> None:
    """Write one ``(subject,List((teacher,cnts), ...))`` line per subject."""
    ranked_list_line(ranked).write.text(path)


def teacher_positions(visit_lines: DataFrame) -> DataFrame:
    """Every (subject, teacher) with its count and 1-based place in its subject."""
    return with_rank(subject_teacher_counts(visit_lines), ["subject"], by_count(), "pos")


def write_teacher_folders(positions: DataFrame, path: str, fmt: str = "json") -> None:
    """One folder per subject, rows inside in place order; counts computed once."""
    write_per_key(positions, "subject", [F.col("pos")], path, fmt=fmt)


def read_teacher_folders(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """The written counts as a table partitioned by subject."""
    return read_per_key(spark, path, "subject string, teacher string, cnts bigint, pos bigint", "subject", fmt)


def top_teachers_distinct_counts(visit_lines: DataFrame, n: int = 2) -> DataFrame:
    """Per subject, one teacher for each of its ``n`` highest distinct counts."""
    return top_n_distinct_values(subject_teacher_counts(visit_lines), "subject", "teacher", "cnts", n)


def write_distinct_count_lines(top: DataFrame, path: str) -> None:
    """``((subject,teacher),cnts)`` lines, each subject in its own output partition."""
    laid_out = partition_per_key(top, "subject")
    line = tuple_text(tuple_text("subject", "teacher"), "cnts")
    laid_out.sortWithinPartitions("rk").select(line.alias("value")).write.text(path)


def distinct_subjects(visit_lines: DataFrame) -> DataFrame:
    """Distinct subjects of well-formed lines (case-sensitive)."""
    return visits(visit_lines).select("subject").distinct()


def one_partition_per_subject(visit_lines: DataFrame) -> DataFrame:
    """Teacher counts with each subject alone in its own partition, ``part_id`` its index."""
    laid_out = partition_per_key(subject_teacher_counts(visit_lines), "subject")
    return laid_out.select("subject", "teacher", "cnts", F.spark_partition_id().alias("part_id"))


def subject_visit_totals(visit_lines: DataFrame) -> DataFrame:
    """Per subject: visits, distinct teachers and share of all well-formed visits."""
    per_subject = subject_teacher_counts(visit_lines).groupBy("subject").agg(
        F.sum("cnts").alias("visits"), F.count(F.lit(1)).alias("teachers")
    )
    # One row per subject: the total over this small table is cheap.
    total = F.sum("visits").over(Window.partitionBy())
    return per_subject.withColumn("share", F.col("visits") / total)


def top_teachers_overall(visit_lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most visited (subject, teacher) pairs over all subjects."""
    order = [F.col("cnts").desc(), F.col("subject"), F.col("teacher")]
    return top_n(subject_teacher_counts(visit_lines), order, n).select("pos", "subject", "teacher", "cnts")
