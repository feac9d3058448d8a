"""Student reports: averages by group, multi-key sorts and dictionary decoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.format import map_value
from logloom.functions.text import field, is_ascii_digits, split_fields
from logloom.operators.ranking import global_position
from logloom.session import broadcast_if_small

# Label of a region code with no dictionary entry ("unknown").
UNKNOWN_REGION = "未知"

# Dictionary tables are broadcast only up to this many rows.
DICTIONARY_MAX_ROWS = 1_000_000


def average_age_by_sex(spark: SparkSession, students_table: str) -> DataFrame:
    """Average age per stored value of ``sex`` (NULL one group), lowest first."""
    return spark.sql(
        f"SELECT sex, avg(age) AS ageavg FROM {students_table} GROUP BY sex ORDER BY ageavg"
    )


def parse_roster_lines(roster_lines: DataFrame) -> DataFrame:
    """``name age score`` lines typed; invalid lines get NULLs and ``valid = false``."""
    f = split_fields("value", " ")
    age = field(f, 1)
    score = field(f, 2)
    valid = F.coalesce(
        (F.size(f) >= 3)
        & is_ascii_digits(age)
        & is_ascii_digits(score)
        & age.try_cast("int").isNotNull()
        & score.try_cast("int").isNotNull(),
        F.lit(False),
    )
    return roster_lines.select(
        "line_id",
        F.when(valid, field(f, 0)).alias("name"),
        F.when(valid, age.try_cast("int")).alias("age"),
        F.when(valid, score.try_cast("int")).alias("score"),
        valid.alias("valid"),
    )


def sort_students(roster_lines: DataFrame) -> DataFrame:
    """Valid lines by age ascending, score descending, then name and line id; ``pos`` 1-based."""
    valid = parse_roster_lines(roster_lines).where("valid").drop("valid")
    order = [F.col("age").asc(), F.col("score").desc(), F.col("name").asc(), F.col("line_id").asc()]
    return global_position(valid, order, "pos").select("line_id", "name", "age", "score", "pos")


def decode_codes(students: DataFrame, code_names: DataFrame) -> DataFrame:
    """Each student's region code decoded through the dictionary, ``未知`` on a miss."""
    dim = broadcast_if_small(
        code_names.select(F.col("code"), F.col("name").alias("_region")), DICTIONARY_MAX_ROWS
    )
    joined = students.select("student_id", "home_code").join(dim, F.col("home_code") == F.col("code"), "left")
    return joined.select(
        "student_id", "home_code", F.coalesce(F.col("_region"), F.lit(UNKNOWN_REGION)).alias("name")
    )


def students_per_home_code(students: DataFrame, code_names: DataFrame) -> DataFrame:
    """Students per decoded region, unknown codes pooled under ``未知``."""
    return decode_codes(students, code_names).groupBy("name").agg(F.count(F.lit(1)).alias("students"))


def decorate_names(students: DataFrame, params: Mapping[str, str]) -> DataFrame:
    """``<prefix> <name> <suffix>`` for every student, from a small parameter map."""
    prefix = map_value(params, "prefix")
    suffix = map_value(params, "suffix")
    return students.select(
        "student_id", F.concat(prefix, F.lit(" "), F.col("name"), F.lit(" "), suffix).alias("decorated")
    )
