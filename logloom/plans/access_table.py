"""The raw access log as a typed table with one partition per day, and a quarantine for other lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import field, split_all
from logloom.plans.clicks import is_time
from logloom.sources.warehouse import create_table, overwrite_partitions

ACCESS_SCHEMA = [
    ("line_id", "bigint"),
    ("request_time", "string"),
    ("ip", "string"),
    ("host", "string"),
    ("request", "string"),
    ("status", "int"),
    ("bytes", "bigint"),
    ("referer", "string"),
    ("agent", "string"),
    ("day", "string"),
]
FIELDS = 8
# A line that doesn't fit stays as it is, in the partition of its reason.
QUARANTINE_SCHEMA = [("line_id", "bigint"), ("value", "string"), ("reason", "string")]


def typed_access_lines(access_lines: DataFrame) -> DataFrame:
    """The columns of ACCESS_SCHEMA, with line_id, value and why a line doesn't fit (``reason``, else null)."""
    f = split_all("value", "|")
    raw = field(f, 0)
    part = lambda start, size: F.substring(raw, start, size)
    time = F.concat(
        F.concat_ws("-", part(1, 4), part(5, 2), part(7, 2)), F.lit(" "), F.concat_ws(":", part(9, 2), part(11, 2), part(13, 2))
    )
    lines = access_lines.select("line_id", "value", time.alias("request_time"), raw.rlike(r"\A[0-9]{14}\z").alias("digits"))
    number = lambda i, most, kind: F.when(field(f, i).rlike(r"\A[0-9]{1,%d}\z" % most), field(f, i)).cast(kind)
    reason = F.when(F.size(f) < FIELDS, "too few fields").when(~(F.col("digits") & is_time("request_time")), "no time")
    return lines.select(
        "line_id",
        "request_time",
        *(field(f, i).alias(name) for i, name in [(1, "ip"), (2, "host"), (3, "request")]),
        number(4, 9, "int").alias("status"),
        number(5, 18, "bigint").alias("bytes"),
        field(f, 6).alias("referer"),
        field(f, 7).alias("agent"),
        F.substring("request_time", 1, 10).alias("day"),
        "value",
        reason.alias("reason"),
    )


def load_access_log(access_lines: DataFrame, table: str, quarantine: str, location: str) -> None:
    """Write fitting lines to ``table``, by day of the request, and the others unchanged to ``quarantine``.

    A further run with the same lines replaces the days and reasons that it has rows for.
    """
    spark = access_lines.sparkSession
    create_table(spark, table, ACCESS_SCHEMA, f"{location}/access_log", "day")
    create_table(spark, quarantine, QUARANTINE_SCHEMA, f"{location}/quarantine", "reason")
    typed = typed_access_lines(access_lines)
    overwrite_partitions(typed.where("reason IS NULL").select(*(c for c, _ in ACCESS_SCHEMA)), table, "day")
    overwrite_partitions(typed.where("reason IS NOT NULL").select(*(c for c, _ in QUARANTINE_SCHEMA)), quarantine, "reason")
