"""User activity from the daily click log: active users, new users and history.

Each row of the raw log is one line of a day's file, ``ip,uid,access_time,url``,
loaded the way Hive reads delimited text: no quoting, missing fields are NULL,
extra fields are dropped, a field that is exactly ``\\N`` is NULL, empty stays
empty and nothing is trimmed.  ``day`` is the day of the file, so a late line
belongs to the day it arrived in.

A user's *daily active* row is their last visit of the day: the greatest
``access_time`` as text (NULL last), ties broken by ``ip`` then ``url`` ascending
(NULL last).  Each task keeps only its first row per user and day before the
shuffle, so the crawler that owns a tenth of the log never lands whole in one
task.  A daily active row is *new* when its uid has no active row on an earlier
day; a NULL uid never matches anything, so its row is new every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import field, hive_null, is_ascii_digits, split_all
from logloom.operators.ranking import top_n_per_group

LOG_COLUMNS = ["ip", "uid", "access_time", "url", "day"]
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def load_weblog(lines: DataFrame) -> DataFrame:
    """Raw ``(day, value)`` lines as typed log rows, Hive text conventions."""
    f = split_all("value", ",")
    return lines.select(
        hive_null(field(f, 0)).alias("ip"),
        hive_null(field(f, 1)).alias("uid"),
        hive_null(field(f, 2)).alias("access_time"),
        hive_null(field(f, 3)).alias("url"),
        F.col("day"),
    )


def daily_active(log: DataFrame) -> DataFrame:
    """One row per (day, uid): the user's last visit of the day."""
    last_visit = [F.desc_nulls_last("access_time"), F.asc_nulls_last("ip"), F.asc_nulls_last("url")]
    return top_n_per_group(log, ["day", "uid"], last_visit, 1).select(*LOG_COLUMNS)


def flag_new(active: DataFrame) -> DataFrame:
    """Daily active rows with ``is_new``: no active row of the uid on an earlier day.

    A uid has at most one active row per day, so the window groups stay small.
    """
    first_day = F.min("day").over(Window.partitionBy("uid"))
    return active.withColumn("is_new", F.col("uid").isNull() | (F.col("day") == first_day))


def new_users(active: DataFrame) -> DataFrame:
    """The new rows of every day."""
    return flag_new(active).where("is_new").select(*LOG_COLUMNS)


def user_history(active: DataFrame) -> DataFrame:
    """Every non-NULL uid with the day it first appeared."""
    return active.where(F.col("uid").isNotNull()).groupBy("uid").agg(F.min("day").alias("first_day"))


def daily_user_counts(log: DataFrame) -> DataFrame:
    """Per day: active users, new users and returning users."""
    flagged = flag_new(daily_active(log))
    counts = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_users"),
    )
    return counts.withColumn("returning", F.col("active") - F.col("new_users"))


def next_day_retention(log: DataFrame) -> DataFrame:
    """Of each day's new (non-NULL) users, how many are active the next calendar day."""
    flagged = flag_new(daily_active(log)).select("day", "uid", "is_new").persist()
    fresh = flagged.where(F.col("is_new") & F.col("uid").isNotNull()).select("day", "uid")
    came_back = flagged.where(F.col("uid").isNotNull()).select(
        "uid",
        F.date_format(F.date_sub(F.to_date("day"), 1), "yyyy-MM-dd").alias("day"),
        F.lit(1).alias("back"),
    )
    per_day = (
        fresh.join(came_back, ["day", "uid"], "left")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_users"), F.count("back").alias("retained"))
    )
    days = log.select("day").distinct()
    # One row per loaded day: a tiny table, so the unpartitioned window is cheap.
    days = days.withColumn("_last", F.max("day").over(Window.partitionBy())).where(F.col("day") < F.col("_last"))
    out = days.select("day").join(per_day, "day", "left").select(
        "day",
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
    )
    return out.withColumn(
        "rate", F.when(F.col("new_users") > 0, F.col("retained") / F.col("new_users"))
    )


def user_activity_span(log: DataFrame) -> DataFrame:
    """Per non-NULL uid: first and last day, active days and log lines."""
    return (
        log.where(F.col("uid").isNotNull())
        .groupBy("uid")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("active_days"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def late_weblog_rows(log: DataFrame) -> DataFrame:
    """Rows whose access date differs from the day of the file they arrived in."""
    access_day = F.replace(F.substring("access_time", 1, 10), F.lit("/"), F.lit("-"))
    return (
        log.withColumn("access_day", access_day)
        .where((F.length("access_time") >= 10) & (F.col("access_day") != F.col("day")))
    )


def weblog_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that do not fit the four-field layout, with the first failing check."""
    f = split_all("value", ",")
    uid, t, url = field(f, 1), field(f, 2), field(f, 3)
    reason = (
        F.when(F.size(f) != 4, F.lit("fields"))
        .when((uid == "") | (uid == "\\N"), F.lit("uid"))
        .when(~t.rlike(TIME_PATTERN), F.lit("time"))
        .when((url == "") | (url == "\\N"), F.lit("url"))
    )
    return lines.select("day", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def weblog_duplicate_lines(lines: DataFrame) -> DataFrame:
    """(day, line) pairs occurring more than once in that day's file."""
    return (
        lines.groupBy("day", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def top_urls_per_day(log: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most requested paths (URL without query string) of each day."""
    counts = (
        log.where(F.col("url").isNotNull())
        .select("day", F.substring_index("url", "?", 1).alias("path"))
        .groupBy("day", "path")
        .agg(F.count(F.lit(1)).alias("cnts"))
    )
    ranked = top_n_per_group(counts, ["day"], [F.col("cnts").desc(), F.col("path")], n)
    return ranked.select("day", "path", "cnts", "rk")


def weblog_hourly_traffic(log: DataFrame) -> DataFrame:
    """Lines and distinct users per file day and hour of access."""
    hour_text = F.substring("access_time", 12, 2)
    ok = (F.length("access_time") >= 13) & is_ascii_digits(hour_text)
    return (
        log.where(ok)
        .withColumn("hour", hour_text.cast("int"))
        .groupBy("day", "hour")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("uid").alias("users"))
    )
