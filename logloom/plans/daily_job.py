"""The daily user-activity job over warehouse tables, safe to rerun.

Four tables, all partitioned by day except the history, which is partitioned by
the day a user first appeared:

* ``web_log``: the loaded click lines of each day;
* ``user_active_day``: each user's last visit of the day;
* ``user_new_day``: the active rows of users not seen on an earlier day;
* ``user_history``: every known uid with its first day.

Running a day overwrites that day's partitions only, and the new-user check
reads only the history of *earlier* days, so running a day twice gives the same
tables as running it once.  :meth:`ActivityWarehouse.backfill` processes many
days in one pass and gives the same rows as running them one by one in order.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.plans.activity import LOG_COLUMNS, daily_active, load_weblog, new_users, user_history
from logloom.session import checkpointed
from logloom.sources.warehouse import (
    create_database,
    create_table,
    overwrite_partition,
    overwrite_partitions,
)

LOG_SCHEMA = [("ip", "string"), ("uid", "string"), ("access_time", "string"), ("url", "string"), ("day", "string")]
HISTORY_SCHEMA = [("uid", "string"), ("first_day", "string")]
DATA_COLUMNS = ["ip", "uid", "access_time", "url"]
# Users not seen for longer are deleted by a purge.
KEPT_DAYS = 14


class ActivityWarehouse:
    """The four activity tables of one database at one storage location."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.db = database
        self.location = location
        self.web_log = f"{database}.web_log"
        self.active = f"{database}.user_active_day"
        self.new = f"{database}.user_new_day"
        self.history = f"{database}.user_history"

    def create(self) -> ActivityWarehouse:
        create_database(self.spark, self.db, self.location)
        for table in (self.web_log, self.active, self.new):
            name = table.split(".")[1]
            create_table(self.spark, table, LOG_SCHEMA, os.path.join(self.location, name), "day")
        create_table(
            self.spark, self.history, HISTORY_SCHEMA, os.path.join(self.location, "user_history"), "first_day"
        )
        return self

    def _view(self, step: str) -> str:
        return f"_{self.db}_{step}_{uuid.uuid4().hex[:8]}"

    # One day at a time -------------------------------------------------

    def load_day(self, lines: DataFrame, day: str) -> None:
        """Load the day's raw lines into its ``web_log`` partition (input left in place)."""
        rows = load_weblog(lines.where(F.col("day") == day)).select(*DATA_COLUMNS)
        overwrite_partition(rows, self.web_log, "day", day, self._view("load"))

    def active_day(self, day: str) -> None:
        log = self.spark.table(self.web_log).where(F.col("day") == day)
        rows = daily_active(log).select(*DATA_COLUMNS)
        overwrite_partition(rows, self.active, "day", day, self._view("active"))

    def new_day(self, day: str) -> None:
        active = self.spark.table(self.active).where(F.col("day") == day)
        known = self.spark.table(self.history).where(F.col("first_day") < day).select("uid")
        rows = active.join(known, "uid", "left_anti").select(*DATA_COLUMNS)
        overwrite_partition(rows, self.new, "day", day, self._view("new"))

    def history_day(self, day: str) -> None:
        fresh = (
            self.spark.table(self.new)
            .where((F.col("day") == day) & F.col("uid").isNotNull())
            .select("uid")
            .distinct()
        )
        overwrite_partition(fresh, self.history, "first_day", day, self._view("history"))

    def run_day(self, lines: DataFrame, day: str) -> DataFrame:
        """The whole job for ``day``; earlier days must already be processed."""
        self.load_day(lines, day)
        self.active_day(day)
        self.new_day(day)
        self.history_day(day)
        return self.new_rows(day)

    # Many days in one pass ---------------------------------------------

    STEPS = ("log", "active", "new", "history")

    def backfill(self, lines: DataFrame, before: str | None = None, through: str = "history") -> None:
        """Process every day (or every day before ``before``) in one pass per table.

        ``through`` stops after the named table (``log``, ``active``, ``new`` or
        ``history``) when the later ones are not needed.
        """
        last = self.STEPS.index(through)
        if before is not None:
            lines = lines.where(F.col("day") < before)
        overwrite_partitions(load_weblog(lines).select(*LOG_COLUMNS), self.web_log, "day")
        if last < 1:
            return
        log = self.spark.table(self.web_log)
        if before is not None:
            log = log.where(F.col("day") < before)
        overwrite_partitions(daily_active(log), self.active, "day")
        if last < 2:
            return
        active = self.spark.table(self.active)
        if before is not None:
            active = active.where(F.col("day") < before)
        overwrite_partitions(new_users(active), self.new, "day", stale=self._known(self.new, "day", before))
        if last < 3:
            return
        fresh = self.spark.table(self.new)
        if before is not None:
            fresh = fresh.where(F.col("day") < before)
        known = self._known(self.history, "first_day", before)
        overwrite_partitions(user_history(fresh), self.history, "first_day", stale=known)

    def _known(self, table: str, column: str, before: str | None) -> DataFrame:
        """The partitions that ``table`` had so far, up to ``before``."""
        names = [r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]
        names = [(n,) for n in names if before is None or n < before]
        return self.spark.createDataFrame(names, f"{column} string")

    # Data retention ----------------------------------------------------

    def purge_inactive(self, days: int = KEPT_DAYS) -> DataFrame:
        """Delete users not seen in the last ``days`` days before the latest one from all tables.

        Returns the rows ``removed`` and ``kept`` per table.  Who is inactive is read from the
        log, which is therefore purged last: a run that stopped half-way finds the same users
        again, and running it once more completes the tables.
        """
        log = self.spark.table(self.web_log)
        latest = F.lit(log.agg(F.max("day")).first()[0]).cast("date")
        seen = log.where("uid IS NOT NULL").groupBy("uid").agg(F.max("day").cast("date").alias("last"))
        inactive = checkpointed(seen.where(F.date_diff(latest, "last") > days).select("uid"))
        tables = [("history", self.history, "first_day"), ("new_day", self.new, "day"), ("active_day", self.active, "day")]
        counts = [(name, *self._delete(table, part, inactive)) for name, table, part in [*tables, ("web_log", self.web_log, "day")]]
        return self.spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")

    def _delete(self, table: str, part: str, users: DataFrame) -> tuple[int, int]:
        """Delete the users' rows, writing only partitions that hold some; returns rows deleted and left."""
        rows = self.spark.table(table)
        found = rows.join(users, "uid", "left_semi").groupBy(part).count().collect()  # one row per partition
        if found:
            touched = rows.where(F.col(part).isin([r[0] for r in found]))
            left = checkpointed(touched.join(users, "uid", "left_anti").select(*rows.columns))
            stale = self.spark.createDataFrame([(r[0],) for r in found], f"{part} string")
            overwrite_partitions(left, table, part, stale=stale)
        return sum(r["count"] for r in found), self.spark.table(table).count()

    # Reading back ------------------------------------------------------

    def log_rows(self) -> DataFrame:
        return self.spark.table(self.web_log).select(*LOG_COLUMNS)

    def active_rows(self) -> DataFrame:
        return self.spark.table(self.active).select(*LOG_COLUMNS)

    def new_rows(self, day: str | None = None) -> DataFrame:
        rows = self.spark.table(self.new)
        if day is not None:
            rows = rows.where(F.col("day") == day)
        return rows.select(*LOG_COLUMNS)

    def history_rows(self) -> DataFrame:
        return self.spark.table(self.history).select("uid", "first_day")


def fresh_warehouse(spark: SparkSession, location: str) -> ActivityWarehouse:
    """A new, empty warehouse in its own database at ``location``."""
    return ActivityWarehouse(spark, f"activity_{uuid.uuid4().hex[:10]}", location).create()
