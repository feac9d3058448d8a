"""Ready-to-run jobs over an input folder of raw tables.

Every function takes a session and the folder holding the raw tables (one
Parquet file per table, see :mod:`logloom.sources.tables`) and returns the
job's result as a DataFrame.  Jobs that maintain tables or write files do so
under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.layout import tag_partition
from logloom.operators.sampling import bernoulli_sample
from logloom.plans import access, access_table, activity, clicks, students, traffic, visits, words
from logloom.plans.daily_job import fresh_warehouse
from logloom.session import fresh_dir
from logloom.sources.tables import numbered_lines, read_table, read_text_lines, table_path
from logloom.sources.warehouse import create_database, create_table

# Parameters of the standard reports.
TOP_TEACHERS = 2
TOP_PROVINCES = 20
SHOWN_ROWS = 20
TOP_ADDRESSES = 3
TOP_PATHS = 3
TOP_WORDS = 20
TOP_PAIRS = 10
SAMPLE_FRACTION = 0.3
SAMPLE_SEED = 105
DECORATION = {"prefix": "hello", "suffix": "welcome"}
RUN_DAY = "2025-03-15"
FUNNEL_PAGES = ["/course/list", "/course/detail", "/cart", "/order/submit"]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# Visits ------------------------------------------------------------------


def parse_visit_urls(spark, base_dir):
    """Every visit line parsed; malformed ones are also written to a quarantine."""
    lines = _t(spark, base_dir, "visit_urls")
    visits.visit_quarantine(lines).write.parquet(os.path.join(fresh_dir(spark, "visit_quarantine"), "lines"))
    return visits.parse_visit_urls(lines)


def subject_teacher_counts(spark, base_dir):
    return visits.subject_teacher_counts(_t(spark, base_dir, "visit_urls"))


def top_teachers_per_subject(spark, base_dir):
    """Two most visited teachers per subject, also written as JSON lines."""
    result = visits.top_teachers_per_subject(_t(spark, base_dir, "visit_urls"), TOP_TEACHERS)
    out = os.path.join(fresh_dir(spark, "top_teachers"), "json")
    visits.write_json_lines(result, out)
    return spark.read.schema("subject string, teacher string, cnts bigint, rk bigint").json(out)


def teacher_ranked_lists(spark, base_dir):
    """Full ranked teacher list per subject, also written as text lines."""
    ranked = visits.teacher_ranked_lists(_t(spark, base_dir, "visit_urls")).persist()
    visits.write_teacher_ranked_lists(ranked, os.path.join(fresh_dir(spark, "ranked_lists"), "text"))
    return ranked


def teacher_ranked_lists_text(spark, base_dir):
    """The text lines written for the ranked lists, as read back from their files."""
    out = os.path.join(fresh_dir(spark, "ranked_lists"), "text")
    visits.write_teacher_ranked_lists(visits.teacher_ranked_lists(_t(spark, base_dir, "visit_urls")), out)
    return read_text_lines(spark, out)


def teacher_counts_per_subject_folders(spark, base_dir):
    """Counts written to one folder per subject, read back as a partitioned table."""
    positions = visits.teacher_positions(_t(spark, base_dir, "visit_urls"))
    out = os.path.join(fresh_dir(spark, "subject_folders"), "by_subject")
    visits.write_teacher_folders(positions, out)
    return visits.read_teacher_folders(spark, out)


def top_teachers_distinct_counts(spark, base_dir):
    result = visits.top_teachers_distinct_counts(_t(spark, base_dir, "visit_urls"), TOP_TEACHERS).persist()
    visits.write_distinct_count_lines(result, os.path.join(fresh_dir(spark, "distinct_counts"), "text"))
    return result


def distinct_subjects(spark, base_dir):
    return visits.distinct_subjects(_t(spark, base_dir, "visit_urls"))


def one_partition_per_subject(spark, base_dir):
    return visits.one_partition_per_subject(_t(spark, base_dir, "visit_urls"))


def subject_visit_totals(spark, base_dir):
    return visits.subject_visit_totals(_t(spark, base_dir, "visit_urls"))


def top_teachers_overall(spark, base_dir):
    return visits.top_teachers_overall(_t(spark, base_dir, "visit_urls"), TOP_PAIRS)


# Traffic by region ---------------------------------------------------------


def _traffic_inputs(spark, base_dir):
    return _t(spark, base_dir, "access_lines"), _t(spark, base_dir, "ip_rule_lines")


def province_traffic(spark, base_dir):
    """Requests per province, also written as sorted ``(province,cnts)`` lines."""
    result = traffic.province_traffic(*_traffic_inputs(spark, base_dir)).persist()
    traffic.write_province_traffic(result, os.path.join(fresh_dir(spark, "province_traffic"), "text"))
    return result


def province_traffic_text(spark, base_dir):
    """The text lines written for the requests per province, in file order."""
    out = os.path.join(fresh_dir(spark, "province_traffic"), "text")
    traffic.write_province_traffic(traffic.province_traffic(*_traffic_inputs(spark, base_dir)), out)
    return numbered_lines(spark, out)


def partition_ip_counts(spark, base_dir):
    return traffic.partition_ip_counts(_t(spark, base_dir, "access_lines"))


def province_traffic_join(spark, base_dir):
    """Requests per province by an outer join; shows the busiest ones."""
    result = traffic.province_traffic_join(*_traffic_inputs(spark, base_dir))
    traffic.busiest(result, TOP_PROVINCES).show(TOP_PROVINCES, truncate=False)
    return result


def ip_province_function(spark, base_dir):
    return traffic.ip_province_function(spark, *_traffic_inputs(spark, base_dir))


def ip_range_lookup(spark, base_dir):
    return traffic.ip_range_lookup(*_traffic_inputs(spark, base_dir))


def ip_range_matches(spark, base_dir):
    return traffic.ip_range_matches(*_traffic_inputs(spark, base_dir))


def parse_ip_rules(spark, base_dir):
    return access.parse_ip_rules(_t(spark, base_dir, "ip_rule_lines"))


def ip_rule_quarantine(spark, base_dir):
    return access.ip_rule_quarantine(_t(spark, base_dir, "ip_rule_lines"))


def parse_access_ips(spark, base_dir):
    return access.parse_access_ips(_t(spark, base_dir, "access_lines"))


def access_line_quarantine(spark, base_dir):
    return access.access_line_quarantine(_t(spark, base_dir, "access_lines"))


def requests_per_ip(spark, base_dir):
    return traffic.requests_per_ip(_t(spark, base_dir, "access_lines"))


def top_provinces_limit(spark, base_dir):
    return traffic.top_provinces(*_traffic_inputs(spark, base_dir), TOP_PROVINCES)


def province_traffic_by_day(spark, base_dir):
    return traffic.province_traffic_by_day(*_traffic_inputs(spark, base_dir))


def top_ips_per_province(spark, base_dir):
    return traffic.top_ips_per_province(*_traffic_inputs(spark, base_dir), TOP_ADDRESSES)


def unmatched_ip_counts(spark, base_dir):
    return traffic.unmatched_ip_counts(*_traffic_inputs(spark, base_dir))


def province_distinct_ips(spark, base_dir):
    return traffic.province_distinct_ips(*_traffic_inputs(spark, base_dir))


def approx_distinct_ips_per_province(spark, base_dir):
    return traffic.approx_distinct_ips_per_province(*_traffic_inputs(spark, base_dir))


def sampled_province_traffic(spark, base_dir):
    return traffic.sampled_province_traffic(*_traffic_inputs(spark, base_dir))


def overlapping_ip_rules(spark, base_dir):
    return traffic.overlapping_ip_rules(_t(spark, base_dir, "ip_rule_lines"))


def compact_ip_rules(spark, base_dir):
    return traffic.compact_ip_rules(_t(spark, base_dir, "ip_rule_lines"))


def address_floods(spark, base_dir):
    return traffic.address_floods(_t(spark, base_dir, "access_lines"))


def sample_rows(spark, base_dir):
    return bernoulli_sample(_t(spark, base_dir, "access_lines"), SAMPLE_FRACTION, SAMPLE_SEED)


def partition_tags(spark, base_dir):
    """Each access line's IP text tagged with the partition that holds it."""
    ips = access.parse_access_ips(_t(spark, base_dir, "access_lines")).select("ip")
    return tag_partition(ips.withColumnRenamed("ip", "value"))


# Students ----------------------------------------------------------------


def average_age_by_sex(spark, base_dir):
    """Reads a catalog table of students, made here over the folder's file."""
    database = f"school_{uuid.uuid4().hex[:10]}"
    create_database(spark, database, fresh_dir(spark, "school"))
    table = f"{database}.students"
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{table_path(base_dir, 'students')}'")
    return students.average_age_by_sex(spark, table)


def sort_students(spark, base_dir):
    """Students in order of age and score; shows the first ones."""
    result = students.sort_students(_t(spark, base_dir, "roster_lines"))
    result.orderBy("pos").show(SHOWN_ROWS, truncate=False)
    return result


def parse_roster_lines(spark, base_dir):
    return students.parse_roster_lines(_t(spark, base_dir, "roster_lines"))


def decode_codes(spark, base_dir):
    return students.decode_codes(_t(spark, base_dir, "students"), _t(spark, base_dir, "code_names"))


def students_per_home_code(spark, base_dir):
    return students.students_per_home_code(_t(spark, base_dir, "students"), _t(spark, base_dir, "code_names"))


def decorate_names(spark, base_dir):
    return students.decorate_names(_t(spark, base_dir, "students"), DECORATION)


# Words -------------------------------------------------------------------


def tokenize_records(spark, base_dir):
    return words.tokenize_records(_t(spark, base_dir, "word_records"))


def top_words(spark, base_dir):
    return words.top_words(_t(spark, base_dir, "word_records"), TOP_WORDS)


def word_counts_per_partition(spark, base_dir):
    return words.word_counts_per_partition(_t(spark, base_dir, "word_records"))


def daily_word_counts(spark, base_dir):
    return words.daily_word_counts(_t(spark, base_dir, "word_records"))


def approx_top_words(spark, base_dir):
    return words.approx_top_words(_t(spark, base_dir, "word_records"))


def approx_distinct_words(spark, base_dir):
    return words.approx_distinct_words(_t(spark, base_dir, "word_records"))


# User activity -------------------------------------------------------------


def _log(spark, base_dir):
    return activity.load_weblog(_t(spark, base_dir, "weblog_lines"))


def load_weblog_days(spark, base_dir):
    """Every day's lines loaded into the day-partitioned log table, read back."""
    wh = fresh_warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.backfill(_t(spark, base_dir, "weblog_lines"), through="log")
    return wh.log_rows()


def daily_active_users(spark, base_dir):
    """Last visit per user and day, kept in the day-partitioned active-user table."""
    wh = fresh_warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.backfill(_t(spark, base_dir, "weblog_lines"), through="active")
    return wh.active_rows()


def daily_new_users(spark, base_dir):
    """New users of every day, kept in the day-partitioned new-user table."""
    wh = fresh_warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.backfill(_t(spark, base_dir, "weblog_lines"), through="new")
    return wh.new_rows()


def user_history(spark, base_dir):
    """All-time known users with their first day, from the history table."""
    wh = fresh_warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.backfill(_t(spark, base_dir, "weblog_lines"))
    return wh.history_rows()


def user_activity_day_run(spark, base_dir, day: str = RUN_DAY):
    """The daily job for one day after the earlier days, run twice to show it is rerunnable."""
    lines = _t(spark, base_dir, "weblog_lines")
    wh = fresh_warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.backfill(lines, before=day)
    wh.run_day(lines, day)
    return wh.run_day(lines, day)


def daily_user_counts(spark, base_dir):
    return activity.daily_user_counts(_log(spark, base_dir))


def next_day_retention(spark, base_dir):
    return activity.next_day_retention(_log(spark, base_dir))


def user_activity_span(spark, base_dir):
    return activity.user_activity_span(_log(spark, base_dir))


def late_weblog_rows(spark, base_dir):
    return activity.late_weblog_rows(_log(spark, base_dir))


def weblog_quarantine(spark, base_dir):
    return activity.weblog_quarantine(_t(spark, base_dir, "weblog_lines"))


def weblog_duplicate_lines(spark, base_dir):
    return activity.weblog_duplicate_lines(_t(spark, base_dir, "weblog_lines"))


def top_urls_per_day(spark, base_dir):
    return activity.top_urls_per_day(_log(spark, base_dir), TOP_PATHS)


def weblog_hourly_traffic(spark, base_dir):
    return activity.weblog_hourly_traffic(_log(spark, base_dir))


def user_sessions(spark, base_dir):
    return clicks.user_sessions(_t(spark, base_dir, "weblog_lines"))


def peak_concurrent_visits(spark, base_dir):
    return clicks.peak_concurrent_visits(_t(spark, base_dir, "weblog_lines"))


def conversion_funnel(spark, base_dir):
    return clicks.conversion_funnel(_t(spark, base_dir, "weblog_lines"), FUNNEL_PAGES)


def weekly_active_users(spark, base_dir):
    return clicks.weekly_active_users(_t(spark, base_dir, "weblog_lines"))


def access_log_table(spark, base_dir):
    """The typed access log as read from its table, loaded twice to show that it may be."""
    location = fresh_dir(spark, "access_log")
    database = f"access_{uuid.uuid4().hex[:10]}"
    create_database(spark, database, location)
    for _ in range(2):
        access_table.load_access_log(_t(spark, base_dir, "access_lines"), f"{database}.access_log", f"{database}.quarantine", location)
    return spark.table(f"{database}.access_log").select(*(c for c, _ in access_table.ACCESS_SCHEMA))


def page_flow(spark, base_dir):
    return clicks.page_flow(_t(spark, base_dir, "weblog_lines"))


def daily_users_by_province(spark, base_dir):
    return clicks.daily_users_by_province(_t(spark, base_dir, "weblog_lines"), _t(spark, base_dir, "ip_rule_lines"))


def weblog_by_access_day(spark, base_dir):
    """The log table written anew by day of access, beside the one loaded by file."""
    location = fresh_dir(spark, "warehouse")
    wh = fresh_warehouse(spark, location)
    wh.backfill(_t(spark, base_dir, "weblog_lines"), through="log")
    table = f"{wh.db}.web_log_by_access"
    clicks.rebuild_by_access_day(wh.log_rows(), wh.web_log, table, os.path.join(location, "web_log_by_access"))
    return spark.table(table).select(*activity.LOG_COLUMNS)


def weblog_load_audit(spark, base_dir):
    """The audit table after the days before RUN_DAY, and then all days, were gone over."""
    location = fresh_dir(spark, "warehouse")
    table = f"{fresh_warehouse(spark, location).db}.load_audit"
    create_table(spark, table, clicks.AUDIT_SCHEMA, os.path.join(location, "load_audit"))
    lines = _t(spark, base_dir, "weblog_lines")
    clicks.append_load_audit(lines.where(lines["day"] < RUN_DAY), table)
    clicks.append_load_audit(lines, table)
    return spark.table(table)


def linked_users(spark, base_dir):
    return clicks.linked_users(_t(spark, base_dir, "weblog_lines"))


def purge_inactive_users(spark, base_dir):
    """Rows deleted from and left in the four activity tables, filled from all days before."""
    wh = fresh_warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.backfill(_t(spark, base_dir, "weblog_lines"))
    return wh.purge_inactive()
