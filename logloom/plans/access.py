"""Parsing of the web access log and of the IP range rules.

Access lines are ``time|ip|host|request|status|bytes|referer|agent``; the jobs
only read field 1, a dotted IPv4 address.  Rule lines are pipe-delimited with the
inclusive range as decimal integers in fields 2 and 3 and the province label in
field 6.  Both are split with trailing empty fields dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.ip import ipv4_parts, with_ipv4_number
from logloom.functions.text import field, is_ascii_digits, split_field, split_fields

# Label given to an address that falls in no rule range ("unknown").
UNKNOWN_PROVINCE = "未知"

RULE_MIN_FIELDS = 7
RULE_START_FIELD = 2
RULE_END_FIELD = 3
RULE_PROVINCE_FIELD = 6
ACCESS_TIME_FIELD = 0
ACCESS_IP_FIELD = 1


def _rule_parts(lines: DataFrame) -> DataFrame:
    f = split_fields("value", "|")
    start_text = field(f, RULE_START_FIELD)
    end_text = field(f, RULE_END_FIELD)
    start = start_text.try_cast("long")
    end = end_text.try_cast("long")
    ok = (
        (F.size(f) >= RULE_MIN_FIELDS)
        & is_ascii_digits(start_text)
        & is_ascii_digits(end_text)
        & start.isNotNull()
        & end.isNotNull()
    )
    return lines.select(
        "rule_no",
        "value",
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        start.alias("ip_start"),
        end.alias("ip_end"),
        field(f, RULE_PROVINCE_FIELD).alias("province"),
    )


def parse_ip_rules(rule_lines: DataFrame) -> DataFrame:
    """Rule lines that parse, as ``(rule_no, ip_start, ip_end, province)``."""
    return _rule_parts(rule_lines).where("_ok").select("rule_no", "ip_start", "ip_end", "province")


def ip_rule_quarantine(rule_lines: DataFrame) -> DataFrame:
    """Rule lines that do not parse, kept aside unchanged."""
    return _rule_parts(rule_lines).where(~F.col("_ok")).select("rule_no", "value")


def rule_ranges(rule_lines: DataFrame) -> DataFrame:
    """Distinct ``(ip_start, ip_end, province)`` rules: identical lines count once."""
    return parse_ip_rules(rule_lines).select("ip_start", "ip_end", "province").distinct()


def parse_access_ips(access_lines: DataFrame) -> DataFrame:
    """Every access line with its IP text (field 1) and number (NULL when malformed)."""
    ip = split_field("value", "|", ACCESS_IP_FIELD)
    return with_ipv4_number(access_lines.select("line_id", ip.alias("ip")), "ip", "ip_num")


def access_points(access_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed access lines as ``(line_id, ip_num, *keep)``; malformed lines skipped.

    ``line_id`` is kept when the input has one (plain text streams do not).
    """
    ip = split_field("value", "|", ACCESS_IP_FIELD)
    extra = []
    if "day" in keep:
        t = split_field("value", "|", ACCESS_TIME_FIELD)
        extra.append(
            F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2)).alias("day")
        )
    ident = [c for c in ("line_id",) if c in access_lines.columns]
    texts = access_lines.select(*ident, ip.alias("_ip"), *extra)
    numbered = with_ipv4_number(texts, "_ip", "ip_num", drop_malformed=True)
    out = [*ident, "ip_num"]
    if "ip" in keep:
        out.append(F.col("_ip").alias("ip"))
    if "day" in keep:
        out.append("day")
    return numbered.select(*out)


def access_line_quarantine(access_lines: DataFrame) -> DataFrame:
    """Access lines whose IP field is missing or not a dotted number, with the reason."""
    ip = split_field("value", "|", ACCESS_IP_FIELD)
    reason = (
        F.when(ip.isNull(), F.lit("no_ip_field"))
        .when(ipv4_parts(ip).isNull(), F.lit("bad_ip"))
    )
    return access_lines.select("line_id", "value", reason.alias("reason")).where(F.col("reason").isNotNull())
