"""Column functions against plain-Python statements of the same rules."""

import pytest
from pyspark.sql import functions as F

from logloom.functions.format import list_text, tuple_text
from logloom.functions.ip import ipv4_to_long, ipv4_to_long_general, with_ipv4_number
from logloom.functions.ordering import asc, desc, descending_text_key
from logloom.functions.text import split_field, split_fields, tokens
from logloom.operators.ranking import first_per_key


def jvm_split(text, delim):
    """JVM String.split with a one-character literal delimiter."""
    if text == "":
        return [""]
    parts = text.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def fold(ip):
    if ip is None:
        return None
    parts = jvm_split(ip, ".")
    if not all(p and all("0" <= ch <= "9" for ch in p) for p in parts):
        return None
    n = 0
    for p in parts:
        n = ((n << 8) | int(p)) & ((1 << 64) - 1)
    return n - (1 << 64) if n >= 1 << 63 else n


TEXTS = ["", " ", "   ", "a", "a b", "a  b", " a", "a b  ", "a\tb c\n", "||", "a||b|", "|a", "x|y|z", "中文 词", "a,b,,"]


@pytest.mark.parametrize("delim", [" ", "|", ",", "/"])
def test_split_fields_matches_jvm_split(spark, delim):
    df = spark.createDataFrame([(t,) for t in TEXTS], "value string")
    got = [r[0] for r in df.select(split_fields("value", delim)).collect()]
    assert got == [jvm_split(t, delim) for t in TEXTS]


@pytest.mark.parametrize("index", [0, 1, 2, 3])
def test_split_field_matches_split_fields(spark, index):
    df = spark.createDataFrame([(t,) for t in TEXTS], "value string")
    rows = df.select(split_field("value", "|", index), F.get(split_fields("value", "|"), index)).collect()
    assert all(a == b for a, b in rows)


def test_tokens_examples(spark):
    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "a b  ": ["a", "b"], "": [""], " ": []}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    assert [r[0] for r in df.select(tokens("value")).collect()] == list(cases.values())


# Made-up address texts covering malformed shapes.
ADDRESSES = [
    "1.2.3.4", "255.255.255.255", "1.2.3", "1.2.3.256", "192.168.1.1.", " 10.1.2.3", "1..2.3", "-", "",
    "::1", "1.2.3.4.5", "...", "１.2.3.4", "abc.def.1.2", "1.2.3.4.5.6.7.8.9.10", "0", "007.8.9.10", None,
]


def test_ipv4_fold_examples(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long("ip")).collect()]
    assert got == [fold(a) for a in ADDRESSES]
    assert got[:6] == [16909060, 4294967295, 66051, 16909056, 3232235777, None]


def test_ipv4_fold_forms_agree(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "ip string")
    rows = with_ipv4_number(df, "ip", "n").select("n", ipv4_to_long_general("ip")).collect()
    assert all(a == b for a, b in rows)


def test_descending_text_key_reverses_code_point_order(spark):
    words = ["", "a", "ab", "abc", "b", "Z", "é", "中", "a\u0000", "😀"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.orderBy(descending_text_key("w")).collect()]
    assert got == sorted(words, reverse=True)


def test_first_per_key_equals_window_pick(spark):
    # Made-up visits with ties on time and NULLs in every sort column.
    rows = [
        ("d1", "u1", "10", "b", "x"), ("d1", "u1", "10", "a", "y"), ("d1", "u1", "09", "a", "a"),
        ("d1", "u2", None, "a", "a"), ("d1", "u2", "01", None, "z"), ("d1", None, "05", "a", "a"),
        ("d1", None, "05", "a", None), ("d2", "u1", "10", None, None), ("d2", "u1", "10", None, "a"),
    ]
    df = spark.createDataFrame(rows, "day string, uid string, t string, ip string, url string")
    got = first_per_key(df, ["day", "uid"], [desc("t"), asc("ip"), asc("url")], ["t", "ip", "url"])
    expected = {
        ("d1", "u1"): ("10", "a", "y"),
        ("d1", "u2"): ("01", None, "z"),
        ("d1", None): ("05", "a", "a"),
        ("d2", "u1"): ("10", None, "a"),
    }
    assert {(r.day, r.uid): (r.t, r.ip, r.url) for r in got.collect()} == expected


def test_text_rendering(spark):
    df = spark.createDataFrame([("s", [("t1", 5), ("t2", 3)])], "subject string, teachers array<struct<teacher:string,cnts:bigint>>")
    line = tuple_text("subject", list_text("teachers", lambda e: tuple_text(e["teacher"], e["cnts"])))
    assert df.select(line).first()[0] == "(s,List((t1,5), (t2,3)))"
