"""Odd visit lines, and how often a line is split."""

from logloom.plans import visits

ODD_LINES = {
    None: None,
    "": None,
    "///": None,
    "http://a.b/": None,
    "http://a.b///": None,
    "http://a.b/x": ("a", "x"),
    "http://a.b/x//": ("a", "x"),
    "http://a.b//x": ("a", ""),
    "http:///x": ("", "x"),
    "//A:80/é?q=1.2/3/4": ("A:80", "é?q=1.2"),
}


def test_odd_lines_are_parsed_or_flagged(spark):
    rows = [*enumerate(ODD_LINES), *enumerate(ODD_LINES)]
    lines = spark.createDataFrame(rows, "line_id long, value string")
    expected = [(i, *(found or (None, None)), found is not None) for i, found in enumerate(ODD_LINES.values())]
    assert sorted(map(tuple, visits.parse_visit_urls(lines).collect())) == sorted(expected * 2)
    good = [found for found in ODD_LINES.values() if found]
    assert sorted(map(tuple, visits.visits(lines.drop("line_id")).collect())) == sorted(good * 2)


def test_a_line_is_split_once(spark):
    lines = spark.range(1).selectExpr("id AS line_id", "concat('http://a.b/', id) AS value")
    plan = visits.parse_visit_urls(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
