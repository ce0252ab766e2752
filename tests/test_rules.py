"""Column rules on small hand-made values, including odd ones (all made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import calendar, rules


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_value_accepts_trimmed_signed_digits(spark):
    values = [" 7 ", "+7", "-0", "\t8\n", "63", "2147483647", "-2147483648"]
    assert _one(spark, rules.int_value, values) == [7, 7, 0, 8, 63, 2147483647, -2147483648]


def test_int_value_rejects_non_integers(spark):
    values = ["1.5", "64.0", "3000000000", "x", "", " ", None, "0x1F", "7.", "1e3", "2147483648"]
    assert _one(spark, rules.int_value, values) == [None] * len(values)


def test_name_rule_follows_java_anchor(spark):
    values = ["Ann Lee", " ", "Ann Lee\n", "José Paz", "Max O'Neil", "R2 Unit", "", None, "A\tB", "Ann\n\n"]
    assert _one(spark, rules.name_ok, values) == [
        True, True, True, False, False, False, False, False, False, False
    ]


def _utc(*args):
    return datetime(*args)


def test_hire_time_parsing(spark):
    values = [
        "2021-05-06T07:08:09",
        "2021-05-06T07:08:09Z",
        "2021-05-06T07:08:09+02:00",
        "2021-05-06T07:08:09-05:00",
        "2021-05-06 07:08:09",
        "2021-05-06T07:08:09.5",
        "2021-05-06",
        "2021-02-30T10:00:00",
        "2021-13-01T00:00:00",
        "2021-05-06T24:00:00",
        "2021-05-06T07:08:09\n",
        "12021-05-06T07:08:09",
        "not a date",
        "",
        None,
    ]
    got = _one(spark, rules.parse_hire_time, values)
    assert got[:4] == [
        _utc(2021, 5, 6, 7, 8, 9),
        _utc(2021, 5, 6, 7, 8, 9),
        _utc(2021, 5, 6, 5, 8, 9),
        _utc(2021, 5, 6, 12, 8, 9),
    ]
    assert got[4:] == [None] * (len(values) - 4)


def test_hire_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-01-01T02:00:00",)], "v string")
        row = df.select(
            F.unix_seconds(rules.parse_hire_time("v")).alias("s"),
            calendar.utc_year(rules.parse_hire_time("v")).alias("y"),
            calendar.utc_quarter(rules.parse_hire_time("v")).alias("q"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["s"] == 1609466400
    assert (row["y"], row["q"]) == (2021, 1)


def test_year_prefilter_keeps_offset_neighbours(spark):
    values = ["2020-12-31T23:00:00-02:00", "2022-01-01T01:00:00+02:00", "2021-06-01T00:00:00", "2019-01-01T00:00:00"]
    assert _one(spark, lambda c: calendar.hire_text_may_fall_in_year(c, 2021), values) == [
        True, True, True, False
    ]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(-(2**33), 2**33).map(str), st.text(max_size=6)), min_size=1, max_size=20))
def test_int_value_matches_plain_python_rule(spark, texts):
    import re

    def expected(t):
        m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", t)
        if not m:
            return None
        v = int(m.group(1))
        return v if -(2**31) <= v < 2**31 else None

    assert _one(spark, rules.int_value, texts) == [expected(t) for t in texts]
