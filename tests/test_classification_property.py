"""Spark's classification against a plain-Python statement of the rules, on random rows.

The dimensions and generated hire rows are made up for the test.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import hiring
from strata.plans.hiring import HiringInputs, classify_hires

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
DEPARTMENTS = [("1", "Sales"), ("2", ""), (" 3 ", "Legal"), ("x", "Ghost")]
JOBS = [("10", "Clerk"), ("11", None), ("12", "Clerk")]
ACCEPTED_DEPARTMENTS = {1, 3}
ACCEPTED_JOBS = {10, 12}

keys = st.sampled_from(["1", "2", " 3 ", "3", "+1", "x", "", None, "1.0", "10", "11", "12", "99", " 12"])
ids = st.one_of(
    st.integers(-5, 3_000_000_000).map(str),
    st.sampled_from([" 7 ", "+7", "1.5", "abc", "", None, "0x1F"]),
)
names = st.one_of(
    st.text(alphabet="AbZ é'-\t\n1", max_size=8),
    st.sampled_from(["Ann Lee", " ", "Ann\n", "Ann\r\n", "Ann\u2028", "Ann\n\n", None, ""]),
)


@st.composite
def times(draw):
    kind = draw(st.sampled_from(["plain", "z", "offset", "space", "bad", "none", "fraction"]))
    if kind in ("bad", "none"):
        return draw(st.sampled_from(["2021-02-30T10:00:00", "2021-13-01T00:00:00", "not a date", "", None]))
    moment = datetime(2018, 1, 1) + timedelta(seconds=draw(st.integers(0, 8 * 365 * 86400)))
    text = moment.strftime("%Y-%m-%dT%H:%M:%S")
    if kind == "z":
        return text + "Z"
    if kind == "offset":
        return text + draw(st.sampled_from(["+02:00", "-05:00", "+00:00"]))
    if kind == "space":
        return text.replace("T", " ")
    if kind == "fraction":
        return text + ".5"
    return text


def _int(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def _time(text):
    if text is None or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?", text
    ):
        return None
    try:
        local = datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    zone = text[19:]
    if zone in ("", "Z"):
        return local.replace(tzinfo=timezone.utc)
    sign = -1 if zone[0] == "-" else 1
    return local.replace(tzinfo=timezone(sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))))


def _name_ok(text):
    return text is not None and re.fullmatch(r"[A-Za-z ]+(\r\n|[\n\r\u0085\u2028\u2029])?", text) is not None


def expected_reason(row):
    rid, name, when, dept, job = row
    parsed = _time(when)
    rules = (
        _int(rid) is not None
        and _name_ok(name)
        and parsed is not None
        and parsed <= AS_OF
        and dept is not None
        and job is not None
    )
    if not rules:
        return hiring.HIRE_INVALID
    if _int(dept) not in ACCEPTED_DEPARTMENTS:
        return hiring.DEPARTMENT_NOT_FOUND
    if _int(job) not in ACCEPTED_JOBS:
        return hiring.JOB_NOT_FOUND
    return None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ids, names, times(), keys, keys), min_size=1, max_size=60))
def test_reasons_match_plain_python(spark, rows):
    indexed = [(str(i), *row) for i, row in enumerate(rows)]
    hires = spark.createDataFrame(
        indexed, "k string, id string, name string, datetime string, department_id string, job_id string"
    )
    inputs = HiringInputs(
        hires,
        spark.createDataFrame(DEPARTMENTS, "department_id string, department string"),
        spark.createDataFrame(JOBS, "job_id string, job string"),
    )
    got = {r["k"]: r["error_reason"] for r in classify_hires(hires, inputs.departments, inputs.jobs).collect()}
    assert got == {k: expected_reason(row) for k, *row in indexed}
