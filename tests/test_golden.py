"""The hand-written golden fixture: every reject reason, quarter and year edges, order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.lookup import RepeatedKeyError
from strata.plans import hiring, reports
from strata.plans.hiring import HiringInputs, classify_hires
from strata.plans.quality import reconciliation

# Departments, jobs and hires below are made up for the test.
DEPARTMENTS = [("1", "Sales"), ("2", "Support"), ("3", "Legal"), ("4", "Research"),
               ("5", "Audit"), ("6", None), ("x", "Ghost"), (None, "Nameless")]
JOBS = [("10", "Analyst"), ("11", "Engineer"), ("12", "Analyst"), ("13", None), ("y", "Phantom")]
HIRES = [
    ("1", "Ann Lee", "2021-01-01T00:00:00", "1", "10"),
    ("2", "Bo Chan", "2021-03-31T23:59:59", "1", "12"),
    ("3", "Cy Diaz", "2021-04-01T00:00:00", "1", "11"),
    ("4", "Di Eze", "2021-07-01T00:00:00", "2", "11"),
    ("5", "Ed Fox", "2021-12-31T23:59:59", "2", "11"),
    ("6", "Flo Gray", "2021-10-01T00:00:00", "3", "10"),
    ("7", "Gus Hill", "2020-12-31T23:59:59", "4", "10"),
    ("8", "Hal Ito", "2022-01-01T00:00:00", "1", "10"),
    ("9", "Ida Jones", "2025-01-01T00:00:00", "1", "10"),
    ("10", "Jo Kim", "2025-01-01T00:00:01", "1", "10"),
    ("z", "Kit Lowe", "2021-05-05T10:00:00", "1", "10"),
    ("12", None, "2021-05-05T10:00:00", "1", "10"),
    ("13", "Max O'Neil", "2021-05-05T10:00:00", "1", "10"),
    ("14", "José Paz", "2021-05-05T10:00:00", "1", "10"),
    ("15", "Ola Quinn", "2021-02-30T10:00:00", "1", "10"),
    ("16", "Pat Roy", None, "1", "10"),
    ("17", "Ray Sun", "2021-05-05T10:00:00", None, "10"),
    ("18", "Sam Tate", "2021-05-05T10:00:00", "1", None),
    ("19", "Tal Uhl", "2021-05-05T10:00:00", "99", "10"),
    ("20", "Uma Voss", "2021-05-05T10:00:00", "6", "10"),
    ("21", "Val West", "2021-05-05T10:00:00", "99", "99"),
    ("22", "Wes Xu", "2021-05-05T10:00:00", "1", "99"),
    ("23", "Yan Zed", "2021-05-05T10:00:00", "1", "13"),
    ("24", "R2 Unit", "2021-05-05T10:00:00", "99", "99"),
]
HIRE_SCHEMA = "id string, name string, datetime string, department_id string, job_id string"


@pytest.fixture()
def inputs(spark):
    return HiringInputs(
        spark.createDataFrame(HIRES, HIRE_SCHEMA),
        spark.createDataFrame(DEPARTMENTS, "department_id string, department string"),
        spark.createDataFrame(JOBS, "job_id string, job string"),
    )


def _reasons(classified):
    return {r["id"]: r["error_reason"] for r in classified.select("id", "error_reason").collect()}


def test_dimension_routing(spark, inputs):
    deps = hiring.classify_dimension(inputs.departments_raw, hiring.DEPARTMENTS).collect()
    rejected = {r["department_id"] for r in deps if r["error_reason"]}
    assert rejected == {"6", "x", None}
    assert {r["error_reason"] for r in deps if r["error_reason"]} == {hiring.DEPARTMENT_INVALID}
    jobs = hiring.classify_dimension(inputs.jobs_raw, hiring.JOBS).collect()
    assert {r["job_id"] for r in jobs if r["error_reason"]} == {"13", "y"}


def test_hire_routing_first_failure_wins(spark, inputs):
    reasons = _reasons(classify_hires(inputs.hires, inputs.departments, inputs.jobs))
    accepted = {k for k, v in reasons.items() if v is None}
    assert accepted == {str(i) for i in range(1, 10)}
    basic = {k for k, v in reasons.items() if v == hiring.HIRE_INVALID}
    assert basic == {"10", "z", "12", "13", "14", "15", "16", "17", "18", "24"}
    assert {k for k, v in reasons.items() if v == hiring.DEPARTMENT_NOT_FOUND} == {"19", "20", "21"}
    assert {k for k, v in reasons.items() if v == hiring.JOB_NOT_FOUND} == {"22", "23"}


def test_quarterly_report_and_order(spark, inputs):
    star = reports.labelled_hires(inputs, year=2021)
    rows = [tuple(r) for r in reports.quarterly_report(star).orderBy("department", "job").collect()]
    assert rows == [
        ("Legal", "Analyst", 0, 0, 0, 1),
        ("Sales", "Analyst", 2, 0, 0, 0),
        ("Sales", "Engineer", 0, 1, 0, 0),
        ("Support", "Engineer", 0, 0, 1, 1),
    ]


def test_above_average_is_strict_over_hiring_departments(spark, inputs):
    star = reports.labelled_hires(inputs, year=2021)
    rows = [tuple(r) for r in reports.departments_above_mean(reports.department_counts(star)).collect()]
    assert rows == [(1, "Sales", 3)]


def reconciled(star, hires=None):
    report, above = reports.quarterly_report(star), reports.departments_above_mean(reports.department_counts(star))
    return reconciliation(report, above, star if hires is None else hires).first()


def test_reconciliation_consistent(spark, inputs):
    star = reports.labelled_hires(inputs, year=2021)
    row = reconciled(star)
    assert reconciled(star.limit(5), star)["consistent"] is False
    assert (row["report_total"], row["year_hires"], row["above_average_total"], row["consistent"]) == (
        6, 6, 3, True
    )


def test_no_hires_in_year_gives_empty_reports_with_schema(spark, inputs):
    star = reports.labelled_hires(inputs, year=2030)
    report = reports.quarterly_report(star)
    assert report.count() == 0
    assert report.columns == ["department", "job", "Q1", "Q2", "Q3", "Q4"]
    assert reports.departments_above_mean(reports.department_counts(star)).count() == 0
    assert reconciled(star)["consistent"] is True


def test_repeated_accepted_key_raises_and_names_key(spark):
    # A made-up department list with key 5 accepted twice.
    deps = spark.createDataFrame([("5", "A"), (" 5", "B"), ("6", "C")], "department_id string, department string")
    jobs = spark.createDataFrame([("1", "J")], "job_id string, job string")
    hires = spark.createDataFrame([("1", "Ann", "2021-01-01T00:00:00", "5", "1")], HIRE_SCHEMA)
    inp = HiringInputs(hires, deps, jobs)
    with pytest.raises(RepeatedKeyError, match="5"):
        inp.departments.checked()
    # Key checks alone use distinct keys and still classify every row.
    assert _reasons(classify_hires(inp.hires, inp.departments, inp.jobs)) == {"1": None}


def test_null_rule_result_rejects_never_drops(spark):
    from strata.operators.classify import first_failure, split

    df = spark.createDataFrame([(1, None), (2, True), (3, False)], "k int, ok boolean")
    classified = df.withColumn("error_reason", first_failure([(F.col("ok"), "bad")]))
    accepted, rejected = split(classified)
    assert sorted(r["k"] for r in accepted.collect()) == [2]
    assert sorted(r["k"] for r in rejected.collect()) == [1, 3]
