"""Edge cases of validation, each on a few hand-made rows.

Every name, id, time and key below is made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from strata.plans import hiring
from strata.plans.hiring import HiringInputs, classify_hires, reject_rows, silver_rows

SCHEMA = "id string, name string, datetime string, department_id string, job_id string"
# Made-up dimensions: department 1 and job 1 are valid; label '' is rejected, ' ' accepted.
DEPARTMENTS = [("1", "Sales"), ("2", ""), ("3", " ")]
JOBS = [("1", "Clerk")]


def _classify(spark, hires):
    inputs = HiringInputs(
        spark.createDataFrame(hires, SCHEMA),
        spark.createDataFrame(DEPARTMENTS, "department_id string, department string"),
        spark.createDataFrame(JOBS, "job_id string, job string"),
    )
    return classify_hires(inputs.hires, inputs.departments, inputs.jobs)


def _reason(spark, row):
    return _classify(spark, [row]).first()["error_reason"]


def test_padded_id_is_accepted_as_its_value(spark):
    silver = silver_rows(_classify(spark, [(" 7 ", "Ann", "2021-01-01T00:00:00", "1", "1")])).first()
    assert silver["id"] == 7


def test_decimal_and_overflowing_ids_are_rejected(spark):
    for bad in ("1.5", "3000000000"):
        assert _reason(spark, (bad, "Ann", "2021-01-01T00:00:00", "1", "1")) == hiring.HIRE_INVALID


def test_non_numeric_key_is_a_key_failure_not_an_error(spark):
    assert _reason(spark, ("1", "Ann", "2021-01-01T00:00:00", "abc", "1")) == hiring.DEPARTMENT_NOT_FOUND
    assert _reason(spark, ("1", "Ann", "2021-01-01T00:00:00", "1", "7.0")) == hiring.JOB_NOT_FOUND


def test_key_of_rejected_dimension_row_orphans_its_hires(spark):
    assert _reason(spark, ("1", "Ann", "2021-01-01T00:00:00", "2", "1")) == hiring.DEPARTMENT_NOT_FOUND
    assert _reason(spark, ("1", "Ann", "2021-01-01T00:00:00", "3", "1")) is None


def test_zone_suffixes_are_converted_to_utc(spark):
    rows = [
        ("1", "Ann", "2021-05-06T07:08:09Z", "1", "1"),
        ("2", "Bo", "2021-05-06T07:08:09+02:00", "1", "1"),
    ]
    got = {r["id"]: r["datetime"] for r in silver_rows(_classify(spark, rows)).collect()}
    assert got == {1: datetime(2021, 5, 6, 7, 8, 9), 2: datetime(2021, 5, 6, 5, 8, 9)}


def test_unreadable_time_is_logged_with_its_text(spark):
    for text in ("2021-05-06 07:08:09", "2021-05-06T07:08:09.123"):
        log = reject_rows(_classify(spark, [("1", "Ann", text, "1", "1")])).first()
        assert log["error_reason"] == hiring.HIRE_INVALID
        assert log["datetime"] is None and log["datetime_raw"] == text


def test_space_name_and_trailing_line_break_pass(spark):
    assert _reason(spark, ("1", " ", "2021-01-01T00:00:00", "1", "1")) is None
    assert _reason(spark, ("1", "Ann\n", "2021-01-01T00:00:00", "1", "1")) is None


def test_time_at_as_of_is_not_future(spark):
    assert _reason(spark, ("1", "Ann", "2025-01-01T00:00:00", "1", "1")) is None
    assert _reason(spark, ("1", "Ann", "2025-01-01T00:00:01", "1", "1")) == hiring.HIRE_INVALID


def test_identical_bad_rows_split_twice_but_differ_once(spark):
    row = ("5", "Ann 2", "2021-01-01T00:00:00", "1", "1")
    assert reject_rows(_classify(spark, [row, row])).count() == 2
    hires = spark.createDataFrame([row, row], SCHEMA)
    assert hiring.difference_rejects(hires).count() == 1
