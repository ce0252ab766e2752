"""Jobs open only the tables they need, and read the hires no more often than needed."""

from __future__ import annotations

import os

from strata.operators import lookup
from strata.plans import hiring, quality, reports


def _folder_with(scratch_dir, source, *tables):
    for name in tables:
        os.symlink(f"{source}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_jobs_need_no_hires(spark, sf0001, scratch_dir):
    folder = _folder_with(scratch_dir, sf0001, "departments", "jobs")
    assert hiring.silver_departments(spark, folder).count() > 0
    assert quality.dimension_label_collisions(spark, folder).count() > 0


def test_department_key_checks_need_no_jobs(spark, sf0001, scratch_dir):
    folder = _folder_with(scratch_dir, sf0001, "departments", "hired_employees")
    passing = hiring.validate_hire_rows(spark, folder).count()
    assert hiring.foreign_key_orphans(spark, folder).count() + hiring.foreign_key_matches(spark, folder).count() == passing


def test_repeated_department_keys_stop_only_reports_with_their_labels(spark, data_dir):
    odd = f"{data_dir}/odd"
    assert reports.hires_in_year(spark, odd).count() > 0


def test_reject_impact_scans_the_hires_once(spark, sf0001):
    assert _plan(quality.dimension_reject_impact(spark, sf0001)).count("hired_employees.parquet") == 1


def test_deduplication_does_not_sort(spark, sf0001):
    assert "Sort" not in _plan(quality.dedupe_landed_hires(spark, sf0001))


def test_long_labels_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTE_LIMIT", 1000)
    labels = spark.range(10).selectExpr("id", "repeat('x', 50) AS label")
    assert lookup.key_stats(labels, "id").broadcastable
    assert not lookup.key_stats(labels.selectExpr("id", "repeat(label, 3) AS label"), "id").broadcastable
