"""Each job compared with its DuckDB formulation on the sf0.01 tables."""

from __future__ import annotations

import pytest

from strata.plans import deliveries, duckdb_sql, gold_sql, hiring, history, labels, pipeline, quality, reports
from tests.compare import diff, duck

JOBS = {
    "validate_departments": hiring.validate_departments,
    "validate_jobs": hiring.validate_jobs,
    "silver_departments": hiring.silver_departments,
    "silver_jobs": hiring.silver_jobs,
    "department_reject_log": hiring.department_reject_log,
    "job_reject_log": hiring.job_reject_log,
    "rule_flags": hiring.rule_flags,
    "parse_timestamps": hiring.parse_timestamps,
    "validate_hire_rows": hiring.validate_hire_rows,
    "foreign_key_cascade": hiring.foreign_key_cascade,
    "foreign_key_orphans": hiring.foreign_key_orphans,
    "foreign_key_matches": hiring.foreign_key_matches,
    "silver_hires": hiring.silver_hires,
    "hire_reject_log": hiring.hire_reject_log,
    "rejects_by_difference": hiring.rejects_by_difference,
    "future_dated_hires": hiring.future_dated_hires,
    "star_join": reports.star_join,
    "hires_in_year": reports.hires_in_year,
    "hires_per_department": reports.hires_per_department,
    "mean_department_hires": reports.mean_department_hires,
    "departments_above_average": reports.departments_above_average,
    "hires_by_quarter": reports.hires_by_quarter,
    "hires_by_quarter_all_years": reports.hires_by_quarter_all_years,
    "departments_above_average_all_years": reports.departments_above_average_all_years,
    "jobs_above_average": reports.jobs_above_average,
    "top_departments_by_hires": reports.top_departments_by_hires,
    "monthly_hires_by_department": reports.monthly_hires_by_department,
    "department_hires_by_year": reports.department_hires_by_year,
    "late_landed_hires": reports.late_landed_hires,
    "hires_by_quarter_as_landed": reports.hires_by_quarter_as_landed,
    "report_restatement_diff": reports.report_restatement_diff,
    "rule_failure_counts": quality.rule_failure_counts,
    "validation_balance_check": pipeline.validation_balance_check,
    "report_reconciliation": pipeline.report_reconciliation,
    "reject_reason_summary": quality.reject_reason_summary,
    "source_file_quality_audit": quality.source_file_quality_audit,
    "unknown_key_frequency": quality.unknown_key_frequency,
    "dimension_label_collisions": quality.dimension_label_collisions,
    "exact_duplicate_hire_rows": quality.exact_duplicate_hire_rows,
    "repeated_hire_ids": quality.repeated_hire_ids,
    "dedupe_landed_hires": quality.dedupe_landed_hires,
    "landing_completeness": quality.landing_completeness,
    "hire_time_zone_usage": quality.hire_time_zone_usage,
    "dimension_reject_impact": quality.dimension_reject_impact,
    "landing_manifest": pipeline.landing_manifest,
    "upsert_silver_hires": pipeline.upsert_silver_hires,
    "table_overwrite": pipeline.table_overwrite,
    "partitioned_silver_write": pipeline.partitioned_silver_write,
    "backup_tables": pipeline.backup_tables,
    "silver_validation": pipeline.silver_validation,
    "gold_reports": pipeline.gold_reports,
    "incremental_ingest_new_files": pipeline.incremental_ingest_new_files,
    "hire_record_history": history.hire_record_history,
    "delivery_gaps": deliveries.delivery_gaps,
    "unusual_reject_deliveries": deliveries.unusual_reject_deliveries,
    "hires_with_subtotals": reports.hires_with_subtotals,
    "misspelled_labels": labels.misspelled_labels,
}


SQL_TEXT_JOBS = {
    "hires_by_quarter": gold_sql.hires_by_quarter_sql,
    "departments_above_average": gold_sql.departments_above_average_sql,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, con, name):
    assert diff(JOBS[name](spark, sf001), con, getattr(duckdb_sql, name.upper())) == ""


def test_report_order(spark, sf001):
    rows = reports.hires_by_quarter(spark, sf001).collect()
    keys = [(r["department"], r["job"]) for r in rows]
    assert keys == sorted(keys)
    above = reports.departments_above_average(spark, sf001).collect()
    assert [(-r["hired"], r["id"]) for r in above] == sorted((-r["hired"], r["id"]) for r in above)


@pytest.mark.parametrize("name", sorted(SQL_TEXT_JOBS))
def test_sql_text_reports_match(spark, sf001, con, name):
    assert diff(SQL_TEXT_JOBS[name](spark, sf001), con, getattr(duckdb_sql, name.upper())) == ""


def test_sql_text_report_ignores_session_time_zone(spark, sf001):
    expected = gold_sql.hires_by_quarter_sql(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert gold_sql.hires_by_quarter_sql(spark, sf001).collect() == expected
        assert reports.hires_by_quarter(spark, sf001).collect() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_merge_job_starts_fresh_for_other_input(spark, sf0001, sf001, con):
    pipeline.upsert_silver_hires(spark, sf0001)
    assert diff(pipeline.upsert_silver_hires(spark, sf001), con, duckdb_sql.UPSERT_SILVER_HIRES) == ""
