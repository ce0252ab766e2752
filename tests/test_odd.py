"""The odd tables: nulls, repeated rows and repeated dimension keys."""

from __future__ import annotations

import pytest

from strata.operators.lookup import RepeatedKeyError
from strata.plans import deliveries, duckdb_sql, hiring, history, labels, pipeline, quality, reports
from tests.compare import diff, duck

# Jobs that never need unique dimension keys: lookups use distinct keys.
KEY_FREE = {
    "validate_departments": hiring.validate_departments,
    "validate_jobs": hiring.validate_jobs,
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
    "rule_failure_counts": quality.rule_failure_counts,
    "source_file_quality_audit": quality.source_file_quality_audit,
    "exact_duplicate_hire_rows": quality.exact_duplicate_hire_rows,
    "dedupe_landed_hires": quality.dedupe_landed_hires,
    "landing_completeness": quality.landing_completeness,
    "hire_time_zone_usage": quality.hire_time_zone_usage,
    "dimension_reject_impact": quality.dimension_reject_impact,
    "landing_manifest": pipeline.landing_manifest,
    "hire_record_history": history.hire_record_history,
    "delivery_gaps": deliveries.delivery_gaps,
    "unusual_reject_deliveries": deliveries.unusual_reject_deliveries,
    "misspelled_labels": labels.misspelled_labels,
}


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(KEY_FREE))
def test_key_free_jobs_match_sql_on_odd_rows(spark, odd, con, name):
    assert diff(KEY_FREE[name](spark, odd), con, getattr(duckdb_sql, name.upper())) == ""


def test_repeated_accepted_keys_stop_label_jobs(spark, odd, con):
    repeated = con.execute(
        duckdb_sql._with("SELECT min(k) FROM (SELECT k FROM dept_acc GROUP BY k HAVING count(*) > 1)")
    ).fetchone()[0]
    with pytest.raises(RepeatedKeyError, match=str(repeated)):
        hiring.silver_departments(spark, odd)
    with pytest.raises(RepeatedKeyError):
        reports.hires_by_quarter(spark, odd)
    with pytest.raises(RepeatedKeyError):
        pipeline.silver_validation(spark, odd)


def test_every_odd_row_lands_once(spark, odd):
    hires = spark.read.parquet(f"{odd}/hired_employees.parquet").count()
    clean = hiring.silver_hires(spark, odd).count()
    rejected = hiring.hire_reject_log(spark, odd).count()
    assert clean + rejected == hires
