"""Gates and stored tables: what is counted is what was written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.sampling import sample_per_group
from strata.plans import hiring, pipeline, quality
from strata.sources.given import read_table
from strata.sources.tables import TableStore


def test_a_lost_row_fails_both_gates(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    pipeline.write_silver(store, hiring.HiringInputs.read(spark, sf0001), hiring.DEFAULT_AS_OF)
    pipeline.write_gold(store, 2021)
    raw = {n: read_table(spark, sf0001, n) for n in ("hired_employees", "departments", "jobs")}
    quality.require_balanced(pipeline.stored_balance(store, raw).collect())
    quality.require_consistent(pipeline.stored_reconciliation(store, 2021).first())
    hires = store.read("silver.hired_employees")
    fewer = spark.createDataFrame(hires.where("year(datetime) = 2021").collect()[1:], hires.schema)
    store.write(fewer, "silver.hired_employees")
    with pytest.raises(quality.UnbalancedValidation):
        quality.require_balanced(pipeline.stored_balance(store, raw).collect())
    with pytest.raises(quality.InconsistentReport):
        quality.require_consistent(pipeline.stored_reconciliation(store, 2021).first())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (pipeline.store_silver_hires, "silver.hired_employees"),
        (pipeline.store_hire_rejects, "logs.hired_errors"),
        (pipeline.store_department_rejects, "logs.departments_errors"),
        (pipeline.store_hires_by_quarter, pipeline.GOLD_QUARTERLY),
    ],
)
def test_jobs_write_their_table_and_replace_it(spark, sf0001, job, table):
    rows = job(spark, sf0001).count()
    assert rows > 0 and spark.table(table).count() == rows
    assert job(spark, sf0001).count() == spark.table(table).count() == rows


def test_lines_land_even_if_their_time_differs_from_the_listing(spark, scratch_dir):
    # Made-up delivery: the listing has milliseconds, the lines microseconds.
    listing = spark.sql("SELECT 'landing/hired_employees/a.csv' AS file_path, 5L AS size_bytes, timestamp'2021-01-01 00:00:00.123' AS modification_time")
    lines = spark.sql(
        "SELECT '1' AS id, 'A' AS name, '' AS datetime, '' AS department_id, '' AS job_id, "
        "'landing/hired_employees/a.csv' AS source_file, 2L AS line_number, timestamp'2021-01-01 00:00:00.123456' AS landed_at"
    )
    assert pipeline.ingest_new_files(spark, scratch_dir, listing, lines) == 1
    assert pipeline.ingested_lines(spark, scratch_dir).count() == 1
    assert pipeline.ingest_new_files(spark, scratch_dir, listing, lines) == 0


def test_a_seed_gives_one_sample_however_the_input_is_split(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("g"), (F.col("id") % 900).cast("string").alias("v"))
    samples = [sorted(map(tuple, sample_per_group(rows.repartition(n), "g", 20, 5).collect())) for n in (2, 7)]
    assert samples[0] == samples[1] and len(samples[0]) == 60
    assert sample_per_group(rows, "g", 5000, 5).count() == 3000
