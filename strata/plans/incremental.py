"""Carry each delivery of hires into the clean table, the reject log and the reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import utc_quarter, utc_year
from strata.operators.reports import QUARTERS, count_rows
from strata.plans.hiring import CLASSIFIED_COLUMNS, DEFAULT_AS_OF, DEFAULT_YEAR, HIRE_TEXT_COLUMNS, HiringInputs, reject_rows, silver_rows
from strata.plans.pipeline import GOLD_ABOVE_AVERAGE, GOLD_QUARTERLY, with_labels
from strata.plans.reports import departments_above_mean
from strata.session import run_dir
from strata.sources.tables import TableStore

CELLS = "gold.hire_cells"


def _replace_delivery(store: TableStore, rows: DataFrame, table: str, delivery: str) -> None:
    if not store.has(table):
        store.write(rows.limit(0).withColumn("delivery", F.lit(delivery)), table, partition_by=("delivery",))
    store.spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (delivery = {{delivery}}) SELECT * FROM {{rows}}", delivery=delivery, rows=rows
    )


def add_delivery(
    store: TableStore, inputs: HiringInputs, delivery: str, year: int = DEFAULT_YEAR, as_of: datetime = DEFAULT_AS_OF
) -> None:
    """Validate one delivery's hires and bring the stored tables and reports up to date.

    ``inputs`` holds the hires of this delivery only, and both dimensions
    whole.  The clean table and the reject log are partitioned by
    ``delivery``, and a run replaces its own partition; so a run repeated
    after a stop, under the same name, neither doubles nor loses a row.

    Earlier hires are never read again, raw or clean.  The reports add up
    ``gold.hire_cells``, which counts each delivery's clean hires by quarter,
    department and job.
    """
    spark, parsed = store.spark, run_dir(store.spark, "classified-delivery")
    departments, jobs = inputs.departments.checked(), inputs.jobs.checked()
    inputs.classified(as_of).select(*HIRE_TEXT_COLUMNS, *CLASSIFIED_COLUMNS).write.parquet(parsed)
    classified = spark.read.parquet(parsed)
    clean = silver_rows(classified)
    dated = clean.select(utc_year("datetime").alias("year"), utc_quarter("datetime").alias("quarter"), "department_id", "job_id")
    _replace_delivery(store, reject_rows(classified), "logs.hired_errors", delivery)
    _replace_delivery(store, clean, "silver.hired_employees", delivery)
    _replace_delivery(store, count_rows(dated, dated.columns, "hired"), CELLS, delivery)
    store.write(departments, "silver.departments")
    store.write(jobs, "silver.jobs")
    _write_reports(store, year)


def _write_reports(store: TableStore, year: int) -> None:
    cells = store.read(CELLS).where(F.col("year") == year)
    cells = with_labels(store, cells.groupBy("quarter", "department_id", "job_id").agg(F.sum("hired").alias("hired")))
    in_quarter = lambda n: F.sum(F.when(F.col("quarter") == n, F.col("hired")).otherwise(0))
    quarterly = cells.groupBy("department", "job").agg(*[in_quarter(i + 1).alias(q) for i, q in enumerate(QUARTERS)])
    store.write(quarterly.orderBy("department", "job"), GOLD_QUARTERLY)
    per_department = cells.groupBy(F.col("department_id").alias("id"), "department").agg(F.sum("hired").alias("hired"))
    store.write(departments_above_mean(per_department), GOLD_ABOVE_AVERAGE)
