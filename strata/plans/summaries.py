"""Stored sketches of the people hired, which answer for any period without the hires.

A sketch estimates how many different ids went into it.  It never grows
beyond a fixed size, and sketches of several months merge into the one that
all their ids together would give.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.calendar import utc_month_start
from strata.plans.hiring import DEFAULT_AS_OF, silver_hires
from strata.session import run_dir
from strata.sources.tables import TableStore

MONTHLY_IDS = "gold.monthly_hire_ids"
# Two to this power registers: at most 32 KB a sketch and a standard error of 0.6 %.
SKETCH_SIZE = 15
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def monthly_ids(hires: DataFrame) -> DataFrame:
    """``department_id, ids, month``: one sketch of hire ids for each department and UTC month."""
    keyed = hires.select("department_id", "id", utc_month_start("datetime").alias("month"))
    return keyed.groupBy("department_id", "month").agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("ids")).select(
        "department_id", "ids", "month"
    )


def add_hires(store: TableStore, hires: DataFrame, table: str = MONTHLY_IDS) -> None:
    """Add new clean hires to the stored sketches; only the months they fall in are rewritten.

    Adding hires again changes nothing, so a stopped run can be repeated.
    """
    spark, new = store.spark, monthly_ids(hires)
    if not spark.catalog.tableExists(table):
        store.write(new, table, partition_by=["month"])
        return
    path = run_dir(spark, "sketches")
    new.write.parquet(path)
    new = spark.read.parquet(path)
    months = [r[0] for r in new.select("month").distinct().collect()]
    both = store.read(table).where(F.col("month").isin(months)).unionByName(new) if months else new
    merged_path = run_dir(spark, "sketches")
    both.groupBy("department_id", "month").agg(F.hll_union_agg("ids").alias("ids")).write.parquet(merged_path)
    mode = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        merged = spark.read.parquet(merged_path).select("department_id", "ids", "month")
        merged.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, mode)


def distinct_ids_over(summaries: DataFrame, months: int = 12) -> DataFrame:
    """``department_id, month, approx_distinct_ids`` over the ``months`` months that end with each stored one."""
    number = F.year("month") * 12 + F.month("month")
    period = Window.partitionBy("department_id").orderBy("_number").rangeBetween(1 - months, 0)
    merged = summaries.withColumn("_number", number).withColumn("_ids", F.hll_union_agg("ids").over(period))
    return merged.select("department_id", "month", F.hll_sketch_estimate("_ids").alias("approx_distinct_ids"))


def rolling_year_distinct_hires(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """People hired by each department in the twelve months up to each month, from stored sketches."""
    store = TableStore(spark, run_dir(spark, "summaries"))
    store.write(monthly_ids(silver_hires(spark, base_dir, as_of)), MONTHLY_IDS, partition_by=["month"])
    return distinct_ids_over(store.read(MONTHLY_IDS))
