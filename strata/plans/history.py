"""The history of every hire record: its versions and when each was valid.

A later landed row replaces an id's record, as in the table of current
records.  A version is valid from the landing time that brought its values
until the one that brought others.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.hiring import DEFAULT_AS_OF, HiringInputs
from strata.plans.pipeline import accepted_candidates
from strata.session import run_dir
from strata.sources.tables import TableStore

VALUES = ("name", "datetime", "department_id", "job_id")


def record_versions(candidates: DataFrame) -> DataFrame:
    """``id``, the record's values, ``valid_from`` and ``valid_to`` of each version.

    ``candidates`` are accepted hire rows with their landing columns.  Equal
    values that land again start no new version; values that return after
    others do.  ``valid_to`` is NULL for the current version.  Each id's rows
    are first reduced to one for each landing time, so a repeated id costs one
    row a delivery in the window.
    """
    landed = candidates.groupBy("id", "landed_at").agg(F.max(F.struct("source_file", "line_number", *VALUES)).alias("row"))
    held = landed.select("id", "landed_at", F.struct(*(f"row.{c}" for c in VALUES)).alias("held"))
    in_time = Window.partitionBy("id").orderBy("landed_at")
    changed = held.withColumn("before", F.lag("held").over(in_time)).where(~F.col("held").eqNullSafe(F.col("before")))
    until = F.lead("landed_at").over(in_time)
    return changed.select("id", "held.*", F.col("landed_at").alias("valid_from"), until.alias("valid_to"))


def known_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The records as they were known at ``moment``, one for each id landed by then."""
    at = F.lit(moment)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select("id", *VALUES)


def versions_at(history: DataFrame, asked: DataFrame) -> DataFrame:
    """Each row of ``asked`` (``id``, ``moment`` and any others) with the version valid at its moment.

    Rows whose id was not known by then are left out.
    """
    versions = history.withColumnRenamed("id", "_id")
    valid = (F.col("valid_from") <= F.col("moment")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("moment")))
    return asked.join(versions, (F.col("id") == F.col("_id")) & valid).drop("_id")


def hire_record_history(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write the history of all hire records to ``silver.hire_history``."""
    store = TableStore(spark, run_dir(spark, "history"))
    store.write(record_versions(accepted_candidates(HiringInputs.read(spark, base_dir), as_of)), "silver.hire_history")
    return store.read("silver.hire_history")
