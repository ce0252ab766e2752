"""Watching the deliveries: days without a file, and files with too many rejects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.calendar import utc_date
from strata.operators.ordering import numbered, over_preceding
from strata.plans.hiring import DEFAULT_AS_OF, HiringInputs
from strata.plans.pipeline import manifest
from strata.sources.given import read_table

BASELINE_FILES = 20
SPREADS = 3
# Differences up to this size come from rounding, not from the data.
ROUNDING = 1e-9


def gaps(deliveries: DataFrame) -> DataFrame:
    """``source, gap_start, gap_end, days``: each stretch of days between two deliveries of a source.

    ``deliveries`` has ``source`` and ``day``, repeated or not.  Only distinct
    days reach the window, so a source that delivers a lot costs no more.
    """
    by_source = Window.partitionBy("source").orderBy("day")
    days = deliveries.select("source", "day").distinct().withColumn("before", F.lag("day").over(by_source))
    missing = F.datediff("day", "before") - 1
    return days.where(missing > 0).select(
        "source", F.date_add("before", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"), missing.alias("days")
    )


def delivery_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of UTC days on which a source delivered no file, from the landing listing."""
    listing = manifest(read_table(spark, base_dir, "landing_files"))
    return gaps(listing.select("source", utc_date("modification_time").alias("day")))


def _median(values: Column) -> Column:
    """The median of a list without NULLs."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def flag_unusual(shares: DataFrame, files: int = BASELINE_FILES) -> DataFrame:
    """Adds ``baseline``, ``spread`` and ``unusual`` to the reject share of each file.

    ``shares`` has ``source_file, landed_at, reject_share``.  The baseline is
    the median share of the ``files`` files landed before, and the spread their
    median distance from it; both ignore a few bad files among them.  A file
    is unusual if it exceeds the baseline by more than three spreads.  Until
    enough files have landed there is no baseline and nothing is unusual.
    """
    placed = numbered(shares, "landed_at", "source_file")
    before = over_preceding(placed, "place", files, lambda w: {"_shares": F.collect_list("reject_share").over(w)})
    measured = before.withColumn("baseline", F.when(F.size("_shares") == files, _median(F.col("_shares"))))
    distances = F.transform("_shares", lambda x: F.abs(x - F.col("baseline")))
    measured = measured.withColumn("spread", F.when(F.col("baseline").isNotNull(), _median(distances)))
    unusual = F.col("reject_share") - (F.col("baseline") + SPREADS * F.col("spread")) > ROUNDING
    return measured.select(
        "source_file", "landed_at", "reject_share", "baseline", "spread", F.coalesce(unusual, F.lit(False)).alias("unusual")
    )


def unusual_reject_deliveries(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every hire file with its share of rejected rows, compared with the files before it."""
    rows = HiringInputs.read(spark, base_dir).classified(as_of)
    rejected = F.count_if(F.col("error_reason").isNotNull())
    shares = rows.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), (rejected / F.count(F.lit(1))).alias("reject_share")
    )
    return flag_unusual(shares)
