"""Places in a global order, without one task seeing all rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.session import run_dir


def numbered(rows: DataFrame, *order: Column | str, place: str = "place") -> DataFrame:
    """``rows`` with their place, from 1, in the given order of all rows.

    Each task numbers one range of the order, and only the ranges' sizes
    reach the driver.  Rows that tie in ``order`` share a range, so add
    columns that tell them apart.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "ranges")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    dealt = spark.read.parquet(folder)
    before, total = [], 0
    for part, n in dealt.groupBy("_part").count().orderBy("_part").collect():
        before.append((part, total))
        total += n
    offsets = spark.createDataFrame(before, "_part int, _before long")
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return dealt.withColumn(place, within).join(F.broadcast(offsets), "_part").withColumn(
        place, F.col(place) + F.col("_before")
    ).drop("_part", "_before")


def over_preceding(
    rows: DataFrame, place: str, number: int, values: Callable[[WindowSpec], dict[str, Column]], block: int = 100_000
) -> DataFrame:
    """Adds columns computed over the ``number`` rows before each row in the order of ``place``.

    ``place`` numbers all rows from 1.  Blocks of the order are worked on
    apart; each also gets the last rows of the block before it.
    """
    block = max(block, number)
    own = F.floor((F.col(place) - 1) / block)
    helps_next = F.col(place) > (own + 1) * block - number
    copies = F.array(F.struct(own.alias("block"), F.lit(True).alias("own")), F.struct((own + 1).alias("block"), F.lit(False).alias("own")))
    spread = rows.withColumn("_at", F.explode(F.slice(copies, 1, F.when(helps_next, 2).otherwise(1))))
    before = Window.partitionBy("_at.block").orderBy(place).rowsBetween(-number, -1)
    return spread.withColumns(values(before)).where("_at.own").drop("_at")
