"""Clean hires laid out so that filters on time and on department both skip files.

Both columns are cut into ranges of about equally many rows, and a row's place
interleaves the bits of its two range numbers.  Rows close in that order are
close in both columns, so each file covers a small part of either, and the
smallest and largest values that Parquet keeps exclude most files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.calendar import utc_date
from strata.plans.hiring import DEFAULT_AS_OF, silver_hires
from strata.session import run_dir
from strata.sources.tables import TableStore

LEAST_FILES = 64
FILE_ROWS = 5_000_000


def _range_number(rows: DataFrame, value: Column, name: str, bits: int) -> DataFrame:
    """Adds the number, below ``2**bits``, of the range that each row's value falls in."""
    rows = rows.withColumn("_value", value.cast("double"))
    shares = [i / 2**bits for i in range(1, 2**bits)]
    bounds = sorted(set(rows.approxQuantile("_value", shares, 0.25 / 2**bits))) or [0.0]
    buckets = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="_value", outputCol=name)
    return buckets.transform(rows).withColumn(name, F.col(name).cast("long")).drop("_value")


def write_clustered(store: TableStore, hires: DataFrame, table: str, file_rows: int = FILE_ROWS) -> None:
    """Replace ``table`` by ``hires``, clustered by ``datetime`` and ``department_id``.

    Files hold up to ``file_rows`` rows, and fewer where there would not be
    64 files otherwise.  ``hires`` is computed several times, so store it first.
    """
    total = hires.count()
    bits = max(4, (max(LEAST_FILES, total // file_rows).bit_length() + 3) // 2)
    placed = _range_number(hires, F.unix_seconds("datetime"), "_time", bits)
    placed = _range_number(placed, F.col("department_id"), "_department", bits)
    bit = lambda column, i: F.shiftright(column, i).bitwiseAND(F.lit(1))
    place = sum(F.shiftleft(bit("_time", i), 2 * i) + F.shiftleft(bit("_department", i), 2 * i + 1) for i in range(bits))
    order = ("_place", "department_id", "datetime", "id")
    placed = placed.withColumn("_place", place).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = max(1, min(file_rows, total // LEAST_FILES))
    store.write(placed.select(*hires.columns), table, maxRecordsPerFile=rows)


def files_for_filters(table: DataFrame) -> DataFrame:
    """For each department and each quarter: its hires, and the files that may hold some.

    ``filter_column, filter_value, hires, files_needed, files_total``.
    """
    when, key = F.unix_micros("datetime"), F.col("department_id").cast("long")
    ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(key).alias("k0"), F.max(key).alias("k1"), F.min(when).alias("t0"), F.max(when).alias("t1")
    )
    sides = F.array(
        F.struct(F.lit("department_id").alias("filter_column"), F.col("k0").alias("least"), F.col("k1").alias("most")),
        F.struct(F.lit("datetime").alias("filter_column"), F.col("t0").alias("least"), F.col("t1").alias("most")),
    )
    ranges = ranges.select(F.inline(sides))
    quarter = F.trunc(utc_date("datetime"), "quarter")
    micros = lambda day: F.unix_date(day).cast("long") * 86_400_000_000
    departments = table.groupBy(key.alias("low")).agg(F.count(F.lit(1)).alias("hires")).select(
        F.lit("department_id").alias("filter_column"), F.col("low").cast("string").alias("filter_value"), "low", F.col("low").alias("high"), "hires"
    )
    quarters = table.groupBy(quarter.alias("day")).agg(F.count(F.lit(1)).alias("hires")).select(
        F.lit("datetime").alias("filter_column"),
        F.col("day").cast("string").alias("filter_value"),
        micros(F.col("day")).alias("low"),
        (micros(F.add_months("day", 3)) - 1).alias("high"),
        "hires",
    )
    filters = departments.unionByName(quarters)
    overlap = (F.col("least") <= F.col("high")) & (F.col("most") >= F.col("low"))
    needed = filters.join(ranges, "filter_column").where(overlap).groupBy("filter_column", "filter_value", "hires")
    total = len(table.inputFiles())
    return needed.agg(F.count(F.lit(1)).alias("files_needed")).withColumn("files_total", F.lit(total).cast("long"))


def hires_stored_for_two_filters(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Store the clean hires clustered by time and department, and count the files each filter needs."""
    store = TableStore(spark, run_dir(spark, "clustered"))
    store.write(silver_hires(spark, base_dir, as_of), "silver.hired_employees")
    write_clustered(store, store.read("silver.hired_employees"), "silver.hires_clustered")
    return files_for_filters(store.read("silver.hires_clustered"))
