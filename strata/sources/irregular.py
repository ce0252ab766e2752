"""CSV files whose columns differ from file to file, read by their header names."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.setops import union_all
from strata.session import run_dir
from strata.sources.csv import READ_OPTIONS, text_schema
from strata.sources.files import decoded, path_below
from strata.sources.tables import TableStore

RECORD = "_record"


def header_lines(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The files below ``root`` by their first line; files without a byte are left out.

    The driver gets one line and one path a file, as it does whenever Spark
    lists files to read.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    first = (
        lines.select("value", "_metadata.file_path", F.monotonically_increasing_id().alias("n"))
        .where("_metadata.file_block_start = 0")
        .groupBy("file_path")
        .agg(F.min(F.struct("n", "value")).getField("value").alias("header"))
    )
    by_header = first.groupBy("header").agg(F.collect_list(decoded("file_path")).alias("paths"))
    return {r["header"]: r["paths"] for r in by_header.collect()}


def read_by_header(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """All records below ``root``: ``source_file``, ``columns`` as text, and ``_record``.

    Values are placed by header name, whatever the order; other columns are
    ignored, missing ones and empty text are NULL.  ``_record`` is the
    original text of a record with more or fewer fields than its header, and
    NULL for all others.  Each layout's files are read in one pass.
    """
    layouts = []
    for header, paths in header_lines(spark, root).items():
        names = next(csv.reader([header]))
        places = [f"_{i}" for i in range(len(names))]
        # Spark notices a wrong number of fields only if it parses all of them.
        reader = spark.read.options(**READ_OPTIONS, header="true", columnPruning="false", columnNameOfCorruptRecord=RECORD)
        records = reader.schema(text_schema([*places, RECORD])).csv(paths)
        fields = [
            (F.nullif(places[names.index(c)], F.lit("")) if c in names else F.lit(None).cast("string")).alias(c)
            for c in columns
        ]
        layouts.append(records.select(path_below(root).alias("source_file"), *fields, RECORD))
    return union_all(layouts) if layouts else spark.createDataFrame([], text_schema(["source_file", *columns, RECORD]))


def land_by_header(store: TableStore, root: str, table: str, quarantine: str, columns: Sequence[str]) -> None:
    """Write the records that fit their header to ``table`` and the text of all others to ``quarantine``.

    Files are parsed once, so each record goes to exactly one of both.
    """
    parsed = run_dir(store.spark, "parsed-records")
    records = read_by_header(store.spark, root, columns)
    records.write.parquet(parsed)
    records = store.spark.read.schema(records.schema).parquet(parsed)
    store.write(records.where(F.col(RECORD).isNull()).drop(RECORD), table)
    store.write(records.where(F.col(RECORD).isNotNull()).select("source_file", F.col(RECORD).alias("record")), quarantine)
