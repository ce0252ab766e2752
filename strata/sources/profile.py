"""What lies in a landing folder: rows and column types of every delivered CSV file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.rules import is_int, parse_hire_time
from strata.operators.setops import union_all
from strata.sources.csv import read_csv_text
from strata.sources.files import below, list_folder, path_below


@dataclass(frozen=True)
class CsvSource:
    """A file or folder of files, named by its path below the landing folder."""

    path: str
    columns: Sequence[str]
    header: bool


def _column_profile(name: str) -> Column:
    """Counts of a column's non-empty fields: all, integers, times, and neither."""
    field = F.col(name)
    filled = F.coalesce(field != "", F.lit(False))
    integer, time = filled & is_int(name), filled & parse_hire_time(name).isNotNull()
    return F.struct(
        F.count_if(filled).alias("filled"),
        F.count_if(integer).alias("integers"),
        F.count_if(time).alias("times"),
        F.count_if(filled & ~integer & ~time).alias("texts"),
    )


def _type(column: Column) -> Column:
    filled = column["filled"]
    return (
        F.when((filled > 0) & (column["integers"] == filled), "int")
        .when((filled > 0) & (column["times"] == filled), "timestamp")
        .otherwise("string")
    )


def profile_folder(spark: SparkSession, root: str, sources: Sequence[CsvSource]) -> DataFrame:
    """One row per file of the sources: records, column types and fields that are plain text.

    A column is ``int`` or ``timestamp`` if all its non-empty fields are, else
    ``string``.  Every source is read in one pass over all its files, with or
    without a header as it requires.  A file without records has ``string``
    columns, and a file without a byte has no columns.
    """
    listing = list_folder(spark, root).select(below(F.col("file_path"), root).alias("file_path"), "size_bytes")
    profiles = []
    for source in sources:
        path = f"{root.rstrip('/')}/{source.path}"
        lines = read_csv_text(spark, path, source.columns, source.header, recursive=True)
        counted = (
            lines.withColumn("file_path", path_below(root))
            .groupBy("file_path")
            .agg(
                F.count(F.lit(1)).alias("data_rows"),
                F.array(*[_column_profile(c) for c in source.columns]).alias("columns"),
            )
        )
        listed = listing.where(F.col("file_path").startswith(source.path))
        profiles.append(_per_file(listed.join(counted, "file_path", "left"), len(source.columns)))
    return union_all(profiles)


def _per_file(files: DataFrame, width: int) -> DataFrame:
    types = F.coalesce(F.transform("columns", _type), F.array_repeat(F.lit("string"), width))
    texts = F.coalesce(F.transform("columns", lambda c: c["texts"]), F.array_repeat(F.lit(0).cast("bigint"), width))
    has_bytes = F.col("size_bytes") > 0
    return files.select(
        "file_path",
        F.coalesce("data_rows", F.lit(0).cast("bigint")).alias("data_rows"),
        F.when(has_bytes, types).otherwise(F.array().cast("array<string>")).alias("types"),
        F.when(has_bytes, texts).otherwise(F.array().cast("array<bigint>")).alias("text_fields"),
    )
