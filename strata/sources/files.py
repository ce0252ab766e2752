"""Folder listings and file-system steps through Hadoop's FileSystem API.

Paths may be on any file system Spark can reach (local, HDFS, object
stores), so these helpers go through the JVM's Hadoop ``FileSystem`` of the
session rather than Python's ``os`` module.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def has_match(spark: SparkSession, pattern: str) -> bool:
    fs, jpath = _fs(spark, pattern)
    found = fs.globStatus(jpath)
    return found is not None and len(found) > 0


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match a pattern."""
    fs, jpath = _fs(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(jpath) or ()]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder; on HDFS and local disks this is one atomic step."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def create_empty(spark: SparkSession, path: str) -> None:
    """Make a file without content; fails if the path exists."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    fs, jpath = _fs(spark, path)
    fs.setTimes(jpath, int(millis), -1)


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, empty ones included, with its size and modification time.

    The listing is done by Spark's file index (in parallel for large
    folders); file contents are never read.  The file source has no rows for
    empty files, so those are found among the index's paths and looked up
    one by one.  Names starting with ``_`` or ``.`` are not data and left out.
    """
    table = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    listing = table.select(
        plain_path("path").alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modification_time"),
    )
    paths = spark.createDataFrame([(p,) for p in table.inputFiles()], "uri string")
    paths = paths.select(plain_path(decoded("uri")).alias("file_path"))
    empty = []
    for row in paths.join(listing, "file_path", "left_anti").collect():
        fs, jpath = _fs(spark, row[0])
        empty.append((row[0], 0, fs.getFileStatus(jpath).getModificationTime()))
    rows = spark.createDataFrame(empty, "file_path string, size_bytes bigint, millis bigint")
    return listing.unionByName(
        rows.select("file_path", "size_bytes", F.timestamp_millis("millis").alias("modification_time"))
    )


def decoded(uri: str) -> Column:
    """A path from its URI form, in which a space is ``%20`` and a plus is itself."""
    return F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))


def plain_path(path: Column | str) -> Column:
    """The path with one slash after ``file:``, as Hadoop writes it."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def below(path: Column, root: str) -> Column:
    """The part of each path that comes after the folder ``root``."""
    folder = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(path, f"(?s){re.escape(folder)}/(.*)$", 1)


def path_below(root: str) -> Column:
    """Each row's file, relative to ``root``, in a table read from files below it."""
    return below(decoded("_metadata.file_path"), root)
