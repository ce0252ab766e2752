"""Layered catalog tables (bronze, silver, gold, logs) stored under one root.

Each table ``layer.name`` is a managed table of Spark's catalog, stored at
``<root>/<layer>/<name>``: the layer is a database whose folder decides where
its tables lie, so nothing lands in the working directory.  A restart in a new
session, whose catalog forgot the tables, moves their old files aside to
``<root>/_replaced`` instead of failing on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.sources import files

LAYERS = ("bronze", "silver", "gold", "logs")
DEFAULT_FORMAT = "parquet"


def _same_path(one: str, other: str) -> bool:
    """Whether two paths agree, with or without a scheme such as ``file:``."""
    return one.rsplit(":", 1)[-1].strip("/") == other.rsplit(":", 1)[-1].strip("/")


class TableStore:
    """Write and read ``layer.name`` tables under ``root`` in format ``fmt``.

    Parquet is the default; pass ``fmt="delta"`` where the Delta Lake
    package is installed.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = DEFAULT_FORMAT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def location(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def create_layers(self, layers: Iterable[str] = LAYERS) -> None:
        """Create the layer namespaces if missing, and have new tables stored under this root."""
        for layer in layers:
            folder = f"{self.root}/{layer}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{folder}'")
            if not _same_path(self.spark.catalog.getDatabase(layer).locationUri, folder):
                self.spark.sql(f"ALTER DATABASE {layer} SET LOCATION '{folder}'")

    def write(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        **options: str | int,
    ) -> None:
        """Replace the table's contents with ``df`` (overwrite, never append).

        ``options`` are passed to Spark's writer.
        """
        layer = table.split(".", 1)[0]
        self.create_layers([layer])
        if not self.has(table) and files.exists(self.spark, self.location(table)):
            files.rename(self.spark, self.location(table), f"{self.root}/_replaced/{table}-{uuid.uuid4().hex[:12]}")
        writer = df.write.format(self.fmt).mode("overwrite").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)

    def has(self, table: str) -> bool:
        """Whether the catalog has this table, stored under this root."""
        if not self.spark.catalog.tableExists(table):
            return False
        details = self.spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()
        return details is not None and _same_path(details["data_type"], self.location(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(table)

    def count(self, table: str) -> int:
        return self.spark.table(table).count()


def table_counts(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` read back from the catalog.

    Each count reads only Parquet footers and row-group metadata.
    """
    rows = [(t, spark.table(t).count()) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
