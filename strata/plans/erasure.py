"""Erasing the rows of people who asked for it, from tables and from their backups."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import int_value
from strata.operators.lookup import KeyStats, distinct_keys, key_stats, lookup
from strata.sources import files, snapshots
from strata.sources.tables import TableStore


def erase_people(store: TableStore, tables: Sequence[str], backup_base: str, requested: DataFrame, request: str) -> DataFrame:
    """Erase all rows with a requested ``id`` from ``tables`` and from their Avro snapshots.

    An id stored as text counts by its integer value, so ``' 700 '`` goes and
    ``'700.0'`` stays.  All other rows stay as they were, in a snapshot too
    if it is older than its table.  Returns ``table_name, erased_rows,
    remaining_rows, snapshot_rows``.

    ``request`` names the request.  The rows to keep are stored before any
    file is replaced, so a run that was stopped is repeated under the same
    name and ends the same; a finished one changes nothing when repeated.
    Give later requests names of their own.  Readers may see a table empty
    while it is replaced, and no load may write to it meanwhile.

    The requested ids are stored first too, since they may come from the very
    tables that lose them; a repeated run goes by the stored ones.
    """
    spark, listed = store.spark, f"{store.root}/_erasure/{request}/ids"
    if not files.exists(spark, listed):
        staged = _staging(store)
        distinct_keys(requested.select(F.col("id").cast("int").alias("_requested")), "_requested").write.parquet(staged)
        files.rename(spark, staged, listed)
    ids = spark.read.schema("_requested int").parquet(listed)
    stats = key_stats(ids, "_requested")
    counts = []
    for table in tables:
        path = snapshots.snapshot_path(backup_base, table)
        folder = f"{store.root}/_erasure/{request}/{table}"
        before, after = _replace_by_kept(
            store,
            f"{folder}/table",
            lambda: _kept(store.read(table), ids, stats),
            lambda: store.count(table),
            lambda rows: rows.write.insertInto(table, overwrite=True),
        )
        _, in_snapshot = _replace_by_kept(
            store,
            f"{folder}/snapshot",
            lambda: _kept(snapshots.read_avro(spark, path), ids, stats),
            lambda: snapshots.read_avro(spark, path).count(),
            lambda rows: snapshots.write_avro(rows, path),
        )
        counts.append((table, before - after, after, in_snapshot))
    return spark.createDataFrame(
        counts, "table_name string, erased_rows bigint, remaining_rows bigint, snapshot_rows bigint"
    )


def _staging(store: TableStore) -> str:
    return f"{store.root}/_erasure/_staging/{uuid.uuid4().hex}"


def _kept(rows: DataFrame, ids: DataFrame, stats: KeyStats) -> DataFrame:
    probed = rows.withColumn("_id", int_value(F.col("id").cast("string")))
    return lookup(probed, ids, "_id", "_requested", stats).where("_requested IS NULL").select(*rows.columns)


def _replace_by_kept(
    store: TableStore,
    folder: str,
    kept: Callable[[], DataFrame],
    count: Callable[[], int],
    replace: Callable[[DataFrame], None],
) -> tuple[int, int]:
    """Replace one table or snapshot by the rows it keeps; its rows before and after.

    ``folder`` tells a repeated run how far the last one came: it appears with
    all rows to keep, and gets a mark once they are in place.
    """
    spark = store.spark
    if not files.exists(spark, folder):
        staged = _staging(store)
        kept().write.parquet(f"{staged}/rows")
        counts = [(count(), spark.read.parquet(f"{staged}/rows").count())]
        spark.createDataFrame(counts, "before bigint, after bigint").write.parquet(f"{staged}/counts")
        files.rename(spark, staged, folder)
    rows = spark.read.parquet(f"{folder}/rows")
    if not files.exists(spark, f"{folder}/replaced"):
        replace(rows)
        files.create_empty(spark, f"{folder}/replaced")
    # The copy is emptied, since people it holds may ask for erasure later.
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{folder}/rows")
    return tuple(spark.read.parquet(f"{folder}/counts").first())
