"""Intermediate tables in the shared folder, which outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import run_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a new folder and return them as read from there.

    What follows neither repeats the work behind ``rows`` nor can see another
    outcome of it.
    """
    folder = run_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
