"""Aggregations behind the reports: quarter pivots, groups above a mean, top-k.

All aggregates here are algebraic (count, count_if, sum, avg), so Spark
combines them per task before the shuffle; a hot group costs one partial
record per task, not one record per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def quarter_counts(df: DataFrame, keys: Sequence[str], quarter: Column | str) -> DataFrame:
    """One row per key group with zero-filled Q1..Q4 counts.

    ``count_if`` gives 0 for an empty quarter of a present group, which a
    ``pivot().count()`` would leave NULL.
    """
    q = F.col(quarter) if isinstance(quarter, str) else quarter
    return df.groupBy(*keys).agg(
        *[F.count_if(q == i + 1).alias(name) for i, name in enumerate(QUARTERS)]
    )


def count_rows(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group, repeats included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def above_mean(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of ``value`` over ``df``.

    The mean is an uncorrelated scalar subquery over the same (already
    aggregated) table, so Spark computes it once and reuses the exchange.
    With no rows, or when all rows tie, nothing is kept.
    """
    mean = df.agg(F.avg(value)).scalar()
    return df.where(F.col(value) > mean)


def above_group_mean(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows strictly above the mean of ``value`` within their group."""
    w = Window.partitionBy(*group)
    return (
        df.withColumn("_group_mean", F.avg(value).over(w))
        .where(F.col(value) > F.col("_group_mean"))
        .drop("_group_mean")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with a gapless 1-based rank.

    ``orderBy(...).limit(k)`` plans as a take-ordered operator that keeps k
    rows per task; the rank is then numbered over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
