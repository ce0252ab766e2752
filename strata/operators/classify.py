"""Classify rows once by ordered checks, then split on the outcome.

Instead of filtering on a condition and again on its negation, and taking
a union of the rejects, each row receives the reason of the first check it
fails (NULL when it passes all).  Accepted and rejected rows are then two
filters on that one column, so every row lands in exactly one output by
construction and the input is scanned once per plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """Reason of the first failing check, or NULL when every check passes.

    A check that evaluates to NULL counts as failed, so user-supplied rules
    can never make a row disappear from both sides of a split.
    """
    if not checks:
        return F.lit(None).cast("string")
    out = None
    for cond, reason in checks:
        failed = ~F.coalesce(cond, F.lit(False))
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def split(df: DataFrame, reason: str = "error_reason") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a classified table."""
    return df.where(F.col(reason).isNull()), df.where(F.col(reason).isNotNull())


def tag(df: DataFrame, reason: str, column: str = "error_reason") -> DataFrame:
    """Add a constant reason column, as reject logs carry."""
    return df.withColumn(column, F.lit(reason))
