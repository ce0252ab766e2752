"""UTC calendar fields of timestamps, independent of the session time zone.

Spark's ``year``/``quarter`` on a timestamp use the session time zone.  The
reports are defined in UTC, so these helpers go through the UTC calendar date
(days since the epoch), which is a pure function of the instant.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc
_SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    days = F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_quarter(ts: Column | str) -> Column:
    return F.quarter(utc_date(ts))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the instant's UTC calendar month, as a date."""
    return F.trunc(utc_date(ts), "month")


def year_start(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=UTC)


def in_year(ts: Column | str, year: int) -> Column:
    """Half-open range test [year-01-01, (year+1)-01-01) in UTC.

    A range on the timestamp (rather than ``year(ts) = n``) lets Parquet push
    both bounds into the scan when the column is stored as a timestamp.
    """
    ts = _col(ts)
    return (ts >= F.lit(year_start(year))) & (ts < F.lit(year_start(year + 1)))


def hire_text_may_fall_in_year(text: Column | str, year: int) -> Column:
    """Cheap pre-filter on raw hire time text for a year.

    A well-formed hire time starts with its local date, and a zone offset
    moves the instant by less than a day, so an instant in ``year`` can only
    come from text starting with that year, with the last day of the year
    before or with the first day of the year after.  ``startswith`` is pushed
    into the Parquet scan, so row groups of other years are skipped.
    """
    text = _col(text)
    return (
        text.startswith(f"{year:04d}-")
        | text.startswith(f"{year - 1:04d}-12-31")
        | text.startswith(f"{year + 1:04d}-01-01")
    )

