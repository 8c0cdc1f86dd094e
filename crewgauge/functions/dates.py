"""Calendar arithmetic on snapshot dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewgauge.schema import DATE, SNAPSHOT_MONTH

_SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def snapshot_month() -> Column:
    """Return ``snapshot_date`` truncated to the month, aliased as ``snapshot_month``."""
    return month_start(DATE).alias(SNAPSHOT_MONTH)


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def latest_month(df: DataFrame, date_col: str = DATE) -> Column:
    """Return the first day of the latest month in ``df`` as a scalar subquery.

    Spark pushes predicates on this value down to the file scan, which then skips older row groups.
    """
    return df.select(month_start(F.max(date_col))).scalar()


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY)
    )
