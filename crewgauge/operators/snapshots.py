"""Filtering and deduplication of snapshots for analysis."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.functions.dates import latest_month
from crewgauge.functions.names import quoted
from crewgauge.schema import CHANGE_ID, DATE, SNAPSHOT_KEY

HISTORY_DAYS = 360


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null employee id or date."""
    return drop_nulls(df, *SNAPSHOT_KEY)


def filter_latest_month(df: DataFrame) -> DataFrame:
    """Filter to the table's latest calendar month."""
    return df.filter(F.col(DATE) >= latest_month(df))


def filter_recent_history(
    df: DataFrame,
    as_of: dt.date | None = None,
    days: int = HISTORY_DAYS,
    date_col: str = DATE,
) -> DataFrame:
    """Keep rows dated at most ``days`` before ``as_of`` (today by default), including any dated after it."""
    reference_date = F.current_date() if as_of is None else F.lit(as_of)
    return df.filter(F.col(quoted(date_col)) >= F.date_sub(reference_date, days))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order. Rows with a null in any key column are dropped.

    Spark keeps only each task's first row per key before the shuffle, so hot keys stay cheap.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
    )
    return (
        drop_nulls(df, *keys)
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEY,
    sequence_cols: Sequence[str] = (CHANGE_ID,),
) -> DataFrame:
    """Return the latest change per key, deduplicating redelivered records."""
    return first_per_key(
        changes, keys, [F.desc_nulls_last(quoted(name)) for name in sequence_cols]
    )
