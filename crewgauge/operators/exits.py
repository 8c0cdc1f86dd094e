"""Ground-truth exit labels for evaluating attrition scores and training models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewgauge.operators.snapshots import drop_nulls
from crewgauge.schema import DATE, EMPLOYEE_ID

EXIT_DATE = "separation_date"
DAYS_TO_EXIT = "days_to_exit"


def with_days_to_exit(df: DataFrame, separations_df: DataFrame) -> DataFrame:
    """Add the number of days from each row's date to the employee's next exit, or null if there is none.

    ``df`` has one row per employee and date, and exit dates are deduplicated per employee, so the
    data per join key on either side is bounded by the number of calendar days.

    A shuffle hash join keeps only one partition's exits in each task. Based on the small file sizes, Spark
    would otherwise broadcast millions of exits. Input from ``aggregate_by_key_and_period`` needs no
    additional shuffle or sort.
    """
    exits_df = (
        drop_nulls(separations_df, EMPLOYEE_ID, EXIT_DATE)
        .groupBy(EMPLOYEE_ID)
        .agg(F.collect_set(EXIT_DATE).alias("_exits"))
    )
    next_exit = F.array_min(
        F.filter("_exits", lambda exit_date: exit_date > F.col(DATE))
    )
    joined_df = df.join(exits_df.hint("shuffle_hash"), EMPLOYEE_ID, "left")
    return joined_df.withColumn(DAYS_TO_EXIT, F.datediff(next_exit, DATE)).drop(
        "_exits"
    )


def exited_within(days: int) -> Column:
    """Return whether a row from ``with_days_to_exit`` has an exit within the given number of days."""
    return F.coalesce(F.col(DAYS_TO_EXIT) <= days, F.lit(False))
