"""Observed turnover and retention: the outcomes that the attrition and flight risk scores try to predict.

Both analyses count employee-months. An exit is attributed to the month before it occurs, which is
the employee's last fully observed month. If a month is missing from the table, its exits are
therefore excluded too and the rates stay unbiased.

A month's outcome is observed only if exits were recorded through the end of the next month. ``observed_until``
is the last date covered by the separations data, and defaults to the latest exit date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.functions.dates import month_index, month_start, snapshot_month
from crewgauge.functions.numeric import as_double
from crewgauge.functions.scores import is_key_talent
from crewgauge.operators.exits import EXIT_DATE
from crewgauge.operators.snapshots import drop_null_keys
from crewgauge.rules import DEFAULT_RULES, FlightRules
from crewgauge.schema import EMPLOYEE_ID, SNAPSHOT_MONTH, BUSINESS_UNIT

_VOLUNTARY = "resignation"


def turnover(
    df: DataFrame,
    separations: DataFrame,
    window_months: int = 12,
    rules: FlightRules = DEFAULT_RULES.flight,
    observed_until: dt.date | None = None,
) -> DataFrame:
    """Compute headcount, next-month exits and annualized turnover per unit and month.

    A regretted exit is a resignation by key talent. ``annual_turnover`` is twelve times the exits per
    employee-month over the trailing ``window_months`` calendar months. The exit counts and the rate are
    null for months whose outcome is not yet observed.
    """
    employee_months = _employee_months(
        df,
        separations,
        F.min(BUSINESS_UNIT).alias(BUSINESS_UNIT),
        F.bool_or(is_key_talent(rules)).alias("key"),
    )
    outcomes = {
        "exits": "left",
        "resignations": "resigned",
        "regretted_exits": F.col("resigned") & F.col("key"),
    }
    monthly_counts = employee_months.groupBy(BUSINESS_UNIT, SNAPSHOT_MONTH).agg(
        F.count("*").alias("people"),
        *(F.count_if(outcome).alias(name) for name, outcome in outcomes.items()),
    )
    monthly_counts = monthly_counts.withColumn(
        "known", _is_outcome_observed(separations, observed_until)
    )
    monthly_counts = monthly_counts.withColumns(
        {name: F.when(F.col("known"), F.col(name)) for name in outcomes}
    )
    trailing_window = (
        Window.partitionBy(BUSINESS_UNIT)
        .orderBy(month_index(SNAPSHOT_MONTH))
        .rangeBetween(1 - window_months, 0)
    )
    rate = (
        F.sum("exits").over(trailing_window)
        * 12
        / F.sum("people").over(trailing_window)
    )
    return monthly_counts.withColumn(
        "annual_turnover", F.when(F.col("known"), rate)
    ).drop("known")


def survival(
    df: DataFrame,
    separations: DataFrame,
    by: str = "job_family",
    tenure_col: str = "tenure_months",
    observed_until: dt.date | None = None,
    tenure_range: tuple[float, float] = (0, 720),
) -> DataFrame:
    """Compute Kaplan-Meier curves: the fraction of each group's hires retained after each month of tenure.

    Employees are in the risk set only at tenures with a snapshot and an observed outcome. This handles left
    truncation (hired before the table begins) and right censoring (still employed). Tenures outside
    ``tenure_range``, zero to sixty years by default, are treated as placeholders and excluded.
    """
    whole_months = F.floor(F.min(as_double(tenure_col))).alias(tenure_col)
    valid_df = df.filter(as_double(tenure_col).between(*tenure_range))
    employee_months = _employee_months(
        valid_df, separations, F.min(by).alias(by), whole_months
    )
    observed_months = employee_months.filter(
        _is_outcome_observed(separations, observed_until)
    )
    risk_table = observed_months.groupBy(by, tenure_col).agg(
        F.count("*").alias("at_risk"), F.count_if("left").alias("exits")
    )
    hazards = risk_table.withColumn("hazard", F.col("exits") / F.col("at_risk"))
    return hazards.withColumn(
        "retained",
        F.product(1 - F.col("hazard")).over(Window.partitionBy(by).orderBy(tenure_col)),
    )


def _is_outcome_observed(
    separations: DataFrame, observed_until: dt.date | None
) -> Column:
    cutoff_date = (
        F.lit(observed_until)
        if observed_until
        else separations.select(F.max(EXIT_DATE)).scalar()
    )
    return F.last_day(F.add_months(SNAPSHOT_MONTH, 1)) <= cutoff_date


def _employee_months(
    df: DataFrame, separations: DataFrame, *aggregates: Column
) -> DataFrame:
    """Join employee-months to exits. Grouping both sides by the join keys avoids an extra shuffle and hot keys."""
    previous_month = F.add_months(month_start(EXIT_DATE), -1).alias(SNAPSHOT_MONTH)
    exits = separations.groupBy(EMPLOYEE_ID, previous_month).agg(
        F.lit(True).alias("left"),
        F.bool_or(F.lower(F.trim("reason")) == _VOLUNTARY).alias("resigned"),
    )
    return (
        drop_null_keys(df)
        .groupBy(EMPLOYEE_ID, snapshot_month())
        .agg(*aggregates)
        .join(exits, [EMPLOYEE_ID, SNAPSHOT_MONTH], "left")
    )
