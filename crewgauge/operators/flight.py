"""Flight risk reports: band rollups, key talent watchlists and consecutive high-risk months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.functions import scores
from crewgauge.functions.dates import latest_month, month_index, snapshot_month
from crewgauge.functions.literals import append_zero_row
from crewgauge.functions.numeric import as_double, stable_sum
from crewgauge.operators.scoring import FLIGHT_BAND, FLIGHT_SCORE, with_flight_risk
from crewgauge.operators.snapshots import drop_nulls, drop_null_keys
from crewgauge.rules import DEFAULT_RULES, FlightRules
from crewgauge.schema import EMPLOYEE_ID, SNAPSHOT_MONTH, BUSINESS_UNIT


def band_rollup(df: DataFrame, rules: FlightRules = DEFAULT_RULES.flight) -> DataFrame:
    """Count rows in each risk band by business unit and job family, with unit subtotals and a company total.

    Rows are pre-aggregated at the finest grain because the rollup triples its input.
    """
    high_risk_headcount = F.when(
        F.col(FLIGHT_BAND) == scores.HIGH, as_double("headcount", if_null=0)
    ).otherwise(0.0)
    aggregated_df = (
        with_flight_risk(df, rules)
        .groupBy(BUSINESS_UNIT, "job_family")
        .agg(
            *scores.band_counts(FLIGHT_BAND),
            stable_sum(high_risk_headcount).alias("high_headcount"),
            F.sum(FLIGHT_SCORE).alias("points"),
            F.count("*").alias("rows"),
        )
    )
    level = (
        F.when(F.grouping(BUSINESS_UNIT) == 1, "company")
        .when(F.grouping("job_family") == 1, "unit")
        .otherwise("family")
    )
    count_cols = ("high_rows", "medium_rows", "low_rows")
    rollup_df = (
        append_zero_row(aggregated_df, *count_cols, "high_headcount", "rows")
        .rollup(BUSINESS_UNIT, "job_family")
        .agg(
            level.alias("rollup_level"),
            *(F.sum(name).alias(name) for name in count_cols),
            stable_sum(F.col("high_headcount")).alias("high_headcount"),
            F.try_divide(F.sum("points"), F.sum("rows")).alias("mean_score"),
        )
    )
    filtered_df = rollup_df.filter("mean_score IS NOT NULL OR rollup_level = 'company'")
    return filtered_df.select(
        "rollup_level",
        BUSINESS_UNIT,
        "job_family",
        *count_cols,
        "high_headcount",
        "mean_score",
    )


def watchlist(
    df: DataFrame,
    top_n: int = 10,
    by: str = BUSINESS_UNIT,
    rules: FlightRules = DEFAULT_RULES.flight,
) -> DataFrame:
    """Return the ``top_n`` key employees per group, ranked by their maximum flight risk score in that group.

    Spark applies the rank limit within each task before the shuffle, so even a very large group
    shuffles only the top rows from each partition for the final ranking.
    """
    max_scores_df = (
        with_flight_risk(
            drop_nulls(df, EMPLOYEE_ID).filter(scores.is_key_talent(rules)), rules
        )
        .groupBy(by, EMPLOYEE_ID)
        .agg(F.max(FLIGHT_SCORE).alias(FLIGHT_SCORE))
    )
    rank = F.row_number().over(
        Window.partitionBy(by).orderBy(F.desc(FLIGHT_SCORE), EMPLOYEE_ID)
    )
    ranked_df = max_scores_df.select(
        by, rank.alias("watch_rank"), EMPLOYEE_ID, FLIGHT_SCORE
    ).filter(F.col("watch_rank") <= top_n)
    return ranked_df.withColumn(FLIGHT_BAND, scores.band(FLIGHT_SCORE, rules))


def high_risk_spells(
    df: DataFrame, min_months: int = 3, rules: FlightRules = DEFAULT_RULES.flight
) -> DataFrame:
    """Find spells of consecutive calendar months in which an employee reached the High band.

    Only High rows are shuffled. Uses the gaps-and-islands technique: the month index minus the
    per-employee row number is constant within a spell and serves as its ID.
    """
    valid_df = drop_null_keys(df)
    high_months_df = (
        with_flight_risk(valid_df, rules)
        .filter(F.col(FLIGHT_SCORE) >= rules.high_threshold)
        .groupBy(EMPLOYEE_ID, snapshot_month())
        .agg(F.max(FLIGHT_SCORE).alias(FLIGHT_SCORE))
    )
    spell_id = month_index(SNAPSHOT_MONTH) - F.row_number().over(
        Window.partitionBy(EMPLOYEE_ID).orderBy(SNAPSHOT_MONTH)
    )
    spells_df = (
        high_months_df.withColumn("_run", spell_id)
        .groupBy(EMPLOYEE_ID, "_run")
        .agg(
            F.min(SNAPSHOT_MONTH).alias("first_month"),
            F.max(SNAPSHOT_MONTH).alias("last_month"),
            F.count("*").cast("int").alias("spell_months"),
            F.max(FLIGHT_SCORE).alias("peak_score"),
        )
    )
    long_spells_df = spells_df.filter(F.col("spell_months") >= min_months).drop("_run")
    return long_spells_df.withColumn(
        "ongoing", F.col("last_month") == latest_month(valid_df)
    )
