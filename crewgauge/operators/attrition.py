"""Attrition score analyses: group summaries, trends, scenario comparisons and backtests.

Risk scores have two decimals and lie within 0..100, so there are at most 10,001 distinct values. Exact
percentiles and ROC AUC can therefore be computed from a small histogram instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.functions import scores
from crewgauge.functions.dates import snapshot_month
from crewgauge.operators.exits import exited_within, with_days_to_exit
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import broadcast_limit, materialize
from crewgauge.operators.scoring import RISK, RISK_BUCKET, with_attrition_risk
from crewgauge.operators.skew import aggregate_by_key_and_period
from crewgauge.operators.snapshots import drop_nulls, drop_null_keys
from crewgauge.rules import DEFAULT_RULES, AttritionRules
from crewgauge.schema import DATE, EMPLOYEE_ID, SNAPSHOT_MONTH, BUSINESS_UNIT

# One 32-byte row per possible risk score.
_HISTOGRAM_BYTES_PER_MONTH = 10_001 * 32


def risk_summary() -> list[Column]:
    """Return the ``row_count``, ``high_rows`` and ``mean_risk`` aggregate expressions for scored rows."""
    return [
        F.count("*").alias("row_count"),
        F.count_if(F.col(RISK_BUCKET) == scores.HIGH).alias("high_rows"),
        F.avg(RISK).alias("mean_risk"),
    ]


def risk_heatmap(
    df: DataFrame,
    by: str = BUSINESS_UNIT,
    rules: AttritionRules = DEFAULT_RULES.attrition,
) -> DataFrame:
    """Return the employee count, mean risk and share of high-risk rows per group and month."""
    grouped = with_attrition_risk(df, rules).groupBy(by, snapshot_month())
    row_count, *risk_aggs = risk_summary()
    summary = grouped.agg(
        row_count, F.count_distinct(EMPLOYEE_ID).alias("employees"), *risk_aggs
    )
    return summary.withColumn("high_share", F.col("high_rows") / F.col("row_count"))


def compare_scenarios(
    df: DataFrame, scenarios: Mapping[str, AttritionRules], by: str = BUSINESS_UNIT
) -> DataFrame:
    """Compute bucket counts and mean risk per group for each scenario's rules, in a single scan."""
    scenario_aggs = []
    for index, (name, rules) in enumerate(scenarios.items()):
        risk_col = f"_risk_{index}"
        bucket_col = f"_bucket_{index}"
        df = with_attrition_risk(df, rules).withColumnsRenamed(
            {RISK: risk_col, RISK_BUCKET: bucket_col}
        )
        metrics = [*scores.band_counts(bucket_col), F.avg(risk_col).alias("mean_risk")]
        scenario_aggs.append(
            F.struct(F.lit(name).alias("scenario"), F.col(by), *metrics)
        )
    return (
        df.groupBy(by)
        .agg(F.array(*scenario_aggs).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def risk_timelines(
    df: DataFrame, period: str = DATE, rules: AttritionRules = DEFAULT_RULES.attrition
) -> DataFrame:
    """Return each employee's maximum risk per ``snapshot_date`` or ``snapshot_month``, partitioned by employee."""
    scored = with_attrition_risk(drop_null_keys(df), rules).withColumn(
        SNAPSHOT_MONTH, snapshot_month()
    )
    return aggregate_by_key_and_period(
        scored.select(EMPLOYEE_ID, period, RISK),
        EMPLOYEE_ID,
        period,
        F.max(RISK).alias(RISK),
    )


def bucket_migration(
    df: DataFrame, rules: AttritionRules = DEFAULT_RULES.attrition
) -> DataFrame:
    """Count employees for each risk bucket transition between consecutive calendar months."""
    window = Window.partitionBy(EMPLOYEE_ID).orderBy(SNAPSHOT_MONTH)
    lag_cols = {
        "_month_before": F.lag(SNAPSHOT_MONTH).over(window),
        "_risk_before": F.lag(RISK).over(window),
    }
    transitions = (
        risk_timelines(df, SNAPSHOT_MONTH, rules)
        .withColumns(lag_cols)
        .filter(F.add_months("_month_before", 1) == F.col(SNAPSHOT_MONTH))
        .groupBy(
            SNAPSHOT_MONTH,
            scores.band("_risk_before", rules).alias("from_bucket"),
            scores.band(RISK, rules).alias("to_bucket"),
        )
        .agg(F.count("*").alias("employees"))
    )
    from_bucket_total = F.sum("employees").over(
        Window.partitionBy(SNAPSHOT_MONTH, "from_bucket")
    )
    return transitions.withColumn("from_share", F.col("employees") / from_bucket_total)


def risk_percentiles(
    df: DataFrame, rules: AttritionRules = DEFAULT_RULES.attrition
) -> DataFrame:
    """For each employee and date, compute the percentage of that month's cases with a strictly lower risk.

    The number of months bounds the histogram size. If that bound is within the broadcast limit, the histogram
    and the result reuse the same shuffle; otherwise the cases are materialized first.
    """
    valid = drop_null_keys(df)
    join_keys = [SNAPSHOT_MONTH, RISK]
    max_risks = (
        with_attrition_risk(valid, rules)
        .groupBy(EMPLOYEE_ID, DATE)
        .agg(F.max(RISK).alias(RISK))
    )
    cases = drop_nulls(
        max_risks.withColumn(SNAPSHOT_MONTH, snapshot_month()), SNAPSHOT_MONTH
    )
    if valid.select(
        snapshot_month()
    ).distinct().count() * _HISTOGRAM_BYTES_PER_MONTH <= broadcast_limit(
        df.sparkSession
    ):
        ranked = cases.join(
            F.broadcast(_build_percentile_lookup(cases)), join_keys, "left"
        )
    else:
        cases = materialize(cases).frame
        ranked = join_lookup(cases, _build_percentile_lookup(cases), join_keys)
    return ranked.select(EMPLOYEE_ID, DATE, RISK, "risk_percentile")


def _build_percentile_lookup(cases: DataFrame) -> DataFrame:
    month_window = Window.partitionBy(SNAPSHOT_MONTH)
    count_below = F.sum("count").over(month_window.orderBy(RISK)) - F.col("count")
    percentile = count_below * 100 / F.sum("count").over(month_window)
    return (
        cases.groupBy(SNAPSHOT_MONTH, RISK)
        .count()
        .select(SNAPSHOT_MONTH, RISK, percentile.alias("risk_percentile"))
    )


def backtest(
    df: DataFrame,
    separations: DataFrame,
    horizons: Sequence[int] = tuple(scores.HORIZON_FACTORS),
    rules: AttritionRules = DEFAULT_RULES.attrition,
) -> DataFrame:
    """Compute the observed attrition rate per risk bucket and horizon, and the score's ROC AUC per horizon.

    ``auc`` is the probability that a leaver had a higher risk than a stayer, with ties counting as half.
    """
    horizon_aggs = [
        F.struct(
            F.lit(days).alias("horizon_days"),
            F.count_if(exited_within(days)).alias("leavers"),
        )
        for days in horizons
    ]
    histogram = (
        with_days_to_exit(risk_timelines(df, DATE, rules), separations)
        .groupBy(RISK)
        .agg(F.count("*").alias("cases"), F.array(*horizon_aggs).alias("outcomes"))
        .select(RISK, "cases", F.inline("outcomes"))
        .withColumn("stayers", (F.col("cases") - F.col("leavers")).cast("double"))
    )
    horizon_window = Window.partitionBy("horizon_days")
    stayers_below = (
        F.sum("stayers").over(horizon_window.orderBy(RISK)) - F.col("stayers") / 2
    )
    buckets = (
        histogram.withColumn("wins", F.col("leavers") * stayers_below)
        .groupBy("horizon_days", scores.band(RISK, rules).alias(RISK_BUCKET))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("cases", "leavers", "stayers", "wins")
            )
        )
    )
    pair_count = F.sum("leavers").over(horizon_window) * F.sum("stayers").over(
        horizon_window
    )
    auc = F.try_divide(F.sum("wins").over(horizon_window), pair_count)
    return buckets.withColumns(
        {"leave_rate": F.col("leavers") / F.col("cases"), "auc": auc}
    ).drop("stayers", "wins")
