"""Employee-level metrics: latest scores and distinct employee counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.functions.dates import latest_month
from crewgauge.functions.literals import append_zero_row
from crewgauge.functions.numeric import sum_columns
from crewgauge.operators.health import SCORE_MEANS, with_all_scores
from crewgauge.operators.pay import ANOMALY_SCORE, materialize_band_stats
from crewgauge.operators.scoring import FLIGHT_SCORE, RISK
from crewgauge.operators.skew import SALT
from crewgauge.operators.snapshots import first_per_key, drop_null_keys
from crewgauge.rules import DEFAULT_RULES, Rules
from crewgauge.schema import DATE, EMPLOYEE_ID, SNAPSHOT_KEY, BUSINESS_UNIT


def latest_scores(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per employee with the four scores on their latest date, taking each score's maximum on ties.

    Each input partition emits only its latest date per employee. This reduces shuffle volume and keeps
    the rows of a shared placeholder id distributed across many tasks.
    """
    scored = drop_null_keys(
        with_all_scores(df, rules, materialize_band_stats(df, rules.pay))
    )
    scored = scored.select(
        *SNAPSHOT_KEY, BUSINESS_UNIT, *SCORE_MEANS, F.spark_partition_id().alias(SALT)
    )
    recency_rank = F.rank().over(
        Window.partitionBy(EMPLOYEE_ID, SALT).orderBy(F.desc(DATE))
    )
    daily_scores = (
        scored.withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("snapshot_rows"),
            F.min(BUSINESS_UNIT).alias(BUSINESS_UNIT),
            *(F.max(score).alias(score) for score in SCORE_MEANS),
        )
    )
    latest_df = first_per_key(daily_scores, [EMPLOYEE_ID], [F.desc(DATE)])
    rules_by_score = {
        RISK: rules.attrition,
        FLIGHT_SCORE: rules.flight,
        ANOMALY_SCORE: rules.pay,
    }
    alert_count = sum_columns(
        F.when(F.col(score) >= score_rules.high_threshold, 1).otherwise(0)
        for score, score_rules in rules_by_score.items()
    )
    status_cols = {
        "is_current": F.col(DATE) >= latest_month(df),
        "high_alerts": alert_count,
    }
    return latest_df.withColumns(status_cols)


def approx_distinct_employees(df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct employee counts per unit and quarter, per unit, per quarter and overall.

    Each unit and quarter gets a HyperLogLog sketch of 2 ** ``precision`` registers (0.8% standard error by
    default). Totals are unions of those sketches, so the table is scanned once and no ids are shuffled.
    """
    sketches = (
        drop_null_keys(df)
        .groupBy(BUSINESS_UNIT, F.trunc(DATE, "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(EMPLOYEE_ID, precision).alias("people"),
        )
    )
    # Indexed by grouping id: the high bit is set when units are rolled up, the low bit when quarters are.
    rollup_levels = F.lit(["unit_quarter", "unit", "quarter", "company"])
    totals = (
        append_zero_row(sketches, "rows")
        .cube(BUSINESS_UNIT, "quarter_start")
        .agg(
            F.get(rollup_levels, F.grouping_id().cast("int")).alias("rollup_level"),
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("approx_employees"),
        )
    )
    filtered = totals.filter("row_count > 0 OR rollup_level = 'company'")
    return filtered.select(
        "rollup_level", BUSINESS_UNIT, "quarter_start", "row_count", "approx_employees"
    )
