"""Attrition queries: risk scores, their drivers and backtesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewgauge.config import load_scenarios
from crewgauge.operators import attrition
from crewgauge.operators.explain import explain_attrition
from crewgauge.operators.scoring import attrition_table
from crewgauge.queries.sql import (
    KEYS_NOT_NULL,
    WITH_CURATED,
    score_band,
    effect,
    rounded,
)
from crewgauge.rules import DEFAULT_RULES
from crewgauge.sources.extracts import SEPARATIONS, read_extract, read_workforce


def attrition_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30-, 60- and 90-day attrition risk and the risk bucket for each snapshot."""
    return attrition_table(read_workforce(spark, folder))


ATTRITION_RISK_SQL = f"""{WITH_CURATED}
    SELECT employee_id, tenure_months, salary_change_pct, promotion_count_12m, performance_rating,
           manager_changes_12m, internal_moves_12m, absence_days_90d, engagement_score,
           risk_30_days, risk_60_days, risk_90_days, attrition_risk_bucket
    FROM scored
"""


def attrition_custom_weights(
    spark: SparkSession, folder: str, scenario_file: str | None = None
) -> DataFrame:
    """Compare each business unit's risk bucket distribution under the default and custom features and weights."""
    scenarios = {
        name: rules.attrition for name, rules in load_scenarios(scenario_file).items()
    }
    return attrition.compare_scenarios(
        read_workforce(spark, folder), {"shipped": DEFAULT_RULES.attrition} | scenarios
    )


ATTRITION_CUSTOM_WEIGHTS_SQL = f"""{WITH_CURATED}, sums AS (
        SELECT 'shipped' AS scenario, business_unit, points FROM scored
        UNION ALL
        SELECT 'custom', business_unit,
               0.2e0 * coalesce(tenure_months, 0) + 3 * coalesce(absence_days_90d, 0)
               + 12 * coalesce(manager_changes_12m, 0) - 0.3e0 * coalesce(engagement_score, 0)
               + 0.5e0 * coalesce(hiring_velocity_score, 0)
        FROM workforce
        UNION ALL
        SELECT 'unweighted', business_unit,
               coalesce(absence_days_90d, 0) + coalesce(manager_changes_12m, 0) + coalesce(tenure_months, 0)
        FROM workforce
    )
    SELECT scenario, business_unit, count(*) FILTER (risk >= 75) AS high_rows,
           count(*) FILTER (risk >= 40 AND risk < 75) AS medium_rows, count(*) FILTER (risk < 40) AS low_rows,
           avg(risk) AS mean_risk
    FROM (SELECT *, {rounded("least(100, greatest(0, points))", 2)} AS risk FROM sums) GROUP BY ALL
"""


def attrition_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean risk and the share of high-risk rows by business unit and month."""
    return attrition.risk_heatmap(read_workforce(spark, folder))


ATTRITION_HEATMAP_SQL = f"""{WITH_CURATED}
    SELECT business_unit, snapshot_month, count(*) AS row_count, count(DISTINCT employee_id) AS employees,
           count(*) FILTER (risk_60_days >= 75) AS high_rows, avg(risk_60_days) AS mean_risk,
           high_rows / count(*) AS high_share
    FROM scored GROUP BY business_unit, snapshot_month
"""


def attrition_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's contribution to each score, relative to the company mean."""
    return explain_attrition(read_workforce(spark, folder))


ATTRITION_DRIVERS_SQL = f"""{WITH_CURATED}, effects AS (
        SELECT employee_id, snapshot_date, {rounded("points", 2)} AS raw_score,
               avg({rounded("points", 2)}) OVER () AS base_score,
               {effect("tenure_months", 0.6)} AS tenure_effect,
               {effect("salary_change_pct", 0.5)} AS salary_effect,
               {effect("promotion_count_12m", -0.7)} AS promotion_effect,
               {effect("performance_rating", -0.4)} AS rating_effect,
               {effect("manager_changes_12m", 0.7)} AS manager_effect,
               {effect("internal_moves_12m", -0.5)} AS moves_effect,
               {effect("absence_days_90d", 0.6)} AS absence_effect,
               {effect("engagement_score", -0.6)} AS engagement_effect
        FROM scored
    )
    SELECT * EXCLUDE (listed),
           ['tenure_months', 'salary_change_pct', 'promotion_count_12m', 'performance_rating', 'manager_changes_12m',
            'internal_moves_12m', 'absence_days_90d', 'engagement_score'][list_position(listed, list_max(listed))]
               AS top_driver
    FROM (SELECT *, [tenure_effect, salary_effect, promotion_effect, rating_effect, manager_effect, moves_effect,
                     absence_effect, engagement_effect] AS listed FROM effects)
"""


def risk_bucket_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count month-over-month employee transitions between risk buckets."""
    return attrition.bucket_migration(read_workforce(spark, folder))


RISK_BUCKET_MIGRATION_SQL = f"""{WITH_CURATED}, buckets AS (
        SELECT employee_id, snapshot_month, {score_band("max(risk_60_days)", 75, 40)} AS bucket
        FROM scored WHERE {KEYS_NOT_NULL} GROUP BY employee_id, snapshot_month
    )
    SELECT later.snapshot_month, earlier.bucket AS from_bucket, later.bucket AS to_bucket, count(*) AS employees,
           count(*) / sum(count(*)) OVER (PARTITION BY later.snapshot_month, earlier.bucket) AS from_share
    FROM buckets AS earlier JOIN buckets AS later
      ON later.employee_id = earlier.employee_id AND later.snapshot_month = earlier.snapshot_month + INTERVAL 1 MONTH
    GROUP BY later.snapshot_month, earlier.bucket, later.bucket
"""

_WITH_CASES = f"""{WITH_CURATED}, cases AS (
        SELECT employee_id, snapshot_date, snapshot_month, max(risk_60_days) AS risk_60_days
        FROM scored WHERE {KEYS_NOT_NULL} GROUP BY ALL
    )
"""


def attrition_risk_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each score's percentile within its month, which is more informative than the uncalibrated score."""
    return attrition.risk_percentiles(read_workforce(spark, folder))


ATTRITION_RISK_PERCENTILES_SQL = f"""{_WITH_CASES}
    SELECT employee_id, snapshot_date, risk_60_days,
           100 * (rank() OVER (PARTITION BY snapshot_month ORDER BY risk_60_days) - 1)
               / count(*) OVER (PARTITION BY snapshot_month) AS risk_percentile
    FROM cases
"""


def attrition_score_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the risk buckets against actual separations within 30, 60 and 90 days."""
    return attrition.backtest(
        read_workforce(spark, folder), read_extract(spark, folder, SEPARATIONS)
    )


ATTRITION_SCORE_BACKTEST_SQL = f"""{_WITH_CASES}, outcomes AS (
        SELECT *, EXISTS (
            SELECT 1 FROM separations AS s
            WHERE s.employee_id = c.employee_id AND s.separation_date - c.snapshot_date BETWEEN 1 AND c.horizon_days
        ) AS gone
        FROM (SELECT *, unnest([30, 60, 90]) AS horizon_days FROM cases) AS c
    ), ranked AS (
        SELECT *, rank() OVER (PARTITION BY horizon_days ORDER BY risk_60_days)
                  + (count(*) OVER (PARTITION BY horizon_days, risk_60_days) - 1) / 2 AS middle_rank
        FROM outcomes
    ), areas AS (
        SELECT horizon_days, count(*) FILTER (gone) AS n,
               (sum(middle_rank) FILTER (gone) - n * (n + 1) / 2) / nullif(n * (count(*) - n), 0) AS auc
        FROM ranked GROUP BY horizon_days
    )
    SELECT horizon_days, {score_band("risk_60_days", 75, 40)} AS attrition_risk_bucket, count(*) AS cases,
           count(*) FILTER (gone) AS leavers, avg(gone::INT) AS leave_rate, any_value(auc) AS auc
    FROM outcomes JOIN areas USING (horizon_days) GROUP BY ALL
"""
