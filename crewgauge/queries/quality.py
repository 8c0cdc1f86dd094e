"""Data quality checks on the inputs, before scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crewgauge.operators import quality
from crewgauge.queries.sql import KEYS_NOT_NULL, MONTH_EXPR, parse_number
from crewgauge.rules import DEFAULT_RULES
from crewgauge.schema import ColumnKind
from crewgauge.sources.extracts import (
    CURATED,
    WORKFORCE_FACT,
    read_extract,
    read_workforce,
)
from crewgauge.sources.star import RAW_FACT_COLUMNS


def input_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Check the raw workforce fact table's required columns for presence, nulls and unparseable numbers."""
    required_cols = RAW_FACT_COLUMNS | {"hiring_velocity_score": ColumnKind.MEASURE}
    return quality.column_quality_report(
        read_extract(spark, folder, WORKFORCE_FACT), required_cols
    )


INPUT_QUALITY_SQL = f"""
    WITH cells AS (
        SELECT column_name, cell, count(*) AS times,
               cell IS NOT NULL AND {parse_number("cell")} IS NULL AND column_name NOT IN (
                   'employee_id', 'snapshot_date', 'job_code', 'location_description', 'employee_function',
                   'position_title', 'gs', 'hr_sector') AS unreadable
        FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_workforce_snapshot)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))) GROUP BY column_name, cell
    )
    SELECT column_name, true AS present, coalesce(sum(times) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
           coalesce(sum(times) FILTER (unreadable), 0)::BIGINT AS unreadable_rows,
           first(cell ORDER BY times DESC, cell) FILTER (unreadable) AS top_unreadable
    FROM (DESCRIBE fact_workforce_snapshot) LEFT JOIN cells USING (column_name) GROUP BY column_name
    UNION ALL SELECT 'hiring_velocity_score', false, NULL, NULL, NULL
"""


def monthly_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the measures used in scoring for nulls and out-of-range values by month."""
    return quality.monthly_profile(read_workforce(spark, folder))


MONTHLY_QUALITY_PROFILE_SQL = f"""
    WITH cells AS (
        SELECT {MONTH_EXPR} AS snapshot_month,
               unnest(['performance_rating', 'engagement_score', 'hiring_velocity_score', 'diversity_ratio',
                       'absence_days_90d', 'headcount']) AS measure,
               unnest([performance_rating, engagement_score, hiring_velocity_score, diversity_ratio,
                       absence_days_90d, headcount])::DOUBLE AS cell,
               unnest([1, 0, 0, 0, 0, 0]) AS lowest, unnest([5, 100, 100, 1, 90, 1]) AS highest
        FROM employee_curated
    )
    SELECT snapshot_month, measure, count(*) AS row_count, count(*) - count(cell) AS null_rows,
           count(*) FILTER (cell < lowest) AS low_rows, count(*) FILTER (cell > highest) AS high_rows,
           min(cell) AS min_value, max(cell) AS max_value, avg(cell) AS mean_value,
           10 * null_rows <= row_count AND 100 * (low_rows + high_rows) <= row_count AS passed
    FROM cells GROUP BY snapshot_month, measure
"""


def snapshot_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find employees with more than one snapshot in a month and report the resulting excess headcount."""
    return quality.grain_violations(read_extract(spark, folder, CURATED))


SNAPSHOT_GRAIN_VIOLATIONS_SQL = f"""
    SELECT employee_id, {MONTH_EXPR} AS snapshot_month, count(*) AS row_count, count(DISTINCT e) AS distinct_rows,
           count(DISTINCT snapshot_date) AS distinct_dates,
           CASE WHEN distinct_rows > distinct_dates THEN 'conflict' WHEN distinct_dates > 1 THEN 'off_cycle'
                ELSE 'copy' END AS violation,
           (sum(coalesce(headcount, 0)) - max(coalesce(headcount, 0)))::DOUBLE AS excess_headcount
    FROM employee_curated AS e WHERE {KEYS_NOT_NULL} GROUP BY employee_id, {MONTH_EXPR} HAVING count(*) > 1
"""


def feature_drift(
    spark: SparkSession, folder: str, baseline_before: dt.date = dt.date(2024, 7, 1)
) -> DataFrame:
    """Compute each attrition feature's monthly drift (PSI) from the baseline period, by default the first year."""
    return quality.population_drift(
        read_workforce(spark, folder), DEFAULT_RULES.attrition.features, baseline_before
    )


FEATURE_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT {MONTH_EXPR} AS snapshot_month, snapshot_date < DATE '2024-07-01' AS in_baseline, feature, cell
        FROM employee_curated UNPIVOT INCLUDE NULLS (cell FOR feature IN (
            tenure_months, salary_change_pct, promotion_count_12m, performance_rating, manager_changes_12m,
            internal_moves_12m, absence_days_90d, engagement_score))
        WHERE snapshot_date IS NOT NULL
    ), cuts AS (
        SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS points
        FROM (SELECT feature, list(cell ORDER BY cell) AS ordered FROM cells
              WHERE in_baseline AND cell IS NOT NULL GROUP BY feature)
    ), binned AS (
        SELECT *, if(cell IS NULL, 10, coalesce(len([p FOR p IN points IF p < cell]), 0)) AS bin
        FROM cells LEFT JOIN cuts USING (feature)
    ), later AS (
        SELECT feature, snapshot_month, count(*) AS row_count, histogram(bin) AS sizes
        FROM binned WHERE NOT in_baseline GROUP BY ALL
    ), baseline AS (
        SELECT feature, count(*) AS base_rows, histogram(bin) AS base_sizes FROM binned WHERE in_baseline GROUP BY ALL
    ), shares AS (
        SELECT feature, snapshot_month, row_count, (coalesce(sizes[bin], 0) + 0.5e0) / (row_count + 5.5) AS a,
               (coalesce(base_sizes[bin], 0) + 0.5e0) / (coalesce(base_rows, 0) + 5.5) AS b
        FROM (SELECT *, unnest(range(11)) AS bin FROM later LEFT JOIN baseline USING (feature))
    )
    SELECT feature, snapshot_month, row_count, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL
"""
