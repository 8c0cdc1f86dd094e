"""Workforce composition, movement and retention queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewgauge.operators import movement, people, retention
from crewgauge.operators.equity import representation
from crewgauge.queries.sql import (
    KEYS_NOT_NULL,
    IN_LATEST_MONTH,
    MONTH_EXPR,
    WITH_CURATED,
)
from crewgauge.sources.extracts import (
    EMPLOYEE_DIM,
    SEPARATIONS,
    read_extract,
    read_workforce,
)


def current_employee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per employee with the four scores from their latest snapshot date."""
    return people.latest_scores(read_workforce(spark, folder))


CURRENT_EMPLOYEE_SCORECARD_SQL = f"""{WITH_CURATED}, last_day AS (
        SELECT employee_id, snapshot_date, count(*) AS snapshot_rows, min(business_unit) AS business_unit,
               max(risk_60_days) AS risk_60_days, max(flight_risk_score) AS flight_risk_score,
               max(mobility_confidence) AS mobility_confidence, max(anomaly_score) AS anomaly_score
        FROM scored WHERE {KEYS_NOT_NULL} GROUP BY employee_id, snapshot_date
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY employee_id)
    )
    SELECT *, {IN_LATEST_MONTH} AS is_current,
           if(risk_60_days >= 75, 1, 0) + if(flight_risk_score >= 70, 1, 0) + if(anomaly_score >= 2.5, 1, 0)
               AS high_alerts
    FROM last_day
"""


def distinct_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct employee counts by business unit and quarter, with deduplicated totals."""
    return people.approx_distinct_employees(read_workforce(spark, folder))


def representation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly shares of the workforce by gender and by ethnicity."""
    return representation(
        read_workforce(spark, folder), read_extract(spark, folder, EMPLOYEE_DIM)
    )


REPRESENTATION_TREND_SQL = f"""
    WITH versions AS (
        SELECT employee_id, snapshot_date AS since, gender, ethnicity FROM dim_employee WHERE {KEYS_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY employee_id, snapshot_date ORDER BY gender, ethnicity) = 1
    ), described AS (
        SELECT {MONTH_EXPR} AS snapshot_month, headcount, unnest(['gender', 'ethnicity']) AS attribute,
               unnest([gender, ethnicity]) AS stated
        FROM employee_curated AS e
        ASOF LEFT JOIN versions ON versions.employee_id = e.employee_id AND snapshot_date >= since
        WHERE snapshot_date IS NOT NULL
    ), counted AS (
        SELECT snapshot_month, attribute, coalesce(nullif(lower(trim(stated, ' ')), ''), 'unknown') AS category,
               count(*) AS row_count, coalesce(sum(headcount), 0)::DOUBLE AS headcount
        FROM described GROUP BY ALL
    )
    SELECT *, avg(row_share) OVER (PARTITION BY attribute, category ORDER BY snapshot_month ROWS 2 PRECEDING)
                  AS trailing_share
    FROM (SELECT *, row_count / sum(row_count) OVER (PARTITION BY snapshot_month, attribute) AS row_share FROM counted)
"""

_EMPLOYEE_MONTHS_SQL = f"""
    SELECT employee_id, {MONTH_EXPR} AS month, min(business_unit) AS unit
    FROM employee_curated WHERE {KEYS_NOT_NULL} GROUP BY ALL
"""


def headcount_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each business unit's monthly headcount change into joiners, leavers and transfers."""
    return movement.headcount_bridge(read_workforce(spark, folder))


HEADCOUNT_MOVEMENT_SQL = f"""
    WITH placed AS (SELECT *, dense_rank() OVER (ORDER BY month) AS place FROM ({_EMPLOYEE_MONTHS_SQL})), pairs AS (
        SELECT coalesce(now.place, before.place + 1) AS place, before.unit AS old_unit, now.unit AS new_unit,
               before.place IS NOT NULL AS was_here, now.place IS NOT NULL AS is_here,
               was_here AND is_here AND old_unit IS DISTINCT FROM new_unit AS moved
        FROM placed AS before FULL JOIN placed AS now
          ON now.employee_id = before.employee_id AND now.place = before.place + 1
    ), sides AS (
        SELECT *, old_unit AS business_unit, true AS outgoing FROM pairs WHERE was_here
        UNION ALL SELECT *, new_unit, false FROM pairs WHERE is_here
    )
    SELECT month AS snapshot_month, business_unit, count(*) FILTER (outgoing) AS opening,
           count(*) FILTER (NOT was_here) AS joiners, count(*) FILTER (moved AND NOT outgoing) AS transfers_in,
           count(*) FILTER (NOT is_here) AS leavers, count(*) FILTER (moved AND outgoing) AS transfers_out,
           count(*) FILTER (NOT outgoing) AS closing
    FROM sides JOIN (SELECT DISTINCT place, month FROM placed WHERE place > 1) USING (place) GROUP BY ALL
"""


def unit_headcount_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each business unit's headcount over the next twelve months, assuming no hiring."""
    return movement.project_headcount_without_hiring(read_workforce(spark, folder))


UNIT_HEADCOUNT_PROJECTION_SQL = f"""
    WITH RECURSIVE placed AS (SELECT * FROM ({_EMPLOYEE_MONTHS_SQL}) WHERE unit IS NOT NULL), cases AS (
        SELECT now.unit, later.unit AS next_unit FROM placed AS now
        LEFT JOIN placed AS later ON later.employee_id = now.employee_id AND later.month = now.month + INTERVAL 1 MONTH
        WHERE (now.month + INTERVAL 1 MONTH)::DATE IN (SELECT month FROM placed)
    ), rates AS (
        SELECT unit, next_unit, count(*) / sum(count(*)) OVER (PARTITION BY unit) AS rate
        FROM cases GROUP BY unit, next_unit
        UNION ALL SELECT DISTINCT unit, unit, if(unit IN (SELECT unit FROM cases), 0, 1) FROM placed
    ), projection AS (
        SELECT unit AS business_unit, 0 AS months_ahead,
               (count(*) FILTER (month = (SELECT max(month) FROM placed)))::DOUBLE AS expected_people
        FROM placed GROUP BY unit
        UNION ALL
        SELECT next_unit, months_ahead + 1, sum(expected_people * rate)
        FROM projection JOIN rates ON unit = business_unit
        WHERE months_ahead < 12 AND next_unit IS NOT NULL GROUP BY next_unit, months_ahead
    )
    SELECT * FROM projection
"""

_LEAVES_NEXT_MONTH = """
    SELECT 1 FROM separations AS s
    WHERE s.employee_id = seen.employee_id AND date_trunc('month', separation_date) = snapshot_month + INTERVAL 1 MONTH
"""
_OUTCOME_KNOWN = "snapshot_month + INTERVAL 2 MONTH <= (SELECT max(separation_date) + 1 FROM separations)"


def unit_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute observed exits, resignations, regretted exits and annualized turnover by business unit and month."""
    return retention.turnover(
        read_workforce(spark, folder), read_extract(spark, folder, SEPARATIONS)
    )


UNIT_TURNOVER_SQL = f"""
    WITH seen AS (
        SELECT employee_id, {MONTH_EXPR} AS snapshot_month, min(business_unit) AS business_unit,
               bool_or(top_performer_flag > 0 OR critical_role_flag > 0 OR leadership_pipeline_flag > 0) AS talent
        FROM employee_curated WHERE {KEYS_NOT_NULL} GROUP BY ALL
    ), outcomes AS (
        SELECT *, EXISTS ({_LEAVES_NEXT_MONTH}) AS gone,
               EXISTS ({_LEAVES_NEXT_MONTH} AND lower(trim(reason)) = 'resignation') AS resigned
        FROM seen
    ), cells AS (
        SELECT business_unit, snapshot_month, count(*) AS people, count(*) FILTER (gone) AS exits,
               count(*) FILTER (resigned) AS resignations, count(*) FILTER (resigned AND talent) AS regretted_exits
        FROM outcomes GROUP BY ALL
    )
    SELECT business_unit, snapshot_month, people, if(known, exits, NULL) AS exits,
           if(known, resignations, NULL) AS resignations, if(known, regretted_exits, NULL) AS regretted_exits,
           if(known, 12 * sum(exits) OVER last_year / sum(people) OVER last_year, NULL) AS annual_turnover
    FROM (SELECT *, {_OUTCOME_KNOWN} AS known FROM cells)
    WINDOW last_year AS (PARTITION BY business_unit ORDER BY snapshot_month RANGE INTERVAL 11 MONTH PRECEDING)
"""


def tenure_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each job family's survival curve: the share of hires retained after each month of tenure."""
    return retention.survival(
        read_workforce(spark, folder), read_extract(spark, folder, SEPARATIONS)
    )


TENURE_SURVIVAL_SQL = f"""
    WITH seen AS (
        SELECT employee_id, {MONTH_EXPR} AS snapshot_month, min(job_family) AS job_family, min(tenure_months) AS tenure
        FROM employee_curated WHERE {KEYS_NOT_NULL} AND tenure_months BETWEEN 0 AND 720 GROUP BY ALL
    ), steps AS (
        SELECT job_family, tenure::BIGINT AS tenure_months, count(*) AS at_risk, count(*) FILTER (gone) AS exits,
               exits / at_risk AS hazard
        FROM (SELECT *, EXISTS ({_LEAVES_NEXT_MONTH}) AS gone FROM seen WHERE {_OUTCOME_KNOWN})
        GROUP BY job_family, tenure
    )
    SELECT *, product(1 - hazard) OVER (PARTITION BY job_family ORDER BY tenure_months) AS retained FROM steps
"""
