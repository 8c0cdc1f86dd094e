"""Flight risk queries for key talent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewgauge.operators import flight
from crewgauge.operators.explain import explain_flight_risk
from crewgauge.operators.hierarchy import flight_risk_by_manager
from crewgauge.operators.scoring import flight_risk_table
from crewgauge.operators.snapshots import filter_latest_month
from crewgauge.queries.sql import (
    KEYS_NOT_NULL,
    IN_LATEST_MONTH,
    WITH_CURATED,
    score_band,
    effect,
)
from crewgauge.sources.extracts import EMPLOYEE_DIM, read_extract, read_workforce


def flight_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each snapshot's flight risk score and band from the three talent flags and disengagement."""
    return flight_risk_table(read_workforce(spark, folder))


FLIGHT_RISK_SQL = f"""{WITH_CURATED}
    SELECT employee_id, top_performer_flag, critical_role_flag, leadership_pipeline_flag, engagement_score,
           flight_risk_score, flight_risk_band
    FROM scored
"""


def flight_risk_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much each talent flag and engagement contribute to each score, relative to the company mean."""
    return explain_flight_risk(read_workforce(spark, folder))


FLIGHT_RISK_EFFECTS_SQL = f"""{WITH_CURATED}, effects AS (
        SELECT employee_id, snapshot_date, flight_risk_score AS raw_score, avg(flight_risk_score) OVER () AS base_score,
               {effect("top_performer_flag", 25)} AS top_performer_effect,
               {effect("critical_role_flag", 25)} AS critical_role_effect,
               {effect("leadership_pipeline_flag", 20)} AS leadership_effect,
               {effect("engagement_score", -0.3, if_null=50)} AS engagement_effect
        FROM scored
    )
    SELECT *, CASE greatest(top_performer_effect, critical_role_effect, leadership_effect, engagement_effect)
                  WHEN top_performer_effect THEN 'top_performer_flag'
                  WHEN critical_role_effect THEN 'critical_role_flag'
                  WHEN leadership_effect THEN 'leadership_pipeline_flag'
                  ELSE 'engagement_score' END AS top_driver
    FROM effects
"""


def flight_band_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the latest month's flight risk bands by business unit and job family, with subtotals."""
    return flight.band_rollup(filter_latest_month(read_workforce(spark, folder)))


FLIGHT_BAND_ROLLUP_SQL = f"""{WITH_CURATED}
    SELECT CASE grouping(business_unit, job_family) WHEN 0 THEN 'family' WHEN 1 THEN 'unit' ELSE 'company' END
               AS rollup_level,
           business_unit, job_family, count(*) FILTER (flight_risk_band = 'High') AS high_rows,
           count(*) FILTER (flight_risk_band = 'Medium') AS medium_rows,
           count(*) FILTER (flight_risk_band = 'Low') AS low_rows,
           coalesce(sum(headcount) FILTER (flight_risk_band = 'High'), 0)::DOUBLE AS high_headcount,
           avg(flight_risk_score) AS mean_score
    FROM scored WHERE {IN_LATEST_MONTH} GROUP BY ROLLUP (business_unit, job_family)
"""


def key_talent_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business unit's top ten key employees by flight risk in the latest month."""
    return flight.watchlist(filter_latest_month(read_workforce(spark, folder)))


KEY_TALENT_WATCHLIST_SQL = f"""{WITH_CURATED}, people AS (
        SELECT business_unit, employee_id, max(flight_risk_score) AS flight_risk_score FROM scored
        WHERE {IN_LATEST_MONTH} AND employee_id IS NOT NULL
          AND (top_performer_flag > 0 OR critical_role_flag > 0 OR leadership_pipeline_flag > 0)
        GROUP BY ALL
    )
    SELECT business_unit,
           row_number() OVER (PARTITION BY business_unit ORDER BY flight_risk_score DESC, employee_id)::INT
               AS watch_rank,
           employee_id, flight_risk_score, {score_band("flight_risk_score", 70, 40)} AS flight_risk_band
    FROM people QUALIFY watch_rank <= 10
"""


def sustained_flight_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Find each employee's streaks of three or more consecutive months at high flight risk."""
    return flight.high_risk_spells(read_workforce(spark, folder))


SUSTAINED_FLIGHT_RISK_SQL = f"""{WITH_CURATED}, months AS (
        SELECT employee_id, snapshot_month, max(flight_risk_score) AS score FROM scored WHERE {KEYS_NOT_NULL} GROUP BY ALL
    ), starts AS (
        SELECT *, lag(snapshot_month) OVER (PARTITION BY employee_id ORDER BY snapshot_month)
                  IS DISTINCT FROM snapshot_month - INTERVAL 1 MONTH AS begins
        FROM months WHERE score >= 70
    )
    SELECT employee_id, min(snapshot_month) AS first_month, max(snapshot_month) AS last_month,
           count(*)::INT AS spell_months, max(score) AS peak_score,
           max(snapshot_month) = (SELECT max(snapshot_month) FROM months) AS ongoing
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY employee_id ORDER BY snapshot_month) AS spell FROM starts)
    GROUP BY employee_id, spell HAVING count(*) >= 3
"""


def reporting_line_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Count each manager's direct and indirect reports, and those at high flight risk in the latest month."""
    latest_df = filter_latest_month(read_workforce(spark, folder))
    return flight_risk_by_manager(latest_df, read_extract(spark, folder, EMPLOYEE_DIM))


REPORTING_LINE_RISK_SQL = f"""
    WITH RECURSIVE lines AS (
        SELECT employee_id, manager_id FROM dim_employee WHERE employee_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY snapshot_date DESC NULLS LAST, manager_id) = 1
    ), above AS (
        SELECT employee_id, manager_id, [employee_id] AS passed FROM lines WHERE manager_id <> employee_id
        UNION ALL
        SELECT above.employee_id, lines.manager_id, list_append(passed, above.manager_id)
        FROM above JOIN lines ON lines.employee_id = above.manager_id
        WHERE lines.manager_id <> lines.employee_id AND NOT list_contains(passed, lines.manager_id)
    ), latest AS ({WITH_CURATED}
        SELECT employee_id, max(flight_risk_score) AS score FROM scored WHERE {IN_LATEST_MONTH} GROUP BY employee_id
    )
    SELECT manager_id, count(*) FILTER (len(passed) = 1) AS direct_reports, count(*) AS all_reports,
           max(len(passed))::INT AS depth, count(score) AS scored_reports,
           count(*) FILTER (score >= 70) AS high_risk_reports
    FROM above LEFT JOIN latest USING (employee_id) GROUP BY manager_id
"""
