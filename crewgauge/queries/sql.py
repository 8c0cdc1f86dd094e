"""Shared DuckDB SQL fragments for the reference queries.

Formulas are written out explicitly and reuse no library code, so that a shared bug cannot affect
both implementations.
"""

from __future__ import annotations


def rounded(expr: str, scale: int) -> str:
    """Build SQL that rounds a double's decimal string half up. DuckDB's own ``round`` uses the binary value."""
    return (
        f"round(({expr})::DOUBLE::VARCHAR::DECIMAL(38, 22), {scale})::VARCHAR::DOUBLE"
    )


def parse_number(expr: str) -> str:
    """Build SQL that parses a decimal string as a double, returning null for invalid input."""
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') THEN trim({expr})::DOUBLE END"


def score_band(score: str, high: float, medium: float) -> str:
    return f"CASE WHEN {score} >= {high} THEN 'High' WHEN {score} >= {medium} THEN 'Medium' ELSE 'Low' END"


def effect(column: str, weight: float, if_null: float = 0) -> str:
    """Build SQL for the column's weighted deviation from its mean over all rows."""
    filled_expr = f"coalesce({column}, {if_null})"
    return f"{weight}e0 * ({filled_expr} - avg({filled_expr}::DECIMAL(18, 6)) OVER ())"


MONTH_EXPR = "date_trunc('month', snapshot_date)::DATE"
KEYS_NOT_NULL = "employee_id IS NOT NULL AND snapshot_date IS NOT NULL"
IN_LATEST_MONTH = f"{MONTH_EXPR} = (SELECT max({MONTH_EXPR}) FROM employee_curated)"

ATTRITION_POINTS = """
    0.6e0 * coalesce(tenure_months, 0) + 0.5e0 * coalesce(salary_change_pct, 0)
    - 0.7e0 * coalesce(promotion_count_12m, 0) - 0.4e0 * coalesce(performance_rating, 0)
    + 0.7e0 * coalesce(manager_changes_12m, 0) - 0.5e0 * coalesce(internal_moves_12m, 0)
    + 0.6e0 * coalesce(absence_days_90d, 0) - 0.6e0 * coalesce(engagement_score, 0)
"""

FLIGHT_POINTS = """
    25e0 * coalesce(top_performer_flag, 0) + 25e0 * coalesce(critical_role_flag, 0)
    + 20e0 * coalesce(leadership_pipeline_flag, 0) + 0.3e0 * (100 - coalesce(engagement_score, 50))
"""

READINESS = "least(1e0, performance_rating / 5 * 0.7e0 + tenure_months / 10 * 0.3e0)"

# The raw workforce fact mapped to logical column names.
RAW_WORKFORCE = f"""
    SELECT employee_id, snapshot_date,
           {parse_number("attr_tenure")} AS tenure_months,
           {parse_number("attr_change_in_inflation")} AS salary_change_pct,
           {parse_number("attr_prmtn")} AS promotion_count_12m,
           {parse_number("attr_rating_high")} AS performance_rating,
           {parse_number("attr_mgr_change")} AS manager_changes_12m,
           {parse_number("attr_ltral")} AS internal_moves_12m,
           {parse_number("hc_total_days_on_leave")} AS absence_days_90d,
           {parse_number("attr_ov_engagement")} AS engagement_score,
           location_description AS location,
           employee_function AS job_family,
           {parse_number("potential")} AS top_performer_flag,
           {parse_number("eligibility_for_scorecard_flag")} AS critical_role_flag,
           {parse_number("attr_ov_talent_development")} AS leadership_pipeline_flag,
           position_title AS "current_role",
           {parse_number("fte_factor")} AS headcount,
           {parse_number("attr_ov_inclusion")} AS diversity_ratio,
           {parse_number("wage")} AS compensation_amount,
           gs AS pay_band,
           hr_sector AS business_unit,
           {parse_number("attr_prmtn")} AS hiring_velocity_score,
           job_code
    FROM fact_workforce_snapshot
"""

# The curated rows after upserting the latest change for each key.
CORRECTED_WORKFORCE = f"""
    WITH winners AS (
        SELECT * EXCLUDE (extracted_at) FROM snapshot_changes WHERE {KEYS_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY employee_id, snapshot_date ORDER BY change_id DESC) = 1
    )
    SELECT * FROM employee_curated ANTI JOIN winners USING (employee_id, snapshot_date)
    UNION ALL BY NAME
    SELECT * FROM winners
"""


# The eight terms of the health index, computed from the ``signals`` CTE.
HEALTH_TERMS = (
    "100 - coalesce(avg_attrition_risk, 50)",
    "least(100, coalesce(avg_hiring_velocity, 50))",
    "least(100, coalesce(avg_engagement, 50))",
    "least(100, 100 * coalesce(dei_ratio, 0.5))",
    "100 - least(100, 10 * coalesce(avg_absenteeism, 10))",
    "least(100, 100 * coalesce(avg_mobility_conf, 0.5))",
    "100 - least(100, coalesce(avg_flight_risk, 40))",
    "100 - least(100, 20 * coalesce(avg_comp_anomaly, 1))",
)


def health_index(*weights: float) -> str:
    return rounded(
        " + ".join(
            f"{weight}e0 * ({term})"
            for weight, term in zip(weights, HEALTH_TERMS, strict=True)
        ),
        2,
    )


STANDARD_HEALTH_INDEX = health_index(0.25, 0.15, 0.15, 0.15, 0.1, 0.1, 0.05, 0.05)


def with_analytics(source: str) -> str:
    """Build a ``WITH`` clause that defines ``bands``, ``scored``, ``forecasts``, ``signals`` and ``health``."""
    return f"""
    WITH workforce AS (
        SELECT * REPLACE (
            tenure_months::DOUBLE AS tenure_months, salary_change_pct::DOUBLE AS salary_change_pct,
            promotion_count_12m::DOUBLE AS promotion_count_12m, performance_rating::DOUBLE AS performance_rating,
            manager_changes_12m::DOUBLE AS manager_changes_12m, internal_moves_12m::DOUBLE AS internal_moves_12m,
            absence_days_90d::DOUBLE AS absence_days_90d, engagement_score::DOUBLE AS engagement_score,
            compensation_amount::DOUBLE AS compensation_amount, headcount::DECIMAL(18, 6) AS headcount,
            diversity_ratio::DECIMAL(18, 6) AS diversity_ratio
        ), {MONTH_EXPR} AS snapshot_month
        FROM {source}
    ), bands AS (
        SELECT pay_band, count(*) AS row_count, count(compensation_amount) AS paid_rows,
               avg(compensation_amount) AS band_avg_comp,
               if(count(DISTINCT compensation_amount) = 1, 0, stddev_pop(compensation_amount)) AS band_std_comp
        FROM workforce GROUP BY pay_band
    ), scored AS (
        SELECT workforce.*, band_avg_comp, band_std_comp,
               {ATTRITION_POINTS} AS points,
               {rounded("least(100, greatest(0, points * 0.9e0))", 2)} AS risk_30_days,
               {rounded("least(100, greatest(0, points))", 2)} AS risk_60_days,
               {rounded("least(100, greatest(0, points * 1.1e0))", 2)} AS risk_90_days,
               {score_band("risk_60_days", 75, 40)} AS attrition_risk_bucket,
               {rounded(FLIGHT_POINTS, 2)} AS flight_risk_score,
               {score_band("flight_risk_score", 70, 40)} AS flight_risk_band,
               workforce."current_role" || CASE WHEN performance_rating >= 4.5 AND tenure_months >= 2 THEN ' - Senior'
                                                WHEN performance_rating >= 3.5 AND tenure_months >= 1 THEN ' - Lead'
                                                ELSE '' END AS recommended_role,
               {rounded(READINESS, 3)} AS mobility_confidence,
               if(band_std_comp > 0, (compensation_amount - band_avg_comp) / band_std_comp, 0) AS z_score,
               {rounded("abs(z_score)", 3)} AS anomaly_score,
               {score_band("anomaly_score", 2.5, 1.5)} AS anomaly_flag
        FROM workforce LEFT JOIN bands USING (pay_band)
    ), forecasts AS (
        SELECT snapshot_month AS forecast_month,
               sum(headcount)::DOUBLE AS actual_headcount,
               {rounded("1.01e0 * avg(sum(headcount)) OVER recent", 0)} AS forecast_headcount,
               avg(diversity_ratio) AS actual_diversity_ratio,
               {rounded("1.01e0 * avg(avg(diversity_ratio)) OVER recent", 4)} AS forecast_diversity_ratio
        FROM workforce GROUP BY snapshot_month
        WINDOW recent AS (ORDER BY snapshot_month NULLS FIRST ROWS 2 PRECEDING)
    ), own_means AS (
        SELECT business_unit, count(*) AS row_count, avg(absence_days_90d) AS avg_absenteeism,
               avg(engagement_score) AS avg_engagement, avg(hiring_velocity_score) AS avg_hiring_velocity
        FROM workforce GROUP BY business_unit
    ), paired_means AS (
        SELECT member.business_unit, avg(risk_60_days) AS avg_attrition_risk,
               avg(flight_risk_score) AS avg_flight_risk, avg(mobility_confidence) AS avg_mobility_conf,
               avg(anomaly_score) AS avg_comp_anomaly
        FROM workforce AS member JOIN scored USING (employee_id) GROUP BY member.business_unit
    ), signals AS (
        SELECT *, (SELECT max(forecast_diversity_ratio) FROM forecasts) AS dei_ratio,
               (SELECT max(forecast_headcount) FROM forecasts) AS forecast_hc
        FROM own_means LEFT JOIN paired_means USING (business_unit)
    ), health AS (
        SELECT business_unit, {STANDARD_HEALTH_INDEX} AS workforce_health_score,
               avg_attrition_risk, avg_engagement, avg_absenteeism, dei_ratio, forecast_hc
        FROM signals
    )
    """


WITH_CURATED = with_analytics("employee_curated")
WITH_CORRECTED = with_analytics(f"({CORRECTED_WORKFORCE})")

# Row count per output for a single run, computed from the ``with_analytics`` CTEs.
OUTPUT_ROWS = """
    SELECT unnest(['attrition', 'flight_risk', 'internal_mobility', 'comp_anomaly']) AS output_name,
           count(*) AS row_count FROM workforce
    UNION ALL SELECT unnest(['demand_forecast', 'dei_forecast']), count(*) FROM forecasts
    UNION ALL SELECT 'workforce_health', count(*) FROM own_means
"""

# Row count and sum of the main score per output.
OUTPUT_CHECKSUMS = """
    SELECT unnest(['attrition', 'flight_risk', 'internal_mobility', 'comp_anomaly']) AS output_name,
           count(*) AS row_count,
           unnest([sum(risk_60_days), sum(flight_risk_score), sum(mobility_confidence), sum(anomaly_score)])
               AS score_sum
    FROM scored
    UNION ALL
    SELECT unnest(['demand_forecast', 'dei_forecast']), count(*),
           unnest([sum(forecast_headcount), sum(forecast_diversity_ratio)])
    FROM forecasts
    UNION ALL SELECT 'workforce_health', count(*), sum(workforce_health_score) FROM health
"""

# The eight row count metrics that a run returns: one per output, plus the source.
RUN_METRICS = f"""
    SELECT output_name || '_row_count' AS metric, row_count FROM ({OUTPUT_ROWS})
    UNION ALL SELECT 'source_row_count', count(*) FROM workforce
"""
