"""Workforce health index queries by business unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewgauge.config import load_scenarios
from crewgauge.operators import health
from crewgauge.operators.pay import materialize_band_stats
from crewgauge.queries.sql import (
    HEALTH_TERMS,
    STANDARD_HEALTH_INDEX,
    WITH_CURATED,
    health_index,
)
from crewgauge.rules import DEFAULT_RULES, HealthRules, Rules
from crewgauge.schema import BUSINESS_UNIT
from crewgauge.sources.extracts import read_workforce


def _load_unit_signals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    workforce_df = read_workforce(spark, folder)
    return health.unit_signals(
        workforce_df, rules, materialize_band_stats(workforce_df, rules.pay)
    )


def workforce_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each unit's health index by weighting eight signals from the source and the other six analytics."""
    return health.health_table(_load_unit_signals(spark, folder))


WORKFORCE_HEALTH_SQL = f"{WITH_CURATED} SELECT * FROM health"

_OWN_ROW_MEANS = """
    avg(absence_days_90d) AS avg_absenteeism, avg(engagement_score) AS avg_engagement,
    avg(hiring_velocity_score) AS avg_hiring_velocity, avg(risk_60_days) AS avg_attrition_risk,
    avg(flight_risk_score) AS avg_flight_risk, avg(mobility_confidence) AS avg_mobility_conf,
    avg(anomaly_score) AS avg_comp_anomaly
"""


def workforce_health_own_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the health index, attributing each score only to its snapshot's business unit.

    Uses the latest forecasts instead of the peak forecasts.
    """
    rules = Rules(health=HealthRules(attribution="snapshot", forecast="latest"))
    return health.health_table(_load_unit_signals(spark, folder, rules), rules.health)


WORKFORCE_HEALTH_OWN_ROWS_SQL = f"""{WITH_CURATED}
    SELECT business_unit, {STANDARD_HEALTH_INDEX} AS workforce_health_score, avg_attrition_risk, avg_engagement,
           avg_absenteeism, dei_ratio, forecast_hc
    FROM (
        SELECT business_unit, {_OWN_ROW_MEANS},
               (SELECT arg_max_null(forecast_diversity_ratio, forecast_month) FROM forecasts) AS dei_ratio,
               (SELECT arg_max_null(forecast_headcount, forecast_month) FROM forecasts) AS forecast_hc
        FROM scored GROUP BY business_unit
    )
"""


def unit_health_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven means used in each unit's health index, including those omitted from the health table."""
    workforce_df = read_workforce(spark, folder)
    return health.unit_means(workforce_df, norms=materialize_band_stats(workforce_df))


UNIT_HEALTH_INPUTS_SQL = (
    f"{WITH_CURATED} SELECT * EXCLUDE (dei_ratio, forecast_hc) FROM signals"
)


def health_custom_weights(
    spark: SparkSession, folder: str, scenario_file: str | None = None
) -> DataFrame:
    """Compare each unit's health index and rank under the default and ``custom`` scenario weights."""
    custom_rules = load_scenarios(scenario_file)["custom"].health
    signals_df = _load_unit_signals(spark, folder)
    comparison_df = health.compare_weightings(
        signals_df, {"default": DEFAULT_RULES.health, "custom": custom_rules}
    )
    return comparison_df.select(
        BUSINESS_UNIT, "default_score", "custom_score", "default_rank", "custom_rank"
    )


HEALTH_CUSTOM_WEIGHTS_SQL = f"""{WITH_CURATED}
    SELECT *, rank() OVER (ORDER BY default_score DESC)::INT AS default_rank,
           rank() OVER (ORDER BY custom_score DESC)::INT AS custom_rank
    FROM (
        SELECT business_unit, {STANDARD_HEALTH_INDEX} AS default_score,
               {health_index(0.1, 0.05, 0.3, 0.05, 0.2, 0.05, 0.2, 0.1)} AS custom_score
        FROM signals
    )
"""


def health_score_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each unit's health index into points earned and missed for each of the eight signals."""
    return health.index_breakdown(_load_unit_signals(spark, folder))


HEALTH_SCORE_BREAKDOWN_SQL = f"""{WITH_CURATED}
    SELECT business_unit, signal, observed, weight * term AS points_earned, weight * (100 - term) AS points_missed
    FROM (
        SELECT business_unit,
               unnest(['attrition', 'hiring_velocity', 'engagement', 'diversity', 'absenteeism', 'mobility',
                       'flight_risk', 'comp_anomaly']) AS signal,
               unnest([avg_attrition_risk, avg_hiring_velocity, avg_engagement, dei_ratio, avg_absenteeism,
                       avg_mobility_conf, avg_flight_risk, avg_comp_anomaly]) AS observed,
               unnest([0.25, 0.15, 0.15, 0.15, 0.1, 0.1, 0.05, 0.05]) AS weight,
               unnest([{", ".join(HEALTH_TERMS)}]) AS term
        FROM signals
    )
"""


def health_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the health index by business unit and month, with the unit's score from its previous month."""
    return health.monthly_health(read_workforce(spark, folder))


HEALTH_SCORECARD_SQL = f"""{WITH_CURATED}, cells AS (
        SELECT business_unit, snapshot_month, forecast_diversity_ratio AS dei_ratio, count(*) AS row_count,
               {_OWN_ROW_MEANS}
        FROM scored JOIN forecasts ON forecast_month = snapshot_month GROUP BY ALL
    )
    SELECT business_unit, snapshot_month, row_count, health_score,
           lag(health_score) OVER (PARTITION BY business_unit ORDER BY snapshot_month) AS previous_score, dei_ratio
    FROM (SELECT *, {STANDARD_HEALTH_INDEX} AS health_score FROM cells)
"""
