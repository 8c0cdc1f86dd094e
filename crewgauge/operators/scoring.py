"""Attrition risk, flight risk and mobility: one scored row per snapshot, without a shuffle.

The ``with_`` functions add score columns to any DataFrame. The ``_table`` functions build the published
tables, which contain the employee id, any passthrough (``carry``) columns, the inputs and the scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.functions import scores
from crewgauge.functions.numeric import round_half_up
from crewgauge.rules import DEFAULT_RULES, AttritionRules, FlightRules, MobilityRules
from crewgauge.schema import EMPLOYEE_ID

RISK = "risk_60_days"
RISK_BUCKET = "attrition_risk_bucket"
FLIGHT_SCORE = "flight_risk_score"
FLIGHT_BAND = "flight_risk_band"
NEXT_ROLE = "recommended_role"
CONFIDENCE = "mobility_confidence"


def with_attrition_risk(
    df: DataFrame,
    rules: AttritionRules = DEFAULT_RULES.attrition,
    horizons: Iterable[int] = (),
) -> DataFrame:
    """Add the 60-day attrition risk and its bucket, plus the risk for any additional ``horizons``."""
    risk_cols = {
        f"risk_{days}_days": scores.risk_for_horizon(F.col("_points"), days)
        for days in sorted({60, *horizons})
    }
    scored = (
        df.withColumn("_points", scores.raw_attrition_score(rules))
        .withColumns(risk_cols)
        .drop("_points")
    )
    return scored.withColumn(RISK_BUCKET, scores.band(RISK, rules))


def with_flight_risk(
    df: DataFrame, rules: FlightRules = DEFAULT_RULES.flight
) -> DataFrame:
    """Add the flight risk score and its band."""
    raw_scores = df.withColumn(FLIGHT_SCORE, scores.raw_flight_risk_score(rules))
    scored = raw_scores.withColumn(FLIGHT_SCORE, round_half_up(F.col(FLIGHT_SCORE), 2))
    return scored.withColumn(FLIGHT_BAND, scores.band(FLIGHT_SCORE, rules))


def with_mobility(
    df: DataFrame, rules: MobilityRules = DEFAULT_RULES.mobility
) -> DataFrame:
    """Add the recommended role and its confidence score."""
    scored = df.withColumns(
        {
            NEXT_ROLE: scores.recommended_role(rules),
            CONFIDENCE: scores.raw_mobility_confidence(rules),
        }
    )
    return scored.withColumn(CONFIDENCE, round_half_up(F.col(CONFIDENCE), 3))


def attrition_table(
    df: DataFrame,
    rules: AttritionRules = DEFAULT_RULES.attrition,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each snapshot's 30-, 60- and 90-day attrition risk, bucketed by the 60-day risk."""
    return with_attrition_risk(
        select_source_columns(df, carry, rules.inputs), rules, scores.HORIZON_FACTORS
    )


def flight_risk_table(
    df: DataFrame, rules: FlightRules = DEFAULT_RULES.flight, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each snapshot's flight risk, which is high for employees who are both hard to replace and disengaged."""
    return with_flight_risk(select_source_columns(df, carry, rules.inputs), rules)


def mobility_table(
    df: DataFrame,
    rules: MobilityRules = DEFAULT_RULES.mobility,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each snapshot's recommended next role."""
    return with_mobility(select_source_columns(df, carry, rules.inputs), rules)


def select_source_columns(
    df: DataFrame, carry: Sequence[str], input_cols: Iterable[str]
) -> DataFrame:
    """Select the employee id, ``carry`` and input columns for a row-level table, skipping duplicate names."""
    return df.select(*dict.fromkeys([EMPLOYEE_ID, *carry, *input_cols]))
