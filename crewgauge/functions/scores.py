"""Row-level scoring expressions. They are stateless, so they work on both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewgauge.functions.numeric import sum_columns, as_double, clamp, round_half_up
from crewgauge.rules import AttritionRules, FlightRules, MobilityRules

LOW, MEDIUM, HIGH = BANDS = ("Low", "Medium", "High")

# Maps each horizon in days to the multiplier that converts the weighted sum to a risk score.
HORIZON_FACTORS = {30: 0.9, 60: 1.0, 90: 1.1}

ANOMALY_PLACES = 3


class BandThresholds(Protocol):
    """Protocol for rules that define the lower bounds of the Medium and High bands."""

    high_threshold: float
    medium_threshold: float


def band(score_col: str, thresholds: BandThresholds) -> Column:
    """Classify a score as Low, Medium or High. Null scores are Low."""
    score = F.col(score_col)
    band_expr = F.when(score >= thresholds.high_threshold, HIGH).when(
        score >= thresholds.medium_threshold, MEDIUM
    )
    return band_expr.otherwise(LOW)


def band_ordinal(band_col: str) -> Column:
    """Convert a band label to an ordinal that increases from Low to High."""
    return F.array_position(F.lit(list(BANDS)), F.col(band_col))


def band_counts(band_col: str) -> list[Column]:
    """Return aggregates that count rows per band: ``high_rows``, ``medium_rows`` and ``low_rows``."""
    return [
        F.count_if(F.col(band_col) == name).alias(f"{name.lower()}_rows")
        for name in reversed(BANDS)
    ]


def weighted_sum(terms: Iterable[tuple[str, float]]) -> Column:
    """Return the weighted sum of the columns, treating nulls as 0."""
    return sum_columns(
        as_double(col_name, if_null=0) * weight for col_name, weight in terms
    )


def risk_for_horizon(raw_score: Column, horizon_days: int) -> Column:
    """Scale a raw attrition score to a risk from 0 to 100 for the given horizon."""
    return round_half_up(
        clamp(raw_score * HORIZON_FACTORS[horizon_days], 0.0, 100.0), 2
    )


def raw_attrition_score(rules: AttritionRules) -> Column:
    """Return the attrition score before horizon scaling, clamping and rounding."""
    return weighted_sum(rules.terms)


def raw_flight_risk_score(rules: FlightRules) -> Column:
    """Return the unrounded, unclamped flight risk score. Flags use their raw numeric values."""
    disengagement = 100.0 - as_double(
        rules.engagement_col, if_null=rules.assumed_engagement
    )
    return weighted_sum(rules.flag_terms) + disengagement * rules.disengagement_points


def is_key_talent(rules: FlightRules) -> Column:
    """Return whether any talent flag is greater than 0."""
    return F.greatest(*(as_double(flag) for flag, _ in rules.flag_terms)) > 0


def recommended_role(rules: MobilityRules) -> Column:
    """Return the current role plus the suffix of the first career step the employee qualifies for, if any."""
    rating = as_double(rules.performance_col)
    tenure = as_double(rules.tenure_col)
    suffixes = [
        F.when((rating >= step.min_rating) & (tenure >= step.min_tenure), step.suffix)
        for step in rules.steps
    ]
    return F.concat(rules.current_role_col, F.coalesce(*suffixes, F.lit("")))


def raw_mobility_confidence(rules: MobilityRules) -> Column:
    """Return the unrounded mobility confidence, capped at 1. A null rating or tenure yields 1."""
    rating_term = (
        as_double(rules.performance_col) / rules.full_rating * rules.rating_share
    )
    tenure_term = as_double(rules.tenure_col) / rules.full_tenure * rules.tenure_share
    return F.least(rating_term + tenure_term, F.lit(1.0))


def z_score(value_col: str, mean_col: str, stddev_col: str) -> Column:
    """Return the z-score, or 0 if the peer group's standard deviation is zero or null."""
    stddev = F.col(stddev_col)
    return F.when(
        stddev > 0, (as_double(value_col) - F.col(mean_col)) / stddev
    ).otherwise(0.0)
