"""Feature attribution for attrition and flight risk scores.

Both risk scores are linear, so a feature's Shapley value is its weight times its difference from
the company mean. The mean score plus all feature effects equals the row's score.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewgauge.functions import scores
from crewgauge.functions.numeric import as_double, round_half_up, stable_mean
from crewgauge.rules import DEFAULT_RULES, AttritionRules, FlightRules
from crewgauge.schema import SNAPSHOT_KEY

# Short prefixes for the effect columns. Unlisted features use "<feature>_effect".
EFFECT_NAMES = {
    "tenure_months": "tenure",
    "salary_change_pct": "salary",
    "promotion_count_12m": "promotion",
    "performance_rating": "rating",
    "manager_changes_12m": "manager",
    "internal_moves_12m": "moves",
    "absence_days_90d": "absence",
    "engagement_score": "engagement",
    "top_performer_flag": "top_performer",
    "critical_role_flag": "critical_role",
    "leadership_pipeline_flag": "leadership",
}

# Effects within this tolerance are tied; the first feature is reported as the top driver.
_ROUNDING_TOLERANCE = 1e-12


def explain_attrition(
    df: DataFrame, rules: AttritionRules = DEFAULT_RULES.attrition
) -> DataFrame:
    """Decompose each row's unclamped attrition score into feature effects."""
    weights: dict[str, float] = {}
    for feature, weight in rules.terms:
        weights[feature] = weights.get(feature, 0.0) + weight
    terms = {
        feature: (as_double(feature, if_null=0), weight)
        for feature, weight in weights.items()
    }
    return _compute_feature_effects(df, scores.raw_attrition_score(rules), terms)


def explain_flight_risk(
    df: DataFrame, rules: FlightRules = DEFAULT_RULES.flight
) -> DataFrame:
    """Decompose each row's flight risk score into the effects of the three talent flags and engagement."""
    terms = {
        flag: (as_double(flag, if_null=0), weight) for flag, weight in rules.flag_terms
    }
    engagement = as_double(rules.engagement_col, if_null=rules.assumed_engagement)
    terms[rules.engagement_col] = (engagement, -rules.disengagement_points)
    return _compute_feature_effects(df, scores.raw_flight_risk_score(rules), terms)


def _compute_feature_effects(
    df: DataFrame, raw_score: Column, terms: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Compute feature effects in two scans without shuffling rows: one for the means, one for the effects."""
    features_df = df.select(
        *SNAPSHOT_KEY,
        raw_score.alias("raw_score"),
        *(v.alias(name) for name, (v, _) in terms.items()),
    )
    features_df = features_df.withColumn(
        "raw_score", round_half_up(F.col("raw_score"), 2)
    )
    means_df = features_df.select(
        F.struct(
            *(stable_mean(F.col(name)).alias(name) for name in ("raw_score", *terms))
        )
    )

    effect_cols = {name: f"{EFFECT_NAMES.get(name, name)}_effect" for name in terms}
    means = F.col("_means")
    effects_df = features_df.withColumn("_means", means_df.scalar()).select(
        *SNAPSHOT_KEY,
        "raw_score",
        means["raw_score"].alias("base_score"),
        *(
            ((F.col(name) - means[name]) * weight).alias(effect_cols[name])
            for name, (_, weight) in terms.items()
        ),
    )
    tie_threshold = (
        F.greatest(F.lit(float("-inf")), *effect_cols.values()) - _ROUNDING_TOLERANCE
    )
    top_driver = F.coalesce(
        *(
            F.when(F.col(effect) >= tie_threshold, name)
            for name, effect in effect_cols.items()
        )
    )
    return effects_df.withColumn("top_driver", top_driver)
