"""Tests for the seven analytics outputs, using datasets small enough to verify by hand."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from crewgauge import ConfigError, Rules, conform, plan_outputs
from crewgauge.operators import health, pay, scoring, trends
from crewgauge.rules import (
    HEALTH_WEIGHTS,
    DEFAULT_RULES,
    AttritionRules,
    CareerStep,
    DemandRules,
    HealthRules,
    MobilityRules,
    PayRules,
)
from tests.builders import day, frame, collect_rows, collect_sorted_rows

SNAPSHOT_SCHEMA = """
    employee_id bigint, snapshot_date string, tenure_months double, salary_change_pct double, promotion_count_12m int,
    performance_rating double, manager_changes_12m int, internal_moves_12m int, absence_days_90d double,
    engagement_score double, top_performer_flag int, critical_role_flag int, leadership_pipeline_flag int,
    current_role string, headcount double, diversity_ratio double, compensation_amount double, pay_band string,
    business_unit string, hiring_velocity_score double
"""
SAMPLE_ROWS = [
    (
        1,
        "2024-01-15",
        150,
        2,
        0,
        4.5,
        1,
        0,
        3,
        20,
        1,
        1,
        1,
        "Engineer",
        1,
        0.5,
        100,
        "A",
        "U1",
        60,
    ),
    (
        1,
        "2024-02-15",
        151,
        0,
        1,
        3.5,
        0,
        1,
        5,
        70,
        1,
        0,
        0,
        "Engineer",
        1,
        0.75,
        100,
        "A",
        "U2",
        120,
    ),
    (
        2,
        "2024-01-31",
        1,
        -3,
        0,
        4.5,
        0,
        0,
        12,
        None,
        1,
        0,
        0,
        "Analyst",
        0.5,
        0.25,
        100,
        "A",
        "U1",
        40,
    ),
    (
        3,
        "2024-04-01",
        None,
        1,
        0,
        5,
        2,
        0,
        0,
        100,
        0,
        0,
        0,
        "Manager",
        1,
        0.25,
        200,
        "A",
        "U1",
        None,
    ),
    (
        4,
        "2024-04-30",
        300,
        0,
        0,
        4,
        0,
        0,
        15,
        0,
        0,
        0,
        None,
        None,
        1,
        None,
        None,
        "A",
        "U2",
        100,
    ),
    (5, None, 0.5, 0, 0, 2, 0, 0, 1, 50, 0, 0, 1, "Clerk", 1, 0.5, 500, None, None, 50),
    (
        None,
        "2024-05-10",
        24,
        0,
        0,
        3,
        0,
        0,
        2,
        10,
        0,
        1,
        0,
        "Clerk",
        1,
        0.125,
        70,
        "B",
        "U1",
        20,
    ),
]


@pytest.fixture(scope="module")
def workforce(spark):
    return conform(frame(spark, SNAPSHOT_SCHEMA, *SAMPLE_ROWS))


@pytest.fixture(scope="module")
def outputs(workforce):
    return plan_outputs(workforce)


def test_attrition_is_scaled_clamped_and_bucketed(outputs):
    assert collect_rows(
        outputs["attrition"](),
        "risk_30_days",
        "risk_60_days",
        "risk_90_days",
        "attrition_risk_bucket",
    ) == [
        (71.73, 79.7, 87.67, "High"),
        (44.1, 49, 53.9, "Medium"),
        (4.05, 4.5, 4.95, "Low"),
        (0, 0, 0, "Low"),
        (100, 100, 100, "High"),
        (0, 0, 0, "Low"),
        (7.56, 8.4, 9.24, "Low"),
    ]


def test_flight_risk_imputes_midpoint_for_null_engagement(outputs):
    scores, bands = zip(
        *collect_rows(outputs["flight_risk"](), "flight_risk_score", "flight_risk_band")
    )
    assert scores == (94, 34, 40, 0, 30, 35, 52)
    assert bands == ("High", "Low", "Medium", "Low", "Low", "Low", "Medium")


def test_mobility_recommends_first_eligible_career_step(outputs):
    roles, confidence = zip(
        *collect_rows(
            outputs["internal_mobility"](), "recommended_role", "mobility_confidence"
        )
    )
    assert roles == (
        "Engineer - Senior",
        "Engineer - Lead",
        "Analyst - Lead",
        "Manager",
        None,
        "Clerk",
        "Clerk",
    )
    assert confidence == (1, 1, 0.66, 1, 1, 0.295, 1)


def test_pay_anomaly_score_is_zero_without_peers_or_variance(outputs):
    scores, flags = zip(
        *collect_rows(outputs["comp_anomaly"](), "anomaly_score", "anomaly_flag")
    )
    assert scores == (0.577, 0.577, 0.577, 1.732, None, 0, 0)
    assert flags == ("Low", "Low", "Low", "Medium", "Low", "Low", "Low")


def test_forecast_windows_span_gaps_and_order_null_month_first(outputs):
    months = [None, *map(day, ["2024-01-01", "2024-02-01", "2024-04-01", "2024-05-01"])]
    assert collect_sorted_rows(outputs["demand_forecast"]()) == list(
        zip(months, [1, 1.5, 1, 2, 1], [1, 1, 1, 2, 1])
    )
    assert collect_sorted_rows(outputs["dei_forecast"]()) == list(
        zip(
            months,
            [0.5, 0.375, 0.75, 0.25, 0.125],
            [0.505, 0.4419, 0.5471, 0.4629, 0.3788],
        )
    )


def test_health_attributes_all_employee_scores_to_each_of_their_units(outputs):
    assert collect_sorted_rows(outputs["workforce_health"]()) == [
        (None, 56.71, None, 50, 1, 0.5471, 2),
        ("U1", 59.32, approx(33.3), approx(43.333333), 4.25, 0.5471, 2),
        ("U2", 51.19, approx(76.233333), 35, 10, 0.5471, 2),
    ]


def test_health_supports_snapshot_attribution_and_latest_forecast(workforce):
    signals_df = health.unit_signals(
        workforce, Rules(health=HealthRules(attribution="snapshot", forecast="latest"))
    )
    assert collect_sorted_rows(
        signals_df, "business_unit", "avg_attrition_risk", "dei_ratio", "forecast_hc"
    ) == [
        (None, 0, 0.3788, 1),
        ("U1", approx(23.15), 0.3788, 1),
        ("U2", 74.5, 0.3788, 1),
    ]


def test_risk_buckets_use_rounded_score(spark):
    df = frame(spark, "x double", (39.994,), (39.995,), (74.994,), (74.995,))
    scored_df = scoring.with_attrition_risk(df, AttritionRules(["x"]))
    assert collect_rows(scored_df, "attrition_risk_bucket") == [
        ("Low",),
        ("Medium",),
        ("Medium",),
        ("High",),
    ]


def test_nan_is_treated_as_largest_value(spark):
    df = conform(
        frame(
            spark,
            "employee_id int, snapshot_date date, engagement_score double",
            (1, None, math.nan),
        )
    )
    scored_df = scoring.with_flight_risk(scoring.with_attrition_risk(df))
    assert collect_rows(scored_df, "risk_60_days", "flight_risk_band") == [
        (100, "High")
    ]


def test_flags_preserve_type_and_are_scored_by_numeric_value(spark):
    schema = "employee_id int, snapshot_date date, top_performer_flag boolean, critical_role_flag int"
    result_df = scoring.flight_risk_table(
        conform(frame(spark, schema, (1, None, True, 4)))
    )
    assert collect_rows(
        result_df, "top_performer_flag", "critical_role_flag", "flight_risk_score"
    ) == [(True, 4, 155)]


def test_career_steps_and_scales_are_configurable(workforce):
    rules = MobilityRules(
        steps=[CareerStep(" II", min_rating=4, min_tenure=24)], full_tenure=1500
    )
    result_df = scoring.mobility_table(workforce, rules, carry=["snapshot_date"])
    assert collect_rows(
        result_df, "snapshot_date", "recommended_role", "mobility_confidence"
    )[:3] == [
        (day("2024-01-15"), "Engineer II", 0.66),
        (day("2024-02-15"), "Engineer", 0.52),
        (day("2024-01-31"), "Analyst", 0.63),
    ]


def test_forecast_rounds_half_up_regardless_of_summation_order(spark):
    headcount_df = spark.range(500, numPartitions=3).selectExpr(
        "DATE '2024-01-31' AS snapshot_date", "0.1D AS headcount"
    )
    assert collect_rows(
        trends.monthly_forecasts(headcount_df, [DEFAULT_RULES.demand.trend])
    ) == [(day("2024-01-01"), 50, 51)]


def test_demand_and_diversity_forecasts_support_different_date_columns(workforce):
    df = workforce.selectExpr("*", "DATE '2030-06-06' AS budget_date")
    demand_df, diversity_df = trends.company_forecasts(
        df, Rules(demand=DemandRules("budget_date", growth_factor=2))
    )
    assert collect_rows(demand_df) == [(day("2030-06-01"), 6.5, 13)]
    assert diversity_df.count() == 5


def test_constant_pay_has_zero_stddev_across_partitions(spark):
    constant_pay_df = spark.range(1000, numPartitions=7).selectExpr(
        "'A' AS pay_band", "33333.33D AS compensation_amount"
    )
    assert collect_rows(pay.band_statistics(constant_pay_df)) == [
        ("A", 1000, 1000, 33333.33, 0)
    ]


def test_anomaly_thresholds_are_configurable(spark):
    df = frame(
        spark,
        "employee_id int, pay_band string, compensation_amount int",
        *[(1, "A", 10)] * 9,
        (2, "A", 99)
    )
    for rules, expected_flag in (
        (PayRules(), "High"),
        (PayRules(high_threshold=3.5, medium_threshold=3), "Medium"),
    ):
        assert collect_rows(
            pay.anomaly_table(df, rules), "anomaly_score", "anomaly_flag"
        )[-1] == (3, expected_flag)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.floats(-500, 500)] * 2), min_size=20, max_size=100
    )
)
def test_risks_are_bounded_and_monotonic_across_horizons(spark, features):
    df = frame(spark, "a double, b double", *features).selectExpr(
        "1 AS employee_id", "*"
    )
    result_df = scoring.attrition_table(df, AttritionRules(["a", "b"], [0.6, -0.4]))
    risks = collect_rows(result_df, "risk_30_days", "risk_60_days", "risk_90_days")
    assert len(risks) == len(features)
    assert all(
        0 <= risk_30 <= risk_60 <= risk_90 <= 100 for risk_30, risk_60, risk_90 in risks
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: AttritionRules([]),
        lambda: AttritionRules("tenure_months"),
        lambda: AttritionRules(["a", "b"], [1.0]),
        lambda: HealthRules(weights={"attrition": 1.0}),
        lambda: HealthRules(weights=HEALTH_WEIGHTS | {"luck": 1.0}),
        lambda: HealthRules(attribution="team"),
        lambda: DemandRules(window_months=0),
    ],
)
def test_rejects_invalid_rules(make):
    with pytest.raises(ConfigError):
        make()
