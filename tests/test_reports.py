"""Example-based tests for the reporting operators, using different parameters from the built-in queries."""

import math

import pytest
from pytest import approx

from crewgauge.operators import (
    attrition,
    equity,
    explain,
    flight,
    movement,
    quality,
    retention,
    trends,
)
from crewgauge.rules import AttritionRules, DemandRules, FlightRules
from crewgauge.schema import ColumnKind
from tests.builders import day, frame, collect_rows, collect_sorted_rows

JAN, FEB, MAR, APR, MAY, JUN = (day(f"2026-0{month}-01") for month in range(1, 7))
KEY = "employee_id int, snapshot_date date"
SEPARATIONS_SCHEMA = "employee_id int, separation_date date, reason string"

# Rules that use column x directly as the score.
X_ATTRITION_RULES = AttritionRules(["x"])
X_FLIGHT_RULES = FlightRules("x", "x", "x", "x", 1, 0, 0, 0)


def test_high_risk_spells_end_at_missing_month_and_use_monthly_max_score(spark):
    scores = [
        (1, JAN, 70),
        (1, FEB, 10),
        (1, FEB, 95),
        (1, APR, 80),
        (1, MAY, 80),
        (2, JAN, 99),
        (2, FEB, 69),
    ]
    spells_df = flight.high_risk_spells(
        frame(spark, f"{KEY}, x int", *scores), min_months=2, rules=X_FLIGHT_RULES
    )
    assert collect_sorted_rows(spells_df) == [
        (1, JAN, FEB, 2, 95, False),
        (1, APR, MAY, 2, 80, True),
    ]


def test_watchlist_deduplicates_employees_and_breaks_ties_by_id(spark):
    scores = [
        (3, "North", 50),
        (2, "North", 50),
        (1, "North", 5),
        (1, "North", 80),
        (4, None, 1),
        (5, None, 0),
    ]
    watchlist_df = flight.watchlist(
        frame(spark, "employee_id int, site string, x int", *scores),
        2,
        "site",
        X_FLIGHT_RULES,
    )
    assert collect_sorted_rows(watchlist_df) == [
        (None, 1, 4, 1, "Low"),
        ("North", 1, 1, 80, "High"),
        ("North", 2, 2, 50, "Medium"),
    ]


def test_backtest_counts_separations_after_snapshot_date_and_auc_ties_as_half(spark):
    snapshots_df = frame(
        spark, f"{KEY}, x int", (1, JAN, 80), (2, JAN, 80), (3, JAN, 10)
    )
    separations_df = frame(
        spark,
        SEPARATIONS_SCHEMA,
        (1, day("2026-01-08"), None),
        (2, JAN, None),
        (3, day("2026-01-09"), None),
    )
    assert collect_sorted_rows(
        attrition.backtest(snapshots_df, separations_df, [1, 7], X_ATTRITION_RULES)
    ) == [
        (1, "High", 2, 0, 0, None),
        (1, "Low", 1, 0, 0, None),
        (7, "High", 2, 1, 0.5, 0.75),
        (7, "Low", 1, 0, 0, 0.75),
    ]


def test_mean_score_plus_feature_effects_equals_raw_score(spark):
    snapshots_df = frame(
        spark, f"{KEY}, x int, y int", (1, JAN, 4, None), (2, JAN, 0, 6), (3, JAN, 2, 3)
    )
    explained_df = explain.explain_attrition(
        snapshots_df, AttritionRules(["x", "y"], [1, 2])
    )
    assert collect_rows(
        explained_df, "raw_score", "base_score", "x_effect", "y_effect", "top_driver"
    ) == [
        (4, 8, 2, -6, "x"),
        (12, 8, -2, 6, "y"),
        (8, 8, 0, 0, "x"),
    ]


def test_top_driver_breaks_ties_by_feature_order_despite_float_error(spark):
    snapshots_df = frame(
        spark, f"{KEY}, x double, y double", (1, JAN, 0, 0.2), (2, JAN, 2, 2.2)
    )
    assert collect_rows(
        explain.explain_attrition(snapshots_df, AttritionRules(["x", "y"])),
        "top_driver",
    ) == [("x",), ("x",)]


@pytest.fixture
def placements(spark):
    """Snapshots in which employee 1 stays in unit A, 2 transfers to B, 3 leaves and 4 joins C. March is missing."""
    rows = [(1, JAN, "A"), (2, JAN, "A"), (3, JAN, "A"), (1, FEB, "A"), (2, FEB, "B")]
    rows += [(1, APR, "A"), (1, APR, "Z"), (2, APR, "B"), (4, APR, "C")]
    return frame(spark, f"{KEY}, business_unit string", *rows)


def test_headcount_bridge_compares_with_previous_available_month(placements):
    assert collect_sorted_rows(movement.headcount_bridge(placements)) == [
        (FEB, "A", 3, 0, 0, 1, 1, 1),
        (FEB, "B", 0, 0, 1, 0, 0, 1),
        (APR, "A", 1, 0, 0, 0, 0, 1),
        (APR, "B", 1, 0, 0, 0, 0, 1),
        (APR, "C", 0, 1, 0, 0, 0, 1),
    ]


def test_headcount_projection_estimates_transitions_from_consecutive_months_only(
    placements,
):
    projected = [
        headcount
        for _, _, headcount in collect_sorted_rows(
            movement.project_headcount_without_hiring(placements, months=2)
        )
    ]
    assert projected == approx([1, 1 / 3, 1 / 9, 1, 4 / 3, 13 / 9, 1, 1, 1])


@pytest.fixture
def series(spark):
    return frame(
        spark,
        "snapshot_date date, headcount int",
        (JAN, 10),
        (FEB, 8),
        (APR, 4),
        (None, 99),
        (MAY, None),
    )


def test_forecast_backtest_has_no_lookahead(series):
    errors_df = trends.backtest_forecast(
        series, [], [1, 2], DemandRules(growth_factor=1).trend
    )
    assert collect_sorted_rows(errors_df) == [(1, 1, 4, 4, 1), (2, 1, 5, 5, 1.25)]


def test_multi_step_forecast_is_recursive(series):
    forecast_df = trends.extend_forecast(
        series, [], 2, DemandRules(growth_factor=2, window_months=2).trend
    )
    assert collect_rows(forecast_df) == [(1, MAY, 12), (2, JUN, 16)]


def test_linear_trend_accounts_for_gaps_and_clamps_at_zero(series):
    trend_df = trends.linear_trend(series, [], months=3, min_points=3)
    assert [
        headcount for (headcount,) in collect_rows(trend_df, "trend_headcount")
    ] == approx([2, 0, 0])


def test_representation_uses_point_in_time_attributes(spark):
    snapshots_df = frame(
        spark,
        f"{KEY}, headcount double",
        (1, JAN, 1),
        (1, FEB, 0.5),
        (2, FEB, None),
        (1, MAR, 1),
    )
    versions_df = frame(
        spark, f"{KEY}, status string", (1, FEB, " Veteran"), (1, MAR, "")
    )
    assert collect_sorted_rows(
        equity.representation(
            snapshots_df, versions_df, ["status"], window_months=2
        ).drop("attribute")
    ) == [
        (JAN, "unknown", 1, 1, 1, 1),
        (FEB, "unknown", 1, 0, 0.5, 0.75),
        (FEB, "veteran", 1, 0.5, 0.5, 0.5),
        (MAR, "unknown", 1, 1, 1, 0.75),
    ]


def test_separations_are_attributed_to_preceding_month(spark):
    rows = [
        (1, JAN, "A", 0, 1),
        (2, JAN, "A", 0, 0),
        (2, FEB, "A", 1, 0),
        (3, FEB, "A", 1, 0),
        (4, FEB, "A", 1, 0),
    ]
    snapshots_df = frame(
        spark, f"{KEY}, business_unit string, tenure_months int, x int", *rows
    )
    separations_df = frame(
        spark,
        SEPARATIONS_SCHEMA,
        (1, day("2026-02-10"), "resignation "),
        (3, MAR, "Dismissal"),
        (3, MAR, "Dismissal"),
    )
    turnover_df = retention.turnover(
        snapshots_df, separations_df, rules=X_FLIGHT_RULES, observed_until=APR
    )
    assert collect_sorted_rows(turnover_df) == [
        ("A", JAN, 2, 1, 1, 1, 6),
        ("A", FEB, 3, 1, 0, 0, 4.8),
    ]
    survival_df = retention.survival(
        snapshots_df, separations_df, by="business_unit", observed_until=APR
    )
    assert collect_sorted_rows(survival_df, "tenure_months", "at_risk", "retained") == [
        (0, 2, 0.5),
        (1, 3, approx(1 / 3)),
    ]


def test_drift_is_zero_for_unchanged_distribution_and_bins_nulls_separately(spark):
    rows = [(JAN, 1), (JAN, 2), (FEB, 1), (FEB, 9), (MAR, 1), (MAR, None)]
    drift_df = quality.population_drift(
        frame(spark, "snapshot_date date, x int", *rows), ["x"], FEB, bins=2
    )
    assert collect_sorted_rows(drift_df) == [
        ("x", FEB, 2, 0),
        ("x", MAR, 2, approx(2 / 3.5 * math.log(3))),
    ]


def test_column_quality_report_matches_names_case_insensitively(spark):
    # Synthetic data with malformed wage values.
    source_df = frame(
        spark, "WAGE string, age int", ("b", 1), ("a", None), ("7", 2), (None, 3)
    )
    required_columns = dict.fromkeys(["Wage", "age", "Site"], ColumnKind.MEASURE)
    assert collect_sorted_rows(
        quality.column_quality_report(source_df, required_columns)
    ) == [
        ("age", True, 1, 0, None),
        ("site", False, None, None, None),
        ("wage", True, 1, 2, "a"),
    ]
    assert collect_rows(
        quality.column_quality_report(source_df, {"site": ColumnKind.LABEL}), "present"
    ) == [(False,)]
