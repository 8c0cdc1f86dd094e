"""Test reports against hand-calculated results on small datasets with ties, nulls and duplicates."""

from pyspark.sql import functions as F
from pytest import approx

from crewgauge.operators import (
    attrition,
    careers,
    equity,
    explain,
    flight,
    health,
    pay,
    people,
    quality,
    retention,
)
from crewgauge.rules import DEFAULT_RULES, AttritionRules, HealthRules, PayRules
from crewgauge.schema import WORKFORCE_COLUMNS, ColumnKind
from tests.builders import day, frame, collect_rows, collect_sorted_rows

JAN, FEB, MAR, APR = (day(f"2026-0{month}-01") for month in range(1, 5))
MID_JAN = day("2026-01-15")
SEPARATIONS_SCHEMA = "employee_id int, separation_date date, reason string"
TENURE_ATTRITION_RULES = AttritionRules(["tenure_months"])

_SQL_TYPES_BY_KIND = {
    ColumnKind.KEY: "bigint",
    ColumnKind.DATE: "date",
    ColumnKind.MEASURE: "double",
    ColumnKind.FLAG: "int",
    ColumnKind.LABEL: "string",
}


def workforce(spark, columns, *rows):
    """Build a workforce DataFrame from (employee_id, snapshot_date, *columns) tuples. All other columns are null."""
    records = [
        dict(zip(("employee_id", "snapshot_date", *columns.split()), row))
        for row in rows
    ]
    schema = ", ".join(
        f"{name} {_SQL_TYPES_BY_KIND[kind]}" for name, kind in WORKFORCE_COLUMNS.items()
    )
    return frame(
        spark,
        schema,
        *(tuple(map(record.get, WORKFORCE_COLUMNS)) for record in records),
    )


def test_risk_heatmap_counts_all_rows_and_distinct_employees(spark):
    snapshots = [
        (1, JAN, "A", 75),
        (1, MID_JAN, "A", 75),
        (None, JAN, "A", None),
        (2, JAN, "a", 74),
        (2, None, None, 500),
    ]
    heatmap_df = attrition.risk_heatmap(
        workforce(spark, "business_unit tenure_months", *snapshots),
        rules=TENURE_ATTRITION_RULES,
    )
    assert collect_sorted_rows(heatmap_df) == [
        (None, None, 1, 1, 1, 100, 1),
        ("A", JAN, 3, 1, 2, 50, 2 / 3),
        ("a", JAN, 1, 1, 0, 74, 0),
    ]


def test_compare_scenarios_scores_rows_under_each_rule_set(spark):
    workforce_df = workforce(
        spark,
        "tenure_months absence_days_90d",
        (1, JAN, 40, 10),
        (2, JAN, 75, None),
        (3, JAN, 5, 30),
    )
    scenarios = {
        "absence": AttritionRules(["absence_days_90d"], [4]),
        "tenure": TENURE_ATTRITION_RULES,
    }
    assert collect_sorted_rows(
        attrition.compare_scenarios(workforce_df, scenarios)
    ) == [
        ("absence", None, 1, 1, 1, approx(140 / 3)),
        ("tenure", None, 1, 1, 1, 40),
    ]


def test_bucket_migration_compares_highest_risk_buckets_in_consecutive_months_only(
    spark,
):
    snapshots = [
        (1, JAN, 10),
        (1, MID_JAN, 40),
        (1, FEB, 80),
        (2, JAN, 50),
        (2, FEB, 50),
        (2, FEB, 50),
        (2, APR, 0),
    ]
    workforce_df = workforce(
        spark, "tenure_months", *snapshots, (None, JAN, 0), (None, FEB, 0)
    )
    assert collect_sorted_rows(
        attrition.bucket_migration(workforce_df, TENURE_ATTRITION_RULES)
    ) == [
        (FEB, "Medium", "High", 1, 0.5),
        (FEB, "Medium", "Medium", 1, 0.5),
    ]


def test_tied_risk_scores_share_percentile_based_on_strictly_lower_scores(spark):
    snapshots = [
        (1, JAN, 0),
        (2, JAN, 30),
        (3, JAN, 5),
        (3, JAN, 30),
        (4, MID_JAN, 90),
        (1, FEB, 90),
        (None, JAN, 1),
    ]
    percentiles_df = attrition.risk_percentiles(
        workforce(spark, "tenure_months", *snapshots), TENURE_ATTRITION_RULES
    )
    assert collect_sorted_rows(percentiles_df) == [
        (1, JAN, 0, 0),
        (1, FEB, 90, 0),
        (2, JAN, 30, 25),
        (3, JAN, 30, 25),
        (4, MID_JAN, 90, 75),
    ]


def test_recommended_paths_computes_share_per_role(spark):
    snapshots = [
        (1, JAN, "Cook", 4.5, 2),
        (1, JAN, "Cook", 4.5, 2),
        (2, JAN, "Cook", 5, 1),
        (None, JAN, "Cook", None, 9),
    ]
    workforce_df = workforce(
        spark,
        "current_role performance_rating tenure_months",
        *snapshots,
        (3, JAN, None, 5, 5),
    )
    assert collect_sorted_rows(careers.recommended_paths(workforce_df)) == [
        ("Cook", "Cook", 1, 0, 0.25, 1),
        ("Cook", "Cook - Lead", 1, 1, 0.25, approx(0.73)),
        ("Cook", "Cook - Senior", 2, 1, 0.5, approx(0.69)),
    ]


def test_observed_paths_counts_role_moves_and_distinct_employees(spark):
    alternating_roles = [
        (1, JAN, "A"),
        (1, FEB, "B"),
        (1, FEB, "C"),
        (1, MAR, "A"),
        (1, APR, "B"),
    ]
    workforce_df = workforce(
        spark,
        "current_role",
        *alternating_roles,
        (2, JAN, "A"),
        (2, FEB, None),
        (2, APR, "a"),
    )
    assert collect_sorted_rows(
        careers.observed_paths(careers.role_moves(workforce_df))
    ) == [
        ("A", "B", 2, 1, FEB, APR, 2 / 3),
        ("A", "a", 1, 1, APR, APR, 1 / 3),
        ("B", "A", 1, 1, MAR, MAR, 1),
    ]


def test_band_rollup_distinguishes_null_job_family_from_subtotal(spark):
    columns = "business_unit job_family top_performer_flag engagement_score headcount"
    workforce_df = workforce(
        spark,
        columns,
        (1, JAN, "A", "F", 2, 0, 0.5),
        (2, JAN, "A", None, 1, None, 1),
        (3, JAN, None, "F", 0, 100, 1),
    )
    assert collect_sorted_rows(flight.band_rollup(workforce_df)) == [
        ("company", None, None, 1, 1, 1, 0.5, 40),
        ("family", None, "F", 0, 0, 1, 0, 0),
        ("family", "A", None, 0, 1, 0, 0, 40),
        ("family", "A", "F", 1, 0, 0, 0.5, 80),
        ("unit", None, None, 0, 0, 1, 0, 0),
        ("unit", "A", None, 1, 1, 0, 0.5, 60),
    ]


def test_flight_risk_effects_are_relative_to_mean(spark):
    workforce_df = workforce(
        spark,
        "top_performer_flag engagement_score",
        (1, JAN, 1, 90),
        (2, JAN, None, None),
    )
    effect_columns = (
        "top_performer_effect",
        "critical_role_effect",
        "engagement_effect",
    )
    assert collect_sorted_rows(
        explain.explain_flight_risk(workforce_df), "employee_id", *effect_columns
    ) == [(1, 12.5, 0, -6), (2, -12.5, 0, 6)]


def test_monthly_health_uses_per_month_diversity_and_lags_across_missing_months(spark):
    workforce_df = workforce(
        spark,
        "engagement_score diversity_ratio",
        (1, JAN, 100, 0.4),
        (None, MAR, 0, 0.8),
        (1, None, 50, None),
    )
    assert collect_sorted_rows(health.monthly_health(workforce_df)) == [
        (None, JAN, 1, 73.56, None, 0.404),
        (None, MAR, 1, 60.09, 73.56, 0.606),
    ]


def test_weighting_ranks_skip_after_ties_and_breakdown_sums_to_index(spark):
    workforce_df = workforce(
        spark,
        "business_unit engagement_score",
        (1, JAN, "A", 100),
        (2, JAN, "B", 100),
        (3, JAN, "C", 0),
    )
    signals_df = health.unit_signals(workforce_df)
    negative_engagement_rules = HealthRules(
        weights=dict.fromkeys(DEFAULT_RULES.health.weights, 0) | {"engagement": -1}
    )
    comparison_df = health.compare_weightings(
        signals_df,
        {"usual": DEFAULT_RULES.health, "contrary": negative_engagement_rules},
    )
    assert collect_sorted_rows(
        comparison_df,
        "business_unit",
        "usual_score",
        "usual_rank",
        "contrary_score",
        "contrary_rank",
    ) == [
        ("A", 75, 1, -100, 2),
        ("B", 75, 1, -100, 2),
        ("C", 58.5, 3, 0, 1),
    ]
    breakdown_df = health.index_breakdown(signals_df).filter("business_unit = 'C'")
    assert {
        signal: points
        for signal, *points in collect_rows(
            breakdown_df, "signal", "points_earned", "points_missed"
        )
    } == {
        "attrition": [25, 0],
        "hiring_velocity": [7.5, 7.5],
        "engagement": [0, 15],
        "diversity": [7.5, 7.5],
        "absenteeism": [0, 10],
        "mobility": [10, 0],
        "flight_risk": [3.5, 1.5],
        "comp_anomaly": [5, 0],
    }


def test_peer_anomaly_excludes_rows_with_null_group_key_or_compensation(spark):
    snapshots = [
        *[(1, JAN, "G", 10)] * 4,
        (2, JAN, "G", 60),
        (3, FEB, "G", 999),
        (4, JAN, None, 5),
        (5, JAN, "G", None),
    ]
    workforce_df = workforce(spark, "pay_band compensation_amount", *snapshots)
    rules = PayRules(high_threshold=3, medium_threshold=2)
    scored_df = pay.with_peer_anomaly(
        workforce_df, ["pay_band", "snapshot_date"], rules
    )
    assert collect_sorted_rows(
        scored_df,
        "employee_id",
        "peer_rows",
        "peer_avg_comp",
        "peer_std_comp",
        "anomaly_score",
        "anomaly_flag",
    ) == [
        *[(1, 5, 20, 20, 0.5, "Low")] * 4,
        (2, 5, 20, 20, 2, "Medium"),
        (3, 1, 999, 0, 0, "Low"),
    ]


def test_gender_pay_gaps_counts_each_employee_once_using_latest_gender(spark):
    pay_rows = [(1, 10), (1, 30), (2, 30), (3, 100), (4, 40), (5, 60), (5, 0), (6, 999)]
    workforce_df = workforce(
        spark,
        "pay_band compensation_amount",
        *((employee_id, JAN, "G", amount) for employee_id, amount in pay_rows),
        (4, JAN, "H", 7),
    )
    gender_rows = [
        (1, JAN, "Male"),
        (1, FEB, " female"),
        (2, JAN, "Female"),
        (3, JAN, "Male"),
        (3, JAN, "Female"),
    ]
    gender_rows += [(4, JAN, "MALE"), (5, JAN, "Male"), (6, JAN, "Non-binary")]
    pay_gaps_df = equity.gender_pay_gaps(
        workforce_df,
        frame(
            spark, "employee_id int, snapshot_date date, gender string", *gender_rows
        ),
    )
    assert collect_sorted_rows(pay_gaps_df) == [
        ("G", 3, 2, 50, 50, 30, 50, 1, 0.6),
        ("H", 0, 1, None, 7, None, 7, None, None),
    ]


def test_latest_scores_takes_max_of_each_score_across_tied_snapshots(spark):
    columns = "business_unit tenure_months top_performer_flag"
    snapshots = [
        (1, JAN, "A", 160, 0),
        (1, FEB, "C", 125, 0),
        (1, FEB, "B", 10, 3),
        (2, JAN, None, 10, 0),
        (3, None, "A", 0, 0),
    ]
    assert collect_sorted_rows(
        people.latest_scores(workforce(spark, columns, *snapshots))
    ) == [
        (1, FEB, 2, "B", 75, 90, 1, 0, True, 2),
        (2, JAN, 1, None, 6, 15, 1, 0, False, 0),
    ]


def test_monthly_profile_passes_at_thresholds_and_fails_when_exceeded(spark):
    workforce_df = workforce(
        spark,
        "headcount",
        *[(1, JAN, 1)] * 9,
        (1, JAN, None),
        (1, FEB, -1),
        (1, FEB, 0),
        (1, FEB, 4),
        (1, None, None),
    )
    assert collect_sorted_rows(
        quality.monthly_profile(workforce_df, {"headcount": (0, 1)})
    ) == [
        (None, "headcount", 1, 1, 0, 0, None, None, None, False),
        (JAN, "headcount", 10, 1, 0, 0, 1, 1, 1, True),
        (FEB, "headcount", 3, 0, 1, 1, -1, 4, 1, False),
    ]


def test_grain_violations_classifies_duplicate_conflicting_and_off_cycle_rows(spark):
    snapshots = [
        (1, JAN, None),
        (1, JAN, None),
        (2, JAN, 1),
        (2, MID_JAN, 0.5),
        (3, JAN, 1),
        (3, JAN, 0.25),
        (3, MID_JAN, 1),
    ]
    workforce_df = workforce(
        spark,
        "headcount",
        *snapshots,
        (4, JAN, 1),
        (4, FEB, 1),
        (None, JAN, 1),
        (None, JAN, 1),
    )
    assert collect_sorted_rows(quality.grain_violations(workforce_df)) == [
        (1, JAN, 2, 1, 1, "copy", 0),
        (2, JAN, 2, 2, 2, "off_cycle", 0.5),
        (3, JAN, 3, 3, 2, "conflict", 1.25),
    ]


def test_preview_numbers_top_rows_and_keeps_duplicates(spark):
    df = frame(spark, "risk int, id int", (None, 1), (5, 3), (5, 2), (9, 4), (9, 4))
    assert collect_rows(quality.preview(df, [F.desc("risk"), F.asc("id")], 3)) == [
        (1, 9, 4),
        (2, 9, 4),
        (3, 5, 2),
    ]


def test_retention_rates_exclude_censored_months_and_survival_ignores_sentinel_tenure(
    spark,
):
    snapshots = [
        (1, JAN, 0),
        (2, JAN, 0),
        (3, JAN, 999),
        (4, JAN, -1),
        (2, FEB, 1),
        (5, FEB, 0),
    ]
    workforce_df = workforce(spark, "tenure_months", *snapshots)
    separations_df = frame(
        spark, SEPARATIONS_SCHEMA, (1, day("2026-02-28"), "Dismissal")
    )
    turnover_columns = ("snapshot_month", "people", "exits", "annual_turnover")
    assert collect_sorted_rows(
        retention.turnover(workforce_df, separations_df), *turnover_columns
    ) == [(JAN, 4, 1, 3), (FEB, 2, None, None)]
    assert collect_sorted_rows(
        retention.turnover(
            workforce_df, separations_df, observed_until=day("2026-03-31")
        ),
        *turnover_columns,
    )[1] == (FEB, 2, 0, 2)
    assert collect_sorted_rows(
        retention.survival(workforce_df, separations_df),
        "tenure_months",
        "at_risk",
        "retained",
    ) == [(0, 2, 0.5)]
