"""Business unit health index: a weighted sum of eight signals, each scaled and capped at 100."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.functions.dates import snapshot_month
from crewgauge.functions.numeric import sum_columns, as_double, round_half_up
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import Stored
from crewgauge.operators.pay import (
    ANOMALY_SCORE,
    materialize_band_stats,
    with_pay_anomaly,
)
from crewgauge.operators.scoring import (
    CONFIDENCE,
    FLIGHT_SCORE,
    RISK,
    with_attrition_risk,
    with_flight_risk,
    with_mobility,
)
from crewgauge.operators.snapshots import drop_nulls
from crewgauge.operators.trends import FORECAST_MONTH, company_series, monthly_forecasts
from crewgauge.rules import DEFAULT_RULES, HealthRules, Rules, Trend
from crewgauge.schema import DATE, EMPLOYEE_ID, SNAPSHOT_MONTH

HEALTH_SCORE = "workforce_health_score"
PUBLISHED_SIGNALS = (
    "avg_attrition_risk",
    "avg_engagement",
    "avg_absenteeism",
    "dei_ratio",
    "forecast_hc",
)


@dataclass(frozen=True)
class HealthSignal:
    """Defines how a unit-level metric is converted to health index points."""

    column: str
    if_unknown: float
    scale: float = 1.0
    harmful: bool = False

    def points(self) -> Column:
        scaled_value = F.least(
            as_double(self.column, if_null=self.if_unknown) * self.scale, F.lit(100.0)
        )
        return 100.0 - scaled_value if self.harmful else scaled_value


# Health weight key -> signal definition, including the default used when a unit's value is null.
SIGNALS = {
    "attrition": HealthSignal("avg_attrition_risk", if_unknown=50, harmful=True),
    "hiring_velocity": HealthSignal("avg_hiring_velocity", if_unknown=50),
    "engagement": HealthSignal("avg_engagement", if_unknown=50),
    "diversity": HealthSignal("dei_ratio", if_unknown=0.5, scale=100),
    "absenteeism": HealthSignal(
        "avg_absenteeism", if_unknown=10, scale=10, harmful=True
    ),
    "mobility": HealthSignal("avg_mobility_conf", if_unknown=0.5, scale=100),
    "flight_risk": HealthSignal("avg_flight_risk", if_unknown=40, harmful=True),
    "comp_anomaly": HealthSignal(
        "avg_comp_anomaly", if_unknown=1, scale=20, harmful=True
    ),
}

# Row-level score column -> unit-level mean column.
SCORE_MEANS = {
    RISK: "avg_attrition_risk",
    FLIGHT_SCORE: "avg_flight_risk",
    CONFIDENCE: "avg_mobility_conf",
    ANOMALY_SCORE: "avg_comp_anomaly",
}


def with_all_scores(
    df: DataFrame, rules: Rules = DEFAULT_RULES, norms: Stored | None = None
) -> DataFrame:
    """Add all four row-level scores to one DataFrame to avoid joining them later."""
    scored_df = with_flight_risk(with_attrition_risk(df, rules.attrition), rules.flight)
    return with_pay_anomaly(with_mobility(scored_df, rules.mobility), rules.pay, norms)


def health_index(weights: Mapping[str, float]) -> Column:
    """Compute the unrounded health index from the eight signal columns. The weights are not normalised."""
    return sum_columns(
        signal.points() * float(weights[key]) for key, signal in SIGNALS.items()
    )


def with_health_index(
    signals_df: DataFrame, weights: Mapping[str, float], output_col: str = HEALTH_SCORE
) -> DataFrame:
    """Add the health index to a DataFrame containing the eight signal columns."""
    return signals_df.withColumn(output_col, health_index(weights)).withColumn(
        output_col, round_half_up(F.col(output_col), 2)
    )


def input_columns(rules: HealthRules) -> dict[str, str]:
    """Map each of the three input means to its source column."""
    return {
        "avg_absenteeism": rules.absenteeism_col,
        "avg_engagement": rules.engagement_col,
        "avg_hiring_velocity": rules.hiring_velocity_col,
    }


def unit_means(
    df: DataFrame, rules: Rules = DEFAULT_RULES, norms: Stored | None = None
) -> DataFrame:
    """Compute the row count, three input means and four score means per unit, including the null unit."""
    scored_df = with_all_scores(df, rules, norms)
    if rules.health.attribution == "snapshot":
        return scored_df.groupBy(rules.health.business_unit_col).agg(
            *_input_means(rules.health), *_row_score_means()
        )
    return _employee_weighted_means(scored_df, rules.health)


def unit_signals(
    df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    norms: Stored | None = None,
    series: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return ``unit_means`` with the company-wide diversity and headcount forecasts added to each unit.

    Builds a lazy plan with three scans and needs no checkpoint directory. ``norms`` and ``series`` accept the
    results of ``materialize_band_stats`` and ``company_series`` for the same input; each saves one scan.
    """
    signals_df = unit_means(df, rules, norms)
    trends = headline_trends(rules)
    for date_col, forecasts_df in (series or company_series(df, rules)).items():
        agg_exprs = [
            headline_forecast(t, rules.health).alias(name)
            for name, t in trends.items()
            if t.date_col == date_col
        ]
        signals_df = signals_df.select(
            "*", F.inline(forecasts_df.select(F.array(F.struct(*agg_exprs))).scalar())
        )
    return signals_df


def headline_trends(rules: Rules) -> dict[str, Trend]:
    """Return the company-wide trends, keyed by their output column in ``unit_signals``."""
    return {"dei_ratio": rules.diversity.trend, "forecast_hc": rules.demand.trend}


def headline_forecast(trend: Trend, rules: HealthRules) -> Column:
    """Aggregate a trend's monthly forecasts to the maximum, or to the latest if the rules specify it."""
    return (
        F.max_by(trend.forecast_col, FORECAST_MONTH)
        if rules.forecast == "latest"
        else F.max(trend.forecast_col)
    )


def health_table(
    signals_df: DataFrame, rules: HealthRules = DEFAULT_RULES.health
) -> DataFrame:
    """Build the published health table from the output of ``unit_signals``."""
    return with_health_index(signals_df, rules.weights).select(
        rules.business_unit_col, HEALTH_SCORE, *PUBLISHED_SIGNALS
    )


def compare_weightings(
    signals_df: DataFrame, scenarios: Mapping[str, HealthRules]
) -> DataFrame:
    """Add ``<scenario>_score`` and ``<scenario>_rank`` to ``unit_signals``; the means are computed once.

    The ranking sorts one row per unit. Ties share a rank and leave a gap.
    """
    for name, rules in scenarios.items():
        signals_df = with_health_index(signals_df, rules.weights, f"{name}_score")
    ranks = {
        f"{name}_rank": F.rank().over(Window.orderBy(F.desc(f"{name}_score")))
        for name in scenarios
    }
    return signals_df.withColumns(ranks)


def index_breakdown(
    signals_df: DataFrame, rules: HealthRules = DEFAULT_RULES.health
) -> DataFrame:
    """Break down each unit's index by signal into weighted points earned and weighted shortfall from 100."""
    components = [
        F.struct(
            F.lit(name).alias("signal"),
            F.col(signal.column).alias("observed"),
            (signal.points() * float(rules.weights[name])).alias("points_earned"),
            ((100 - signal.points()) * float(rules.weights[name])).alias(
                "points_missed"
            ),
        )
        for name, signal in SIGNALS.items()
    ]
    return signals_df.select(rules.business_unit_col, F.inline(F.array(*components)))


def monthly_health(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the health index per unit and month from that group's rows and the month's diversity forecast."""
    unit_col = rules.health.business_unit_col
    diversity_trend = rules.diversity.trend
    means_df = (
        drop_nulls(
            with_all_scores(df, rules, materialize_band_stats(df, rules.pay)), DATE
        )
        .groupBy(unit_col, snapshot_month())
        .agg(*_input_means(rules.health), *_row_score_means())
    )
    forecasts_df = monthly_forecasts(df, [diversity_trend]).select(
        F.col(FORECAST_MONTH).alias(SNAPSHOT_MONTH),
        F.col(diversity_trend.forecast_col).alias("dei_ratio"),
    )
    scored_df = with_health_index(
        join_lookup(means_df, forecasts_df, [SNAPSHOT_MONTH]),
        rules.health.weights,
        "health_score",
    )
    prev_score = F.lag("health_score").over(
        Window.partitionBy(unit_col).orderBy(SNAPSHOT_MONTH)
    )
    return scored_df.select(
        unit_col,
        SNAPSHOT_MONTH,
        "row_count",
        "health_score",
        prev_score.alias("previous_score"),
        "dei_ratio",
    )


def _input_means(rules: HealthRules) -> list[Column]:
    means = [
        F.avg(as_double(column)).alias(mean)
        for mean, column in input_columns(rules).items()
    ]
    return [F.count("*").alias("row_count"), *means]


def _row_score_means() -> list[Column]:
    return [F.avg(score).alias(mean) for score, mean in SCORE_MEANS.items()]


def _employee_weighted_means(scored_df: DataFrame, rules: HealthRules) -> DataFrame:
    """Compute input and score means per unit, attributing all of an employee's scores to each of their rows.

    A self-join would be quadratic in an employee's snapshots. Over that join, a unit's total is the sum
    of (employee's rows in the unit) x (employee's score total), and likewise for its count. Rows are
    therefore pre-aggregated by employee and unit, so each window partition has at most one row per unit.
    Counts are doubles because their products can overflow a long for a shared placeholder ID. Rows with a
    null ID contribute to the input means but not the score means, and the null unit has no score means.
    """
    unit_col = rules.business_unit_col
    input_cols = input_columns(rules)
    # Only the pay score can be null, so the others share the row count.
    count_cols = dict.fromkeys(SCORE_MEANS, "rows") | {ANOMALY_SCORE: "paid_rows"}
    totals_df = scored_df.groupBy(EMPLOYEE_ID, unit_col).agg(
        F.count("*").alias("row_count"),
        F.count("*").cast("double").alias("rows"),
        F.count(ANOMALY_SCORE).cast("double").alias("paid_rows"),
        *(F.sum(score).alias(score) for score in SCORE_MEANS),
        *(
            F.sum(as_double(column)).alias(f"{mean}_sum")
            for mean, column in input_cols.items()
        ),
        *(
            F.count(as_double(column)).alias(f"{mean}_rows")
            for mean, column in input_cols.items()
        ),
    )
    employee_window = Window.partitionBy(EMPLOYEE_ID)
    weight = F.when(F.isnotnull(EMPLOYEE_ID) & F.isnotnull(unit_col), F.col("rows"))
    weighted_df = totals_df.withColumns(
        {
            n: weight * F.sum(n).over(employee_window)
            for n in ("rows", "paid_rows", *SCORE_MEANS)
        }
    )
    return weighted_df.groupBy(unit_col).agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.try_divide(F.sum(f"{mean}_sum"), F.sum(f"{mean}_rows")).alias(mean)
            for mean in input_cols
        ),
        *(
            F.try_divide(F.sum(score), F.sum(count_cols[score])).alias(mean)
            for score, mean in SCORE_MEANS.items()
        ),
    )
