"""Headcount and diversity trend and forecast queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewgauge.operators import trends
from crewgauge.operators.snapshots import drop_nulls
from crewgauge.queries.sql import MONTH_EXPR, WITH_CURATED
from crewgauge.rules import DEFAULT_RULES
from crewgauge.schema import DATE, BUSINESS_UNIT
from crewgauge.sources.extracts import read_workforce


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly company headcount and its forecast: the trailing three-month mean with 1% growth."""
    return trends.monthly_forecasts(
        read_workforce(spark, folder), [DEFAULT_RULES.demand.trend]
    )


DEMAND_FORECAST_SQL = f"{WITH_CURATED} SELECT forecast_month, actual_headcount, forecast_headcount FROM forecasts"


def diversity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly mean diversity ratio and its forecast: the trailing three-month mean with 1% growth."""
    return trends.monthly_forecasts(
        read_workforce(spark, folder), [DEFAULT_RULES.diversity.trend]
    )


DIVERSITY_FORECAST_SQL = f"""{WITH_CURATED}
    SELECT forecast_month, actual_diversity_ratio, forecast_diversity_ratio FROM forecasts
"""


def unit_trend_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast headcount and diversity per business unit, without rounding because units can be small."""
    trend_specs = [DEFAULT_RULES.demand.trend, DEFAULT_RULES.diversity.trend]
    return trends.monthly_forecasts(
        drop_nulls(read_workforce(spark, folder), DATE),
        trend_specs,
        [BUSINESS_UNIT],
        rounded=False,
    )


UNIT_TREND_FORECASTS_SQL = f"""
    SELECT business_unit, {MONTH_EXPR} AS forecast_month, sum(headcount)::DOUBLE AS actual_headcount,
           1.01 * avg(sum(headcount)) OVER recent AS forecast_headcount, avg(diversity_ratio) AS actual_diversity_ratio,
           1.01 * avg(avg(diversity_ratio)) OVER recent AS forecast_diversity_ratio
    FROM employee_curated WHERE snapshot_date IS NOT NULL GROUP BY business_unit, {MONTH_EXPR}
    WINDOW recent AS (PARTITION BY business_unit ORDER BY {MONTH_EXPR} ROWS 2 PRECEDING)
"""


def _headcount_series_sql(group_by: str) -> str:
    return f"""
        SELECT {group_by}, {MONTH_EXPR} AS month, sum(headcount)::DOUBLE AS actual FROM employee_curated
        WHERE snapshot_date IS NOT NULL AND headcount IS NOT NULL GROUP BY ALL
    """


def demand_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each business unit's headcount forecast with one-, three- and six-month trailing means."""
    return trends.backtest_forecast(read_workforce(spark, folder), [BUSINESS_UNIT])


DEMAND_FORECAST_BACKTEST_SQL = f"""
    WITH tests AS (
        SELECT business_unit, actual,
               list(actual) OVER (PARTITION BY business_unit ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
                   AS earlier
        FROM ({_headcount_series_sql("business_unit")}) QUALIFY len(earlier) = 6
    ), errors AS (
        SELECT *, abs(1.01 * list_avg(earlier[-window_months:]) - actual) AS miss
        FROM (SELECT *, unnest([1, 3, 6]) AS window_months FROM tests)
    )
    SELECT business_unit, window_months, count(*) AS test_months, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
           sum(miss) / nullif(sum(actual::DECIMAL(18, 6)), 0) AS wape
    FROM errors GROUP BY ALL
"""


def demand_forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast headcount over a twelve-month horizon by business unit and job family."""
    return trends.extend_forecast(
        read_workforce(spark, folder), [BUSINESS_UNIT, "job_family"]
    )


DEMAND_FORECAST_HORIZON_SQL = f"""
    WITH RECURSIVE series AS ({_headcount_series_sql("business_unit, job_family")}), extended AS (
        SELECT business_unit, job_family, 0 AS months_ahead, max(month) AS latest, list(actual ORDER BY month) AS path
        FROM series GROUP BY business_unit, job_family HAVING max(month) = (SELECT max(month) FROM series)
        UNION ALL
        SELECT business_unit, job_family, months_ahead + 1, latest, list_append(path, 1.01 * list_avg(path[-3:]))
        FROM extended WHERE months_ahead < 12
    )
    SELECT business_unit, job_family, months_ahead, (latest + to_months(months_ahead))::DATE AS forecast_month,
           path[-1] AS forecast_headcount
    FROM extended WHERE months_ahead > 0
"""


def demand_trend_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each business unit's headcount history and forecast the next six months."""
    return trends.linear_trend(read_workforce(spark, folder), [BUSINESS_UNIT])


DEMAND_TREND_MODEL_SQL = f"""
    WITH series AS (SELECT *, max(month) OVER () AS latest FROM ({_headcount_series_sql("business_unit")})), lines AS (
        SELECT business_unit, latest, count(*)::INT AS months_used,
               regr_slope(actual, date_diff('month', latest, month)) AS slope,
               regr_intercept(actual, date_diff('month', latest, month)) AS intercept
        FROM series GROUP BY ALL HAVING count(*) >= 6
    )
    SELECT business_unit, (latest + to_months(ahead))::DATE AS forecast_month,
           greatest(0, intercept + slope * ahead) AS trend_headcount, months_used
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS ahead FROM lines)
"""
