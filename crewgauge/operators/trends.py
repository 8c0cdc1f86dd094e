"""Monthly time series and their forecasts.

Rows are aggregated to one per series and month before any window function runs, so the size of a
window partition is bounded by the number of months, regardless of the size of the business unit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.errors import ConfigError
from crewgauge.functions.dates import latest_month, month_index, month_start
from crewgauge.functions.numeric import (
    as_double,
    round_half_up,
    stable_mean,
    stable_sum,
)
from crewgauge.operators.lineage import materialize
from crewgauge.operators.snapshots import drop_nulls
from crewgauge.rules import DEFAULT_RULES, Rules, Trend

FORECAST_MONTH = "forecast_month"


def monthly_actuals(
    df: DataFrame, trends: Sequence[Trend], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each trend by month in a single pass. Rows with a null date are grouped under a null month."""
    if len({trend.date_col for trend in trends}) != 1:
        raise ConfigError(
            "Trends that are computed together have to share their date column."
        )
    agg_exprs = [
        (stable_sum if trend.additive else stable_mean)(
            as_double(trend.value_col)
        ).alias(trend.actual_col)
        for trend in trends
    ]
    return df.groupBy(
        *group_cols, month_start(trends[0].date_col).alias(FORECAST_MONTH)
    ).agg(*agg_exprs)


def with_forecasts(
    actuals_df: DataFrame,
    trends: Sequence[Trend],
    group_cols: Sequence[str] = (),
    rounded: bool = True,
) -> DataFrame:
    """Add a forecast column per trend: the trailing mean, including the current month, times the trend's factor.

    The window is row-based, so it skips missing months. The null month sorts first.
    """
    month_window = Window.partitionBy(*group_cols).orderBy(
        F.asc_nulls_first(FORECAST_MONTH)
    )
    columns: list[Column | str] = [*group_cols, FORECAST_MONTH]
    for trend in trends:
        trailing_window = month_window.rowsBetween(
            1 - trend.window_months, Window.currentRow
        )
        forecast = stable_mean(F.col(trend.actual_col), trailing_window) * trend.factor
        columns += [trend.actual_col, forecast.alias(trend.forecast_col)]
    forecasts_df = actuals_df.select(*columns)
    if not rounded:
        return forecasts_df
    return forecasts_df.withColumns(
        {t.forecast_col: round_half_up(F.col(t.forecast_col), t.places) for t in trends}
    )


def monthly_forecasts(
    df: DataFrame,
    trends: Sequence[Trend],
    group_cols: Sequence[str] = (),
    rounded: bool = True,
) -> DataFrame:
    """Compute monthly actuals and forecasts, company-wide or grouped by ``group_cols``."""
    return with_forecasts(
        monthly_actuals(df, trends, group_cols), trends, group_cols, rounded
    )


def company_series(
    df: DataFrame, rules: Rules = DEFAULT_RULES, stored: bool = False
) -> dict[str, DataFrame]:
    """Return the demand and diversity forecasts as one DataFrame per distinct date column.

    The DataFrames are lazy unless ``stored`` is set, which materializes them for reuse.
    """
    trends = (rules.demand.trend, rules.diversity.trend)
    date_cols = {trend.date_col for trend in trends}
    series = {
        col: monthly_forecasts(df, [trend for trend in trends if trend.date_col == col])
        for col in date_cols
    }
    return {
        col: materialize(series_df).frame if stored else series_df
        for col, series_df in series.items()
    }


def company_forecasts(
    df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    series: Mapping[str, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the demand and diversity forecast tables, reusing the result of ``company_series`` if provided."""
    series, trends = series or company_series(df, rules), (
        rules.demand.trend,
        rules.diversity.trend,
    )
    demand_df, diversity_df = (
        series[t.date_col].select(FORECAST_MONTH, t.actual_col, t.forecast_col)
        for t in trends
    )
    return demand_df, diversity_df


def backtest_forecast(
    df: DataFrame,
    group_cols: Sequence[str],
    windows: Sequence[int] = (1, 3, 6),
    trend: Trend = DEFAULT_RULES.demand.trend,
) -> DataFrame:
    """Compute trailing-mean forecast errors for several window sizes using rolling-origin validation.

    Each month is predicted from earlier months only. All window sizes are evaluated on the same months:
    those with enough history for the largest window.
    """
    month_window = Window.partitionBy(*group_cols).orderBy(FORECAST_MONTH)
    actual = F.col(trend.actual_col)
    error_structs = [
        F.struct(
            F.lit(months).alias("window_months"),
            F.abs(
                F.avg(actual).over(month_window.rowsBetween(-months, -1)) * trend.factor
                - actual
            ).alias("error"),
        )
        for months in windows
    ]
    errors_df = (
        _non_null_actuals(df, group_cols, trend)
        .withColumns(
            {
                "trials": F.array(*error_structs),
                "place": F.row_number().over(month_window),
            }
        )
        .filter(F.col("place") > max(windows))
        .select(*group_cols, actual, F.inline("trials"))
    )
    return errors_df.groupBy(*group_cols, "window_months").agg(
        F.count("*").alias("test_months"),
        F.avg("error").alias("mae"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
        F.try_divide(F.sum("error"), stable_sum(actual)).alias("wape"),
    )


def extend_forecast(
    df: DataFrame,
    group_cols: Sequence[str],
    months: int = 12,
    trend: Trend = DEFAULT_RULES.demand.trend,
) -> DataFrame:
    """Extend the trailing-mean forecast recursively, using earlier forecasts as inputs for later months.

    Only series with data in the latest month are extended.
    """
    actuals_df = materialize(_non_null_actuals(df, group_cols, trend)).frame
    trailing_window = (
        Window.partitionBy(*group_cols)
        .orderBy(FORECAST_MONTH)
        .rowsBetween(1 - trend.window_months, 0)
    )
    with_recent_df = actuals_df.withColumn(
        "recent", F.collect_list(trend.actual_col).over(trailing_window)
    )
    latest_df = with_recent_df.filter(
        F.col(FORECAST_MONTH) == latest_month(actuals_df, FORECAST_MONTH)
    )

    def append_forecast(values: Column, _: Column) -> Column:
        length = F.least(F.size(values), F.lit(trend.window_months))
        total = F.aggregate(
            F.slice(values, -length, length), F.lit(0.0), lambda acc, x: acc + x
        )
        return F.array_append(values, total / length * trend.factor)

    extended = F.aggregate(
        F.array_repeat(F.lit(0), months),
        F.col("recent").cast("array<double>"),
        append_forecast,
    )
    forecasts = F.posexplode(F.slice(extended, -months, months)).alias(
        "place", trend.forecast_col
    )
    months_ahead = F.col("place") + 1
    return latest_df.select(*group_cols, FORECAST_MONTH, forecasts).select(
        *group_cols,
        months_ahead.alias("months_ahead"),
        F.add_months(FORECAST_MONTH, months_ahead).alias(FORECAST_MONTH),
        trend.forecast_col,
    )


def linear_trend(
    df: DataFrame,
    group_cols: Sequence[str],
    months: int = 6,
    min_points: int = 6,
    trend: Trend = DEFAULT_RULES.demand.trend,
) -> DataFrame:
    """Fit a least-squares line to each series and extrapolate past the latest month, with a floor of 0.

    Growth is estimated from the data rather than assumed. Missing months remain gaps on the time axis
    and are not treated as zeros.
    """
    actuals_df = materialize(_non_null_actuals(df, group_cols, trend)).frame
    with_latest_df = actuals_df.withColumn(
        "latest", latest_month(actuals_df, FORECAST_MONTH)
    )
    month_offset = month_index(FORECAST_MONTH) - month_index("latest")
    coefficients_df = with_latest_df.groupBy(*group_cols, "latest").agg(
        F.regr_intercept(trend.actual_col, month_offset).alias("level"),
        F.regr_slope(trend.actual_col, month_offset).alias("slope"),
        F.count("*").cast("int").alias("months_used"),
    )
    future_df = coefficients_df.filter(F.col("months_used") >= min_points).withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(months)))
    )
    return future_df.select(
        *group_cols,
        F.add_months("latest", "ahead").alias(FORECAST_MONTH),
        F.greatest(F.col("level") + F.col("slope") * F.col("ahead"), F.lit(0.0)).alias(
            f"trend_{trend.name}"
        ),
        "months_used",
    )


def _non_null_actuals(
    df: DataFrame, group_cols: Sequence[str], trend: Trend
) -> DataFrame:
    return monthly_actuals(
        drop_nulls(df, trend.date_col, trend.value_col), [trend], group_cols
    )
