"""Define the seven analytics outputs as catalog views, which reflect the source at query time.

Views are plain SQL, so any catalog client can query them without this library or a checkpoint directory.
To avoid duplicating the formulas, Spark renders the job's own column expressions as SQL.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession, Window
from pyspark.sql import functions as F

from crewgauge.config import JobConfig
from crewgauge.errors import ConfigError
from crewgauge.functions import scores
from crewgauge.functions.dates import month_start
from crewgauge.functions.names import quoted
from crewgauge.functions.numeric import (
    as_double,
    round_half_up,
    stable_mean,
    stable_sum,
)
from crewgauge.operators import health
from crewgauge.operators.conform import (
    build_conform_sql,
    resolve_physical_names,
    build_restore_names_sql,
)
from crewgauge.operators.joins import MAX_BLIND_SALTS
from crewgauge.operators.pay import (
    ANOMALY_FLAG,
    ANOMALY_SCORE,
    BAND_DEVIATION,
    BAND_MEAN,
    Z_SCORE,
    pay_stats_aggregates,
)
from crewgauge.operators.scoring import (
    CONFIDENCE,
    FLIGHT_BAND,
    FLIGHT_SCORE,
    NEXT_ROLE,
    RISK,
    RISK_BUCKET,
)
from crewgauge.operators.trends import FORECAST_MONTH
from crewgauge.rules import Rules, Trend
from crewgauge.schema import EMPLOYEE_ID, SNAPSHOT_MONTH
from crewgauge.sinks.tables import create_schemas

_RISK_COLUMNS = {days: f"risk_{days}_days" for days in scores.HORIZON_FACTORS}


def define_views(spark: SparkSession, config: JobConfig) -> None:
    """Create or replace a view for each configured output, equivalent to the table that the job would write.

    No data is read. The source must be a table, a view or a SQL query against the catalog.
    """
    if config.source.kind == "star":
        raise ConfigError(
            "Views need a table or a SQL query as their source; for the star, use star_join_sql()."
        )
    source_sql = (
        config.source.sql_query
        if config.source.kind == "sql"
        else f"SELECT * FROM {config.source.table}"
    )
    schema = config.source.read(spark).schema
    rules = config.rules
    physical_names = resolve_physical_names(
        schema, config.column_mappings, config.inputs
    )
    base_query = _QueryBuilder(spark, source_sql).select(
        *build_conform_sql(schema, physical_names, config.inputs)
    )
    base_query = base_query.select(
        "*", **{SNAPSHOT_MONTH: month_start(rules.demand.date_col)}
    )
    scored_query = _with_scores(base_query, rules)
    anomaly_query = _with_pay_anomaly(base_query, rules)

    def row_level_view(
        query: _QueryBuilder, inputs: Mapping, *output_cols: str
    ) -> tuple[_QueryBuilder, list[str]]:
        return query, [EMPLOYEE_ID, *config.carried, *inputs, *output_cols]

    def forecast_view(trend: Trend) -> tuple[_QueryBuilder, list[str]]:
        return _forecast(base_query, trend), [
            FORECAST_MONTH,
            trend.actual_col,
            trend.forecast_col,
        ]

    views = {
        "attrition": row_level_view(
            scored_query, rules.attrition.inputs, *_RISK_COLUMNS.values(), RISK_BUCKET
        ),
        "demand_forecast": forecast_view(rules.demand.trend),
        "flight_risk": row_level_view(
            scored_query, rules.flight.inputs, FLIGHT_SCORE, FLIGHT_BAND
        ),
        "internal_mobility": row_level_view(
            scored_query, rules.mobility.inputs, NEXT_ROLE, CONFIDENCE
        ),
        "dei_forecast": forecast_view(rules.diversity.trend),
        "comp_anomaly": row_level_view(
            anomaly_query,
            rules.pay.inputs,
            BAND_MEAN,
            BAND_DEVIATION,
            Z_SCORE,
            ANOMALY_SCORE,
            ANOMALY_FLAG,
        ),
        "workforce_health": (
            _health(base_query, _with_scores(anomaly_query, rules), rules),
            [
                rules.health.business_unit_col,
                health.HEALTH_SCORE,
                *health.PUBLISHED_SIGNALS,
            ],
        ),
    }
    create_schemas(spark, config.outputs.values())
    for name, view in config.outputs.items():
        query, columns = views[name]
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {query.select(*build_restore_names_sql(columns, physical_names)).text}"
        )


@dataclass(frozen=True)
class _QueryBuilder:
    """Immutable SQL query builder with chainable steps."""

    spark: SparkSession
    text: str

    def select(self, *columns: str, **named_exprs: Column | str) -> _QueryBuilder:
        select_list = [
            *columns,
            *(
                f"{self._sql(expr)} AS {quoted(name)}"
                for name, expr in named_exprs.items()
            ),
        ]
        return _QueryBuilder(
            self.spark, f"SELECT {', '.join(select_list)}\nFROM ({self.text}\n)"
        )

    def aggregate(self, *keys: str, **aggregates: Column | str) -> _QueryBuilder:
        return self.select(*keys, **aggregates).then(f"GROUP BY {', '.join(keys)}")

    def then(self, clause: str) -> _QueryBuilder:
        return _QueryBuilder(self.spark, f"{self.text} {clause}")

    def rounded(self, name: str, expr: Column, scale: int) -> _QueryBuilder:
        unrounded = self.select("*", _exact=expr)
        return unrounded.select(
            "* EXCEPT (_exact)", **{name: round_half_up(F.col("_exact"), scale)}
        )

    def _sql(self, expr: Column | str) -> str:
        return (
            expr
            if isinstance(expr, str)
            else self.spark._jsparkSession.expression(expr._jc).sql()
        )


def _with_scores(query: _QueryBuilder, rules: Rules) -> _QueryBuilder:
    risk_exprs = {
        name: scores.risk_for_horizon(F.col("_points"), days)
        for days, name in _RISK_COLUMNS.items()
    }
    label_exprs = {
        RISK_BUCKET: scores.band(RISK, rules.attrition),
        FLIGHT_BAND: scores.band(FLIGHT_SCORE, rules.flight),
        NEXT_ROLE: scores.recommended_role(rules.mobility),
    }
    return (
        query.select("*", _points=scores.raw_attrition_score(rules.attrition))
        .select("*", **risk_exprs)
        .rounded(FLIGHT_SCORE, scores.raw_flight_risk_score(rules.flight), 2)
        .rounded(CONFIDENCE, scores.raw_mobility_confidence(rules.mobility), 3)
        .select("*", **label_exprs)
    )


def _with_pay_anomaly(query: _QueryBuilder, rules: Rules) -> _QueryBuilder:
    """Join each row to its pay band's statistics and score it. Every band is salted as in ``join_lookup_lazy``."""
    band_col = quoted(rules.pay.pay_band_col)
    pay_col = rules.pay.compensation_col
    band_stats = query.aggregate(band_col, **pay_stats_aggregates(pay_col, "band"))
    salted_stats = band_stats.select(
        "*", _salt=f"explode(sequence(0, {MAX_BLIND_SALTS - 1}))"
    )
    return (
        query.select("*", _salt=f"spark_partition_id() % {MAX_BLIND_SALTS}")
        .select("*", **{Z_SCORE: scores.z_score(pay_col, BAND_MEAN, BAND_DEVIATION)})
        .then(f"LEFT JOIN ({salted_stats.text}) USING ({band_col}, _salt)")
        .rounded(ANOMALY_SCORE, F.abs(Z_SCORE), scores.ANOMALY_PLACES)
        .select("*", **{ANOMALY_FLAG: scores.band(ANOMALY_SCORE, rules.pay)})
    )


def _forecast(query: _QueryBuilder, trend: Trend) -> _QueryBuilder:
    actual = (stable_sum if trend.additive else stable_mean)(as_double(trend.value_col))
    trailing_window = Window.orderBy(F.asc_nulls_first(FORECAST_MONTH)).rowsBetween(
        1 - trend.window_months, 0
    )
    return (
        query.select("*", **{FORECAST_MONTH: month_start(trend.date_col)})
        .aggregate(FORECAST_MONTH, **{trend.actual_col: actual})
        .rounded(
            trend.forecast_col,
            stable_mean(F.col(trend.actual_col), trailing_window) * trend.factor,
            trend.places,
        )
    )


def _health(
    base_query: _QueryBuilder, scored_query: _QueryBuilder, rules: Rules
) -> _QueryBuilder:
    """Build the query for the health index per business unit.

    As in ``unit_means``, rows are pre-aggregated by employee and unit before being summed per employee.
    """
    unit_col = quoted(rules.health.business_unit_col)
    input_cols = health.input_columns(rules.health)
    metric_cols = input_cols | {
        metric: score for score, metric in health.SCORE_MEANS.items()
    }
    agg_exprs, weighted_exprs = {}, {}
    for metric, column in metric_cols.items():
        for suffix, agg_func in (("sum", F.sum), ("rows", F.count)):
            name = f"{metric}_{suffix}"
            agg_exprs[name] = agg_func(as_double(column)).cast("double")
            is_unweighted = (
                metric in input_cols or rules.health.attribution == "snapshot"
            )
            weighted_exprs[name] = (
                name
                if is_unweighted
                else f"_weight * sum({name}) OVER (PARTITION BY {EMPLOYEE_ID})"
            )
    forecast_subqueries = {
        name: f"({_forecast(base_query, trend).select(figure=health.headline_forecast(trend, rules.health)).text})"
        for name, trend in health.headline_trends(rules).items()
    }
    return (
        scored_query.aggregate(
            EMPLOYEE_ID,
            unit_col,
            _weight=f"nullif(count({EMPLOYEE_ID}, {unit_col}), 0)",
            **agg_exprs,
        )
        .select(unit_col, **weighted_exprs)
        .aggregate(
            unit_col,
            **{
                metric: f"try_divide(sum({metric}_sum), sum({metric}_rows))"
                for metric in metric_cols
            },
        )
        .select("*", **forecast_subqueries)
        .rounded(health.HEALTH_SCORE, health.health_index(rules.health.weights), 2)
    )
