"""Incremental aggregates from the change feed: monthly forecasts and feed health metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewgauge.functions.dates import month_start, to_utc_date
from crewgauge.functions.numeric import as_double, stable_sum
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import Stored, materialize
from crewgauge.operators.snapshots import drop_null_keys, latest_per_key
from crewgauge.operators.trends import FORECAST_MONTH, with_forecasts
from crewgauge.rules import DEFAULT_RULES, Rules, Trend
from crewgauge.schema import CHANGE_ID, DATE, EMPLOYEE_ID, SNAPSHOT_KEY
from crewgauge.sinks.merge import merge_into
from crewgauge.sinks.tables import refill_table
from crewgauge.streaming.batches import BATCH, batch_range_filter, write_batch

# Batch ID reserved for the historical data that bootstraps a stream.
_INITIAL_BATCH_ID = -1


def maintain_forecasts(
    feed: DataFrame, history: DataFrame, table: str, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Maintain headcount and diversity forecasts in ``table``, starting from ``history`` and applying feed changes.

    ``<table>_snapshots`` stores the contribution of each employee and date, and ``<table>_ledger`` stores
    each batch's monthly additions and retractions. Each batch looks up only its own keys, and forecasts
    are recomputed from the small ledger, so the history is aggregated only on the first run.
    """
    trends = (rules.demand.trend, rules.diversity.trend)
    snapshots_table = f"{table}_snapshots"
    ledger_table = f"{table}_ledger"
    value_cols = [as_double(trend.value_col).alias(trend.name) for trend in trends]
    month = month_start(DATE).alias(FORECAST_MONTH)
    agg_exprs = _retractable_aggregates(trends)

    def update_forecasts(deltas_df: DataFrame, batch_id: int) -> None:
        write_batch(deltas_df, ledger_table, batch_id)
        by_month = deltas_df.sparkSession.table(ledger_table).groupBy(FORECAST_MONTH)
        refill_table(
            with_forecasts(by_month.agg(*map(_actual_from_totals, trends)), trends),
            table,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_changes = materialize(latest_per_key(batch_df))
        existing_df = batch_df.sparkSession.table(snapshots_table).filter(
            F.col(BATCH) < batch_id
        )
        updates_df = materialize(
            _get_superseding_changes(latest_changes, existing_df, agg_exprs)
        ).frame
        additions_df = updates_df.groupBy(month).agg(*agg_exprs.values())
        retractions_df = updates_df.groupBy(month).agg(
            *(stable_sum(-F.col("old")[name]).alias(name) for name in agg_exprs)
        )
        write_batch(updates_df.drop("old"), snapshots_table, batch_id)
        update_forecasts(additions_df.unionByName(retractions_df), batch_id)

    spark = history.sparkSession
    if not spark.catalog.tableExists(table):
        initial_df = history.select(
            *SNAPSHOT_KEY, F.lit(None).cast("bigint").alias(CHANGE_ID), *value_cols
        )
        write_batch(drop_null_keys(initial_df), snapshots_table, _INITIAL_BATCH_ID)
        update_forecasts(
            initial_df.groupBy(month).agg(*agg_exprs.values()), _INITIAL_BATCH_ID
        )
    return (
        drop_null_keys(feed)
        .select(*SNAPSHOT_KEY, CHANGE_ID, *value_cols)
        .writeStream.foreachBatch(process_batch)
    )


def monitor_extracts(
    feed: DataFrame, table: str, late_after_days: int = 31
) -> DataStreamWriter:
    """Upsert counts of deliveries, redeliveries, late changes and null-key changes per UTC extract day into ``table``.

    Deliveries are logged in ``<table>_deliveries``, and each batch recomputes only the date range it covers.
    """
    log_table = f"{table}_deliveries"
    day_col = "extract_day"
    has_null_key = F.isnull(EMPLOYEE_ID) | F.isnull(DATE)
    deliveries_df = feed.select(
        CHANGE_ID,
        to_utc_date("extracted_at").alias(day_col),
        DATE,
        has_null_key.alias("null_key"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df.groupBy(*batch_df.columns).count(), log_table, batch_id)
        log_df = batch_df.sparkSession.table(log_table).filter(
            batch_range_filter(batch_df, day_col)
        )
        changes_df = log_df.groupBy(*batch_df.columns).agg(
            F.sum("count").alias("deliveries")
        )
        daily_metrics_df = changes_df.groupBy(day_col).agg(
            F.sum("deliveries").alias("delivered_rows"),
            F.count("*").alias("changes"),
            (F.sum("deliveries") - F.count("*")).alias("redelivered_rows"),
            F.count_if("null_key").alias("null_key_changes"),
            F.count_if(F.datediff(day_col, DATE) > late_after_days).alias(
                "late_changes"
            ),
            F.min(DATE).alias("oldest_snapshot"),
        )
        merge_into(daily_metrics_df, table, [day_col])

    return deliveries_df.writeStream.foreachBatch(process_batch)


def _get_superseding_changes(
    latest_changes: Stored, existing_df: DataFrame, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return changes that have a new key or supersede the stored version, with any replaced totals in ``old``."""
    keys = list(SNAPSHOT_KEY)
    matched_df = join_lookup(
        existing_df.filter(batch_range_filter(latest_changes.frame, DATE)),
        latest_changes.select(*keys),
        keys,
        "left_semi",
    )
    current_df = latest_per_key(
        matched_df.groupBy(*keys, CHANGE_ID).agg(*agg_exprs.values())
    )
    joined_df = latest_changes.frame.join(
        current_df.select(*keys, F.struct(CHANGE_ID, *agg_exprs).alias("old")),
        keys,
        "left",
    )
    return joined_df.filter(
        F.coalesce(F.col(CHANGE_ID) > F.col("old")[CHANGE_ID], F.lit(True))
    )


def _retractable_aggregates(trends: Sequence[Trend]) -> dict[str, Column]:
    """Return retractable aggregates (sum and non-null count) for each trend, keyed by output column name."""
    agg_exprs = {}
    for trend in trends:
        agg_exprs[f"{trend.name}_sum"] = stable_sum(as_double(trend.name, if_null=0))
        agg_exprs[f"{trend.name}_values"] = F.count(trend.name).cast("double")
    return {name: expr.alias(name) for name, expr in agg_exprs.items()}


def _actual_from_totals(trend: Trend) -> Column:
    total = stable_sum(F.col(f"{trend.name}_sum"))
    value_count = F.sum(f"{trend.name}_values")
    return F.when(
        value_count > 0, total if trend.additive else total / value_count
    ).alias(trend.actual_col)
