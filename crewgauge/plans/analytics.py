"""The analytics job, which reads one workforce source and writes seven tables and an audit record."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewgauge.concurrency import memoize, run_concurrently
from crewgauge.config import ROW_LEVEL_OUTPUTS, JobConfig
from crewgauge.errors import OutputMismatchError
from crewgauge.functions.dates import month_start
from crewgauge.operators.conform import conform, resolve_physical_names, restore_names
from crewgauge.operators.health import health_table, unit_signals
from crewgauge.operators.pay import anomaly_table, materialize_band_stats
from crewgauge.operators.quality import validate_source, row_counts
from crewgauge.operators.scoring import (
    attrition_table,
    flight_risk_table,
    mobility_table,
)
from crewgauge.operators.snapshots import latest_per_key
from crewgauge.operators.trends import company_forecasts, company_series
from crewgauge.rules import DEFAULT_RULES, Rules
from crewgauge.schema import EMPLOYEE_ID, SNAPSHOT_MONTH
from crewgauge.sinks.audit import tracked_run
from crewgauge.sinks.loads import append_once, count_rows_excluding_load
from crewgauge.sinks.merge import merge_into
from crewgauge.sinks.tables import TableLayout, create_schemas, write_table
from crewgauge.sources.catalog import is_plain_scan
from crewgauge.workspace import has_shared_folder, scratch_copy

log = logging.getLogger(__name__)


def plan_outputs(
    rows: DataFrame, rules: Rules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each output. Aggregates shared between outputs are computed once, on demand.

    If the session has no shared folder, nothing is materialized and each output is an independent lazy plan.
    """
    get_band_stats = memoize(lambda: materialize_band_stats(rows, rules.pay))
    get_series = memoize(
        lambda: company_series(rows, rules, stored=has_shared_folder(rows.sparkSession))
    )
    return {
        "attrition": lambda: attrition_table(rows, rules.attrition, carry),
        "demand_forecast": lambda: company_forecasts(rows, rules, get_series())[0],
        "flight_risk": lambda: flight_risk_table(rows, rules.flight, carry),
        "internal_mobility": lambda: mobility_table(rows, rules.mobility, carry),
        "dei_forecast": lambda: company_forecasts(rows, rules, get_series())[1],
        "comp_anomaly": lambda: anomaly_table(rows, rules.pay, carry, get_band_stats()),
        "workforce_health": lambda: health_table(
            unit_signals(rows, rules, get_band_stats(), get_series()), rules.health
        ),
    }


def run_job(
    spark: SparkSession,
    config: JobConfig,
    *,
    run_id: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    on_written: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Validate the source, write the configured outputs concurrently and record the run in the audit table.

    Returns ``source_row_count`` and an ``<output>_row_count`` for each table: the rows that this run
    read and produced, counted during the writes.

    A failed run is safe to retry. In append mode, pass the failed run's ``run_id`` from the audit table
    to skip tables that already contain that run's rows.

    ``prepare`` transforms the source before any other step, and ``finish`` transforms each output just before
    it is written. ``on_written`` is called with the name of each output after it is written.
    """
    run_id = run_id or uuid.uuid4().hex
    log.info("Starting the run %s", run_id)
    with tracked_run(spark, config, run_id) as counts:
        source = config.source.read(spark)
        with _open_workforce(prepare(source) if prepare else source, config) as (
            df,
            physical_names,
        ):
            create_schemas(spark, config.outputs.values())
            latest_df = (
                latest_per_key(df, config.merge_keys, config.latest_by)
                if config.latest_by
                else df
            )
            builders = plan_outputs(latest_df, config.rules, config.carried)
            earlier_rows = dict.fromkeys(config.outputs, 0)

            def publish_output(name: str) -> None:
                if config.verify_outputs and config.write_mode == "append":
                    earlier_rows[name] = count_rows_excluding_load(
                        spark, config.outputs[name], run_id
                    )
                output_df = restore_names(builders[name](), physical_names)
                row_count = _write_output(
                    finish(output_df) if finish else output_df,
                    name,
                    config,
                    physical_names,
                    run_id,
                )
                counts[_row_count_metric_name(name)] = row_count
                log.info(
                    "Stored %d rows of %s in %s", row_count, name, config.outputs[name]
                )
                if on_written:
                    on_written(name)

            run_concurrently(
                spark,
                {name: partial(publish_output, name) for name in config.outputs},
                config.parallel_writes,
            )
            row_level_counts = [
                counts[_row_count_metric_name(name)]
                for name in config.outputs
                if name in ROW_LEVEL_OUTPUTS
            ]
            counts[_row_count_metric_name("source")] = (
                row_level_counts[0]
                if row_level_counts and latest_df is df
                else df.count()
            )
        if config.verify_outputs:
            _verify(spark, config, counts, earlier_rows)
    return {
        _row_count_metric_name(name): counts[_row_count_metric_name(name)]
        for name in ("source", *config.outputs)
    }


def read_outputs(spark: SparkSession, config: JobConfig) -> dict[str, DataFrame]:
    """Read a job's output tables, keyed by output name."""
    return {name: spark.table(table) for name, table in config.outputs.items()}


@contextmanager
def _open_workforce(
    source: DataFrame, config: JobConfig
) -> Iterator[tuple[DataFrame, dict[str, str]]]:
    """Yield the validated source, conformed to the workforce schema, and its logical-to-physical column mapping."""
    physical_names = resolve_physical_names(
        source.schema, config.column_mappings, config.inputs
    )
    validate_source(
        source,
        config.required_columns,
        physical_names[EMPLOYEE_ID] if config.reject_null_ids else None,
    )
    conformed_df = conform(source, physical_names, config.inputs)
    if missing_cols := [
        name for name in physical_names.values() if name not in source.columns
    ]:
        log.warning(
            "The source lacks %s, which count as 0 in every row",
            ", ".join(missing_cols),
        )
    # A plain table scan is column-pruned per output. Copy any other source to avoid rerunning its joins for each one.
    should_copy = has_shared_folder(source.sparkSession) and not is_plain_scan(source)
    with scratch_copy(conformed_df) if should_copy else nullcontext(conformed_df) as df:
        yield df.withColumn(
            SNAPSHOT_MONTH, month_start(config.rules.demand.date_col)
        ), physical_names


def _verify(
    spark: SparkSession,
    config: JobConfig,
    counts: Mapping[str, int],
    earlier_rows: Mapping[str, int],
) -> None:
    """Recount each output table and reconcile it with the rows written.

    The count must equal the existing rows plus this run's rows or, after a merge, be at least this run's rows.
    """
    for name, actual in row_counts(read_outputs(spark, config)).collect():
        table = config.outputs[name]
        written = counts[_row_count_metric_name(name)]
        existing = earlier_rows[name]
        log.info("%s holds %d rows", table, actual)
        is_mismatch = (
            actual < written
            if config.write_mode == "merge"
            else actual != existing + written
        )
        if is_mismatch and config.write_mode != "ignore":
            raise OutputMismatchError(
                f"{table} holds {actual} rows after {written} were written on top of {existing}."
            )


def _row_count_metric_name(name: str) -> str:
    return f"{name}_row_count"


def _write_output(
    df: DataFrame,
    name: str,
    config: JobConfig,
    physical_names: Mapping[str, str],
    run_id: str,
) -> int:
    def to_physical(columns: Sequence[str]) -> list[str]:
        return [physical_names.get(column, column) for column in columns]

    table = config.outputs[name]
    layout = TableLayout(
        config.table_format,
        to_physical(config.partition_by) if name in ROW_LEVEL_OUTPUTS else (),
    )
    if config.write_mode == "merge":
        # The month is derived from the date, so adding it as a merge key matches the same rows
        # but limits the rewrite to the affected partitions.
        add_month_key = (
            SNAPSHOT_MONTH in config.partition_by
            and config.rules.demand.date_col in config.merge_keys
        )
        merge_keys = dict.fromkeys(
            [*config.merge_keys, SNAPSHOT_MONTH] if add_month_key else config.merge_keys
        )
        return merge_into(df, table, to_physical(merge_keys), layout=layout)
    if config.write_mode == "append":
        return append_once(df, table, run_id, layout)
    row_count = write_table(df, table, config.write_mode, layout)
    return df.count() if row_count is None else row_count
