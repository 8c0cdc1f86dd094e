"""The audit table: one row per attempt of a tracked run, whether it finished or failed."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.config import JobConfig
from crewgauge.sinks.tables import TableLayout, create_schemas, write_table

log = logging.getLogger(__name__)

FINISHED, FAILED = "finished", "failed"


@contextmanager
def tracked_run(
    spark: SparkSession, config: JobConfig, run_id: str
) -> Iterator[dict[str, int]]:
    """Yield a dictionary for the attempt's row counts, and write an audit record on exit.

    A failed attempt is recorded with its error and the row counts of the tables written before the failure.
    """
    started_at = dt.datetime.now(dt.UTC)
    row_counts = {}
    try:
        yield row_counts
    except Exception as error:
        try:
            _record(spark, config, run_id, started_at, row_counts, error)
        except Exception as audit_error:
            log.error(
                "The failed attempt could not be recorded in %s: %s",
                config.audit_table,
                audit_error,
            )
        raise
    _record(spark, config, run_id, started_at, row_counts, None)


def run_metrics(audit_df: DataFrame) -> DataFrame:
    """Return one row per finished run and row count metric, with the tags sorted and joined into a string."""
    tags = F.transform(
        F.array_sort(F.map_entries("tags")),
        lambda tag: F.concat_ws("=", tag["key"], tag["value"]),
    )
    return audit_df.filter(F.col("status") == FINISHED).select(
        "run_id",
        "run_name",
        "source_kind",
        "source_table",
        "write_mode",
        F.array_join(tags, ",").alias("tags"),
        F.explode("row_counts").alias("metric", "row_count"),
    )


def _record(
    spark: SparkSession,
    config: JobConfig,
    run_id: str,
    started_at: dt.datetime,
    row_counts: Mapping[str, int],
    error: Exception | None,
) -> None:
    tracking, source = config.tracking, config.source
    if not tracking.enabled:
        return
    string_fields = {
        "run_id": run_id,
        "experiment": tracking.experiment,
        "run_name": tracking.run_name,
        "status": FAILED if error else FINISHED,
        "error": f"{type(error).__name__}: {error}" if error else None,
        "source_kind": source.kind,
        "source_table": source.table if source.kind == "table" else "unknown",
        "write_mode": config.write_mode,
    }
    attempt_df = spark.range(1, numPartitions=1).select(
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in string_fields.items()
        ),
        _map_of(tracking.tags, "string").alias("tags"),
        _map_of(row_counts, "bigint").alias("row_counts"),
        F.lit(started_at).alias("started_at"),
        F.current_timestamp().alias("ended_at"),
    )
    create_schemas(spark, [config.audit_table])
    write_table(
        attempt_df, config.audit_table, "append", TableLayout(config.table_format)
    )


def _map_of(entries: Mapping[str, object], value_type: str) -> Column:
    literals = [F.lit(str(item)) for entry in entries.items() for item in entry]
    return F.create_map(*literals).cast(f"map<string,{value_type}>")
