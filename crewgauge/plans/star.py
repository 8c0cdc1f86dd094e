"""Run the production job on the star schema, saving the joined tables for inspection."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from crewgauge.concurrency import run_concurrently
from crewgauge.config import JobConfig
from crewgauge.plans.analytics import run_job
from crewgauge.sinks.tables import TableLayout, create_schemas, write_table
from crewgauge.sources.catalog import Source
from crewgauge.sources.star import audit_star_join, join_star, join_star_as_of

SNAPSHOT = "star_snapshot"
AS_OF_SNAPSHOT = "star_snapshot_as_of"
JOIN_AUDIT = "star_join_audit"

_JOINS = {
    SNAPSHOT: join_star,
    AS_OF_SNAPSHOT: join_star_as_of,
    JOIN_AUDIT: audit_star_join,
}


def run_star_job(
    spark: SparkSession, config: JobConfig, schema: str, run_id: str | None = None
) -> dict[str, int]:
    """Write the star join, as-of join and join audit to ``schema``, then run the job on the star join table.

    ``config.source`` identifies the star schema tables and their column names.
    """
    star = config.source.star(spark)
    tables = {name: f"{schema}.{name}" for name in _JOINS}
    create_schemas(spark, tables.values())

    def write_join(name: str) -> None:
        write_table(
            _JOINS[name](star),
            tables[name],
            "overwrite",
            TableLayout(config.table_format),
        )

    run_concurrently(spark, {name: partial(write_join, name) for name in _JOINS})
    return run_job(
        spark, replace(config, source=Source(tables[SNAPSHOT])), run_id=run_id
    )
