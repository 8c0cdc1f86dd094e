"""End-to-end analytics job runs on a folder of extracts, for each profile and write mode."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.config import MERGEABLE_OUTPUTS, JobConfig, load_profile
from crewgauge.functions.literals import create_literal_df
from crewgauge.operators.lineage import materialize
from crewgauge.operators.quality import row_counts, union_with_label
from crewgauge.operators.scoring import RISK, RISK_BUCKET
from crewgauge.plans.analytics import read_outputs, run_job
from crewgauge.plans.staging import stage_star
from crewgauge.queries.sourcing import AS_OF, STAR_SNAPSHOT_SQL
from crewgauge.queries.sql import (
    OUTPUT_CHECKSUMS,
    OUTPUT_ROWS,
    RAW_WORKFORCE,
    RUN_METRICS,
    WITH_CORRECTED,
    WITH_CURATED,
    with_analytics,
)
from crewgauge.schema import CHANGE_ID, SNAPSHOT_MONTH, SNAPSHOT_KEY
from crewgauge.sinks.audit import run_metrics
from crewgauge.sources.extracts import (
    CHANGES,
    CURATED,
    WORKFORCE_FACT,
    register_extracts,
)
from crewgauge.sources.star import STAR_TABLES, StarSchema, star_join_sql
from crewgauge.workspace import Workspace

# Config overrides for partitioning score tables by month and merging the change feed into them.
MONTHLY_PARTITION_CONFIG = {
    "merge_keys": SNAPSHOT_KEY,
    "partition_by": [SNAPSHOT_MONTH],
}
NIGHTLY_MERGE_CONFIG = MONTHLY_PARTITION_CONFIG | {
    "source": {"table": CHANGES},
    "write_mode": "merge",
    "latest_by": [CHANGE_ID],
}


def curated_config(workspace: Workspace, **overrides: Any) -> JobConfig:
    """Load the curated profile, configured to read the registered extract and write to the workspace."""
    io_config = {"source": {"table": CURATED}, "outputs": {"schema": workspace.schema}}
    return load_profile("curated", **(io_config | overrides))


def curated_daily_run(
    spark: SparkSession, folder: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the daily job on the curated extract, overwriting all seven tables, and return its eight row counts."""
    register_extracts(spark, folder, CURATED)
    counts = run_job(
        spark, curated_config(workspace or Workspace.create(spark, "daily"))
    )
    return create_literal_df(spark, counts.items(), "metric string, row_count bigint")


CURATED_DAILY_RUN_SQL = f"{WITH_CURATED} {RUN_METRICS}"


def raw_attribute_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job directly on the raw workforce fact and return the health table with source column names."""
    register_extracts(spark, folder, WORKFORCE_FACT)
    outputs = {"schema": Workspace.create(spark, "raw").schema}
    config = load_profile(
        "raw_attributes", source={"table": WORKFORCE_FACT}, outputs=outputs
    )
    run_job(spark, config)
    return spark.table(config.outputs["workforce_health"])


RAW_ATTRIBUTE_RUN_SQL = f"""{with_analytics(f"({RAW_WORKFORCE})")}
    SELECT business_unit AS hr_sector, * EXCLUDE (business_unit) FROM health
"""

# Maps each output to the score column that is summed for its checksum.
MAIN_SCORE_COLUMNS = {
    "attrition": "risk_60_days",
    "demand_forecast": "forecast_headcount",
    "flight_risk": "flight_risk_score",
    "internal_mobility": "mobility_confidence",
    "dei_forecast": "forecast_diversity_ratio",
    "comp_anomaly": "anomaly_score",
    "workforce_health": "workforce_health_score",
}


def checksums(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and sum of the main score for each output."""
    summaries = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.sum(MAIN_SCORE_COLUMNS[name]).alias("score_sum"),
        )
        for name, df in outputs.items()
    }
    return union_with_label(summaries, "output_name")


def star_join_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job with the star join SQL as its source and return each output's row count and checksum."""
    register_extracts(spark, folder, *STAR_TABLES)
    source = {"sql_query": star_join_sql(), "table": WORKFORCE_FACT}
    config = load_profile(
        "star_join",
        source=source,
        outputs={"schema": Workspace.create(spark, "star").schema},
    )
    run_job(spark, config)
    return checksums(read_outputs(spark, config)).drop("column_count")


STAR_JOIN_RUN_SQL = f"{with_analytics(f'({STAR_SNAPSHOT_SQL})')} {OUTPUT_CHECKSUMS}"


def staged_production_run(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Stage 360 days of the star schema, run the job on its join, verify outputs and return the health table."""
    schema = Workspace.create(spark, "production").schema
    stage_star(StarSchema.from_extracts(spark, folder), schema, as_of)
    config = load_profile(
        "star_join",
        source={"star_schema": schema},
        outputs={"schema": schema},
        verify_outputs=True,
    )
    run_job(spark, config)
    return spark.table(config.outputs["workforce_health"])


STAGED_PRODUCTION_RUN_SQL = f"""
    {with_analytics(f"(SELECT * FROM ({STAR_SNAPSHOT_SQL}) WHERE snapshot_date >= DATE '2025-12-31')")}
    SELECT * FROM health
"""


def append_mode_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Append results for the curated extract, then the change feed, and return row counts after each run."""
    register_extracts(spark, folder, CURATED, CHANGES)
    workspace = Workspace.create(spark, "loads")

    def append_and_count_rows(source_table: str, count_column: str) -> DataFrame:
        config = curated_config(
            workspace, source={"table": source_table}, write_mode="append"
        )
        run_job(spark, config)
        return materialize(
            row_counts(read_outputs(spark, config))
        ).frame.withColumnRenamed("row_count", count_column)

    first_counts_df = append_and_count_rows(CURATED, "rows_after_first")
    return first_counts_df.join(
        append_and_count_rows(CHANGES, "rows_after_second"), "output_name"
    )


APPEND_MODE_RUNS_SQL = f"""
    SELECT output_name, one.row_count AS rows_after_first, one.row_count + two.row_count AS rows_after_second
    FROM ({WITH_CURATED} {OUTPUT_ROWS}) AS one
    JOIN ({with_analytics("snapshot_changes")} {OUTPUT_ROWS}) AS two USING (output_name)
"""


def merge_mode_run(spark: SparkSession, folder: str) -> DataFrame:
    """Score the change feed, upsert it into three score tables and return the merged attrition table."""
    register_extracts(spark, folder, CURATED, CHANGES)
    workspace = Workspace.create(spark, "merge")
    outputs = {name: workspace.table(name) for name in MERGEABLE_OUTPUTS}
    run_job(
        spark, curated_config(workspace, outputs=outputs, **MONTHLY_PARTITION_CONFIG)
    )
    run_job(spark, curated_config(workspace, outputs=outputs, **NIGHTLY_MERGE_CONFIG))
    return spark.table(outputs["attrition"]).select(*SNAPSHOT_KEY, RISK, RISK_BUCKET)


MERGE_MODE_RUN_SQL = f"""{WITH_CORRECTED}
    SELECT employee_id, snapshot_date, risk_60_days, attrition_risk_bucket FROM scored
"""

_CURRENT_YEAR_SQL = f"SELECT * FROM {CURATED} WHERE snapshot_date >= DATE '2026-01-01'"


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return audit metrics after a daily run, an append run on recent rows and a run with tracking disabled."""
    register_extracts(spark, folder, CURATED)
    workspace = Workspace.create(spark, "audited")
    daily_config = curated_config(workspace)
    recent_config = curated_config(
        workspace,
        source={"sql_query": _CURRENT_YEAR_SQL},
        write_mode="append",
        tracking={"run_name": "recent", "tags": daily_config.tracking.tags},
    )
    untracked_config = curated_config(
        workspace, tracking={"run_name": "quiet", "enabled": False}
    )
    for config in (daily_config, recent_config, untracked_config):
        run_job(spark, config)
    metrics_df = run_metrics(spark.table(daily_config.audit_table))
    return metrics_df.select(
        "run_name",
        "metric",
        "source_kind",
        "source_table",
        "write_mode",
        "tags",
        "row_count",
    )


RUN_AUDIT_SQL = f"""
    SELECT 'daily' AS run_name, metric, 'table' AS source_kind, 'employee_curated' AS source_table,
           'overwrite' AS write_mode, 'domain=hr,source_layer=gold' AS tags, row_count
    FROM ({WITH_CURATED} {RUN_METRICS})
    UNION ALL
    SELECT 'recent', metric, 'sql', 'unknown', 'append', 'domain=hr,source_layer=gold', row_count
    FROM ({with_analytics(f"({_CURRENT_YEAR_SQL})")} {RUN_METRICS})
"""
