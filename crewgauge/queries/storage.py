"""Table storage queries: write modes, partitioning, upserts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.errors import WriteRefused
from crewgauge.functions.dates import snapshot_month
from crewgauge.functions.literals import create_literal_df
from crewgauge.operators.attrition import risk_summary
from crewgauge.operators.lineage import materialize
from crewgauge.operators.quality import preview
from crewgauge.operators.scoring import (
    RISK,
    RISK_BUCKET,
    attrition_table,
    flight_risk_table,
)
from crewgauge.operators.snapshots import drop_null_keys
from crewgauge.plans.analytics import run_job
from crewgauge.plans.history import apply_changes, init_history_table
from crewgauge.queries.runs import (
    MONTHLY_PARTITION_CONFIG,
    NIGHTLY_MERGE_CONFIG,
    curated_config,
)
from crewgauge.queries.sql import CORRECTED_WORKFORCE, WITH_CORRECTED, WITH_CURATED
from crewgauge.schema import (
    DATE,
    EMPLOYEE_ID,
    SNAPSHOT_MONTH,
    SNAPSHOT_KEY,
    BUSINESS_UNIT,
)
from crewgauge.sinks.tables import TableLayout, write_table
from crewgauge.sources.extracts import (
    CHANGES,
    CURATED,
    read_extract,
    read_workforce,
    register_extracts,
)
from crewgauge.workspace import Workspace


def write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Try each write mode in turn on one table and report the outcome, row count and column count."""
    workforce_df = read_workforce(spark, folder)
    table = Workspace.create(spark, "modes").table("scores")
    flight_risk_df = flight_risk_table(workforce_df)
    attrition_df = attrition_table(workforce_df)
    writes = [(flight_risk_df, "error"), (flight_risk_df, "append")]
    writes += [
        (attrition_df, mode) for mode in ("ignore", "error", "overwrite", "replace")
    ]
    report_rows = []
    for step, (df, mode) in enumerate(writes, start=1):
        try:
            outcome = "skipped" if write_table(df, table, mode) is None else "written"
        except WriteRefused:
            outcome = "refused"
        stored_df = spark.table(table)
        report_rows.append(
            (step, mode, outcome, stored_df.count(), len(stored_df.columns))
        )
    report_schema = "step int, write_mode string, outcome string, row_count bigint, column_count int"
    return create_literal_df(spark, report_rows, report_schema)


WRITE_MODES_SQL = """
    SELECT step, write_mode, outcome, copies * (SELECT count(*) FROM employee_curated) AS row_count, column_count
    FROM (VALUES (1, 'error', 'written', 1, 7), (2, 'append', 'written', 2, 7), (3, 'ignore', 'skipped', 2, 7),
                 (4, 'error', 'refused', 2, 7), (5, 'overwrite', 'written', 1, 13), (6, 'replace', 'refused', 1, 13))
         AS steps (step, write_mode, outcome, copies, column_count)
"""


def partitioned_attrition_table(
    spark: SparkSession, folder: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write attrition scores partitioned by business unit for partition pruning, and return a summary per unit."""
    table = (workspace or Workspace.create(spark, "by_unit")).table("attrition")
    scores_df = attrition_table(
        read_workforce(spark, folder), carry=[DATE, BUSINESS_UNIT]
    )
    write_table(
        scores_df, table, "overwrite", TableLayout(partition_by=[BUSINESS_UNIT])
    )
    return spark.table(table).groupBy(BUSINESS_UNIT).agg(*risk_summary())


PARTITIONED_ATTRITION_TABLE_SQL = f"""{WITH_CURATED}
    SELECT nullif(business_unit, '') AS business_unit, count(*) AS row_count,
           count(*) FILTER (risk_60_days >= 75) AS high_rows, avg(risk_60_days) AS mean_risk
    FROM scored GROUP BY 1
"""


def output_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Write attrition scores and return a deterministic preview of the top 100 rows by risk, then recency."""
    table = Workspace.create(spark, "preview").table("attrition")
    write_table(attrition_table(read_workforce(spark, folder), carry=[DATE]), table)
    sort_order = [F.desc(RISK), F.desc_nulls_last(DATE), F.asc_nulls_last(EMPLOYEE_ID)]
    return preview(
        spark.table(table).select(*SNAPSHOT_KEY, RISK, RISK_BUCKET), sort_order
    )


OUTPUT_PREVIEW_SQL = f"""{WITH_CURATED}
    SELECT row_number() OVER (ORDER BY risk_60_days DESC, snapshot_date DESC NULLS LAST, employee_id NULLS LAST)::INT
               AS row_no,
           employee_id, snapshot_date, risk_60_days, attrition_risk_bucket
    FROM scored QUALIFY row_no <= 100
"""


def snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated snapshots, upsert the change feed by employee and date, and return the updated table."""
    table = Workspace.create(spark, "history").table("snapshots")
    init_history_table(read_extract(spark, folder, CURATED), table)
    apply_changes(read_extract(spark, folder, CHANGES), table)
    return spark.table(table).drop(SNAPSHOT_MONTH)


SNAPSHOT_UPSERT_SQL = CORRECTED_WORKFORCE


def incremental_month_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite only the attrition partitions affected by the change feed and return monthly before/after counts."""
    register_extracts(spark, folder, CURATED, CHANGES)
    workspace = Workspace.create(spark, "by_month")
    table = workspace.table("attrition")

    def summarize_by_month(suffix: str) -> DataFrame:
        summary_df = (
            spark.table(table)
            .groupBy(SNAPSHOT_MONTH)
            .agg(*risk_summary())
            .drop("mean_risk")
        )
        return summary_df.toDF(f"month_{suffix}", f"rows_{suffix}", f"high_{suffix}")

    run_job(
        spark,
        curated_config(
            workspace, outputs={"attrition": table}, **MONTHLY_PARTITION_CONFIG
        ),
    )
    before_df = materialize(summarize_by_month("before")).frame
    run_job(
        spark,
        curated_config(workspace, outputs={"attrition": table}, **NIGHTLY_MERGE_CONFIG),
    )

    affected_months_df = (
        drop_null_keys(spark.table(CHANGES))
        .select(snapshot_month(), F.lit(True).alias("rewritten"))
        .distinct()
    )
    return (
        summarize_by_month("after")
        .join(before_df, F.col("month_after").eqNullSafe(F.col("month_before")), "left")
        .withColumnRenamed("month_after", SNAPSHOT_MONTH)
        .join(affected_months_df, SNAPSHOT_MONTH, "left")
        .fillna({"rewritten": False, "rows_before": 0, "high_before": 0})
        .select(
            SNAPSHOT_MONTH,
            "rewritten",
            "rows_before",
            "rows_after",
            "high_before",
            "high_after",
        )
    )


INCREMENTAL_MONTH_REFRESH_SQL = f"""
    WITH both_states AS (
        ({WITH_CURATED} SELECT snapshot_month, risk_60_days, NULL AS change_id, false AS refreshed FROM scored)
        UNION ALL
        ({WITH_CORRECTED} SELECT snapshot_month, risk_60_days, change_id, true FROM scored)
    )
    SELECT snapshot_month, count(change_id) > 0 AS rewritten, count(*) FILTER (NOT refreshed) AS rows_before,
           count(*) FILTER (refreshed) AS rows_after,
           count(*) FILTER (NOT refreshed AND risk_60_days >= 75) AS high_before,
           count(*) FILTER (refreshed AND risk_60_days >= 75) AS high_after
    FROM both_states GROUP BY snapshot_month
"""
