"""Queries that build the analytics input tables from raw facts, dimensions and uploads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.operators.conform import conform
from crewgauge.operators.quality import union_with_label
from crewgauge.operators.snapshots import filter_recent_history
from crewgauge.plans.staging import load_upload, stage_star
from crewgauge.queries.sql import KEYS_NOT_NULL, MONTH_EXPR, RAW_WORKFORCE, parse_number
from crewgauge.schema import DATE, RAW_ATTRIBUTE_NAMES, SNAPSHOT_KEY
from crewgauge.sources.extracts import UPLOAD_LINES, WORKFORCE_FACT, read_extract
from crewgauge.sources.star import (
    StarSchema,
    audit_star_join,
    join_star,
    join_star_as_of,
    reconcile_payroll,
)
from crewgauge.workspace import Workspace

# A fixed default keeps reports on the same extracts reproducible regardless of the run date.
AS_OF = dt.date(2026, 12, 26)


def conform_raw_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Map the raw workforce fact to logical column names and parse valid numeric strings."""
    return conform(read_extract(spark, folder, WORKFORCE_FACT), RAW_ATTRIBUTE_NAMES)


CONFORM_RAW_ATTRIBUTES_SQL = f"SELECT * EXCLUDE (job_code) FROM ({RAW_WORKFORCE})"


def history_window(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Filter the raw workforce fact to the staging window: from 360 days before ``as_of``, with no upper bound."""
    return filter_recent_history(read_extract(spark, folder, WORKFORCE_FACT), as_of)


HISTORY_WINDOW_SQL = (
    "SELECT * FROM fact_workforce_snapshot WHERE snapshot_date >= DATE '2025-12-31'"
)


def star_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Join the workforce fact to the compensation, employee and job tables and return the 22 logical columns."""
    return join_star(StarSchema.from_extracts(spark, folder))


STAR_SNAPSHOT_SQL = f"""
    SELECT w.* EXCLUDE (job_code) REPLACE (
        coalesce(j.job_family, w.job_family) AS job_family,
        coalesce(base_pay_amount::DOUBLE, w.compensation_amount) AS compensation_amount,
        coalesce(supervisory_current_position_pay_grade, w.pay_band) AS pay_band)
    FROM ({RAW_WORKFORCE}) AS w
    LEFT JOIN fact_compensation_snapshot USING (employee_id, snapshot_date)
    LEFT JOIN dim_employee USING (employee_id)
    LEFT JOIN dim_job AS j ON j.id = w.job_code
"""


def star_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the workforce fact without fan-out, using a point-in-time join to the employee dimension."""
    enriched_columns = (
        "version_date",
        "gender",
        "manager_id",
        "compensation_amount",
        "pay_band",
        "job_family",
    )
    return join_star_as_of(StarSchema.from_extracts(spark, folder)).select(
        *SNAPSHOT_KEY, *enriched_columns
    )


STAR_SNAPSHOT_AS_OF_SQL = f"""
    SELECT w.employee_id, w.snapshot_date, version.snapshot_date AS version_date, gender, manager_id,
           coalesce(amount, {parse_number("wage")}) AS compensation_amount, coalesce(grade, gs) AS pay_band,
           coalesce((SELECT min(job_family) FROM dim_job WHERE id = job_code), employee_function) AS job_family
    FROM fact_workforce_snapshot AS w
    LEFT JOIN (
        SELECT employee_id, snapshot_date, max(base_pay_amount)::DOUBLE AS amount,
               min(supervisory_current_position_pay_grade) AS grade
        FROM fact_compensation_snapshot GROUP BY ALL
    ) USING (employee_id, snapshot_date)
    LEFT JOIN LATERAL (
        SELECT * FROM dim_employee AS d WHERE d.employee_id = w.employee_id AND d.snapshot_date <= w.snapshot_date
        ORDER BY d.snapshot_date DESC, manager_id NULLS LAST, gender NULLS LAST LIMIT 1
    ) AS version ON true
"""


def star_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the workforce rows that are unmatched or fan out in the star join, by month."""
    return audit_star_join(StarSchema.from_extracts(spark, folder))


STAR_JOIN_AUDIT_SQL = f"""
    WITH matches AS (
        SELECT {MONTH_EXPR} AS snapshot_month,
               (SELECT count(*) FROM fact_compensation_snapshot AS c
                WHERE c.employee_id = w.employee_id AND c.snapshot_date = w.snapshot_date) AS p,
               (SELECT count(*) FROM dim_employee AS d WHERE d.employee_id = w.employee_id) AS e,
               (SELECT count(*) FROM dim_job WHERE id = job_code) AS j
        FROM fact_workforce_snapshot AS w
    )
    SELECT snapshot_month, count(*) AS fact_rows, sum(factor)::BIGINT AS joined_rows,
           count(*) FILTER (factor > 1) AS multiplied_rows, max(factor) AS max_factor,
           count(*) FILTER (p = 0) AS no_pay_rows, count(*) FILTER (e = 0) AS no_employee_rows,
           count(*) FILTER (j = 0) AS no_job_rows
    FROM (SELECT *, greatest(p, 1) * greatest(e, 1) * greatest(j, 1) AS factor FROM matches) GROUP BY snapshot_month
"""


def payroll_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count employees missing from payroll or the workforce fact, and pay or band mismatches, by month."""
    return reconcile_payroll(StarSchema.from_extracts(spark, folder))


PAYROLL_RECONCILIATION_SQL = f"""
    WITH fact AS (
        SELECT DISTINCT ON (employee_id, snapshot_month) employee_id, {MONTH_EXPR} AS snapshot_month,
               true AS employed, {parse_number("wage")} AS stated, gs AS band
        FROM fact_workforce_snapshot WHERE {KEYS_NOT_NULL}
        ORDER BY snapshot_date DESC, stated DESC NULLS LAST, band NULLS LAST
    ), payroll AS (
        SELECT DISTINCT ON (employee_id, snapshot_month) employee_id, {MONTH_EXPR} AS snapshot_month,
               true AS listed, base_pay_amount::DOUBLE AS paid, supervisory_current_position_pay_grade AS grade
        FROM fact_compensation_snapshot WHERE {KEYS_NOT_NULL}
        ORDER BY snapshot_date DESC, paid DESC NULLS LAST, grade NULLS LAST
    )
    SELECT snapshot_month, count(*) FILTER (employed AND listed) AS in_both,
           count(*) - count(listed) AS not_on_payroll, count(*) - count(employed) AS only_on_payroll,
           count(*) FILTER (abs(paid - stated) > 0.01e0 * abs(paid)) AS pay_differs,
           count(*) FILTER (band <> grade) AS band_differs, sum(paid - stated) AS net_pay_gap
    FROM fact FULL JOIN payroll USING (employee_id, snapshot_month) GROUP BY ALL
"""


def stage_gold_tables(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Stage the four star schema tables and return the row counts and staged date range for each."""
    star = StarSchema.from_extracts(spark, folder)
    tables = stage_star(star, Workspace.create(spark, "gold").schema, as_of)

    def summarize(source_df: DataFrame, staged_df: DataFrame) -> DataFrame:
        date = F.col(DATE) if DATE in staged_df.columns else F.lit(None).cast("date")
        stats_df = staged_df.agg(F.count("*"), F.min(date), F.max(date)).toDF(
            "staged_rows", "first_date", "last_date"
        )
        return stats_df.select(
            source_df.select(F.count("*")).scalar().alias("source_rows"), "*"
        )

    summaries = {
        name: summarize(source_df, spark.table(tables[name]))
        for name, source_df in zip(tables, star)
    }
    return union_with_label(summaries, "table_name")


STAGE_GOLD_TABLES_SQL = f"""
    SELECT 'fact_workforce_snapshot' AS table_name, (SELECT count(*) FROM fact_workforce_snapshot) AS source_rows,
           count(*) AS staged_rows, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
    FROM ({HISTORY_WINDOW_SQL})
    UNION ALL
    SELECT 'fact_compensation_snapshot', count(*), count(*), min(snapshot_date), max(snapshot_date)
    FROM fact_compensation_snapshot
    UNION ALL SELECT 'dim_employee', count(*), count(*), min(snapshot_date), max(snapshot_date) FROM dim_employee
    UNION ALL SELECT 'dim_job', count(*), count(*), NULL, NULL FROM dim_job
"""


def stage_csv_upload(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Load uploaded CSV lines into workforce fact and quarantine tables and return each line's load status."""
    status_df = load_upload(
        read_extract(spark, folder, UPLOAD_LINES),
        Workspace.create(spark, "upload").schema,
        as_of,
    )
    return status_df.select(
        "line_id",
        "status",
        *SNAPSHOT_KEY,
        "position_title",
        "wage",
        "hr_sector",
        "job_code",
    )


STAGE_CSV_UPLOAD_SQL = r"""
    WITH split AS (
        SELECT line_id, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){22}') AS well_formed,
               [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
        FROM upload_lines WHERE line_no <> 1
    ), judged AS (
        SELECT *, if(regexp_full_match(fields[1], '\d+'), TRY_CAST(fields[1] AS BIGINT), NULL) AS id,
               if(regexp_full_match(fields[2], '\d{4}-\d\d-\d\d') AND fields[2] >= '0001',
                  TRY_CAST(fields[2] AS DATE), NULL) AS day,
               CASE WHEN NOT well_formed THEN 'malformed' WHEN id IS NULL THEN 'bad_id' WHEN day IS NULL THEN 'bad_date'
                    WHEN day < DATE '2025-12-31' THEN 'expired' ELSE 'loaded' END AS status
        FROM split
    )
    SELECT line_id, status, loaded.* EXCLUDE (line_id) FROM judged LEFT JOIN (
        SELECT line_id, id AS employee_id, day AS snapshot_date, fields[16] AS position_title, fields[19] AS wage,
               fields[21] AS hr_sector,
               if(regexp_full_match(fields[22], '\d+'), TRY_CAST(fields[22] AS BIGINT), NULL) AS job_code
        FROM judged WHERE status = 'loaded'
    ) AS loaded USING (line_id)
"""
