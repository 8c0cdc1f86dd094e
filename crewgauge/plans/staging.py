"""Jobs that load raw extracts and uploads into the catalog tables that the analytics read."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.concurrency import run_concurrently
from crewgauge.operators.snapshots import HISTORY_DAYS, filter_recent_history
from crewgauge.sinks.loads import append_once
from crewgauge.sinks.tables import PLAIN, TableLayout, create_schemas, write_table
from crewgauge.sources.extracts import WORKFORCE_FACT
from crewgauge.sources.star import RAW_FACT_COLUMNS, STAR_TABLES, StarSchema
from crewgauge.sources.uploads import FAULTS, LOADED, parse_lines

PARSED_UPLOAD = "last_upload"
QUARANTINE = "upload_quarantine"


def stage_star(
    star: StarSchema,
    schema: str,
    as_of: dt.date | None = None,
    days: int = HISTORY_DAYS,
    layout: TableLayout = PLAIN,
) -> dict[str, str]:
    """Create or replace the four star schema tables in ``schema`` and return their qualified names.

    The workforce fact table retains ``days`` of history before ``as_of``; the other tables are written in full.
    """
    spark = star.workforce.sparkSession
    tables = {name: f"{schema}.{name}" for name in STAR_TABLES}
    filtered_star = star._replace(
        workforce=filter_recent_history(star.workforce, as_of, days)
    )
    create_schemas(spark, tables.values())
    writes = {
        name: partial(write_table, df, tables[name], "overwrite", layout)
        for name, df in zip(tables, filtered_star)
    }
    run_concurrently(spark, writes)
    return tables


def load_upload(
    lines_df: DataFrame,
    schema: str,
    as_of: dt.date | None = None,
    days: int = HISTORY_DAYS,
    load_id: str | None = None,
) -> DataFrame:
    """Append CSV lines to the workforce fact table in ``schema`` and return every line with its status.

    Invalid lines are written to ``upload_quarantine`` with their file, line number, reason and text so they
    can be corrected and resubmitted. Lines older than the history window are neither loaded nor quarantined.
    The upload is parsed once into ``last_upload``, which feeds the other two tables. Retries with
    the same ``load_id`` are idempotent.
    """
    spark = lines_df.sparkSession
    cutoff_date = (as_of or dt.date.today()) - dt.timedelta(days)
    is_invalid = F.col("status").isin(*FAULTS)
    parsed_table = f"{schema}.{PARSED_UPLOAD}"
    create_schemas(spark, [parsed_table])
    write_table(
        parse_lines(lines_df, cutoff_date).withColumn(
            "line_text", F.when(is_invalid, F.col("line_text"))
        ),
        parsed_table,
    )

    parsed_df = spark.table(parsed_table)
    outputs = {
        WORKFORCE_FACT: parsed_df.filter(F.col("status") == LOADED).select(
            *RAW_FACT_COLUMNS
        ),
        QUARANTINE: parsed_df.filter(is_invalid).select(
            "file_name", "line_no", F.col("status").alias("reason"), "line_text"
        ),
    }
    append = (
        partial(append_once, load_id=load_id)
        if load_id
        else partial(write_table, mode="append")
    )
    run_concurrently(
        spark,
        {name: partial(append, df, f"{schema}.{name}") for name, df in outputs.items()},
    )
    return parsed_df
