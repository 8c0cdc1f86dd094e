"""Streaming jobs that consume the change feed in a folder of extracts.

Each call processes all available files and returns the job's output table. Reuse the same ``workspace``
to resume from the checkpoint and process only new files. ``landing`` overrides the input directory,
which defaults to the change feed extract in ``folder``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crewgauge.queries.learned import load_or_train_leave_model
from crewgauge.queries.sql import (
    KEYS_NOT_NULL,
    WITH_CORRECTED,
    WITH_CURATED,
    score_band,
    rounded,
    with_analytics,
)
from crewgauge.schema import SNAPSHOT_MONTH
from crewgauge.sources.extracts import CHANGES, extract_path, read_workforce
from crewgauge.streaming import scores, totals
from crewgauge.streaming.batches import BATCH, BUCKET
from crewgauge.streaming.feed import run_available_now, read_feed
from crewgauge.workspace import Workspace

_WITH_CHANGES = with_analytics("(SELECT DISTINCT * FROM snapshot_changes)")


def _run_stream_and_read(
    spark: SparkSession,
    folder: str,
    workspace: Workspace | None,
    landing: str | None,
    name: str,
    job: Callable[..., DataStreamWriter],
) -> DataFrame:
    workspace = workspace or Workspace.create(spark, "stream")
    table = workspace.table(name)
    feed_df = read_feed(spark, landing or extract_path(folder, CHANGES))
    run_available_now(job(feed_df, table=table), workspace.path(f"checkpoints/{name}"))
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(BATCH, BUCKET, SNAPSHOT_MONTH)


def stream_risk_scores(
    spark: SparkSession,
    folder: str,
    workspace: Workspace | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Compute attrition and flight risk scores for each change and write them exactly once."""
    return _run_stream_and_read(
        spark, folder, workspace, landing, "risk_scores", scores.score_changes
    )


STREAM_RISK_SCORES_SQL = f"""{_WITH_CHANGES}
    SELECT change_id, employee_id, snapshot_date, risk_60_days, attrition_risk_bucket,
           flight_risk_score, flight_risk_band
    FROM scored
"""


def stream_pay_anomalies(
    spark: SparkSession,
    folder: str,
    workspace: Workspace | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Flag changes whose compensation is an outlier relative to the history of their pay band."""
    job = partial(scores.flag_pay, history=read_workforce(spark, folder))
    return _run_stream_and_read(spark, folder, workspace, landing, "pay_anomalies", job)


STREAM_PAY_ANOMALIES_SQL = f"""{WITH_CURATED}, judged AS (
        SELECT DISTINCT change_id, employee_id, pay_band, compensation_amount::DOUBLE AS compensation_amount,
               band_avg_comp, band_std_comp,
               {rounded("abs(compensation_amount - band_avg_comp) / nullif(band_std_comp, 0)", 3)} AS anomaly_score
        FROM snapshot_changes JOIN bands USING (pay_band)
    )
    SELECT *, {score_band("anomaly_score", 2.5, 1.5)} AS anomaly_flag FROM judged WHERE anomaly_score >= 1.5
"""


def stream_current_state(
    spark: SparkSession,
    folder: str,
    workspace: Workspace | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain the latest scored record for each employee in the change feed."""
    return _run_stream_and_read(
        spark, folder, workspace, landing, "current_state", scores.track_current_state
    )


STREAM_CURRENT_STATE_SQL = f"""{_WITH_CHANGES}
    SELECT employee_id, change_id, snapshot_date, business_unit, scored."current_role",
           flight_risk_score, flight_risk_band
    FROM scored WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY snapshot_date DESC, change_id DESC) = 1
"""


def stream_risk_alerts(
    spark: SparkSession,
    folder: str,
    workspace: Workspace | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Alert on each increase in an employee's flight risk band, retracting alerts that a correction invalidates."""
    return _run_stream_and_read(
        spark, folder, workspace, landing, "risk_alerts", scores.alert_on_rising_risk
    )


STREAM_RISK_ALERTS_SQL = f"""{_WITH_CHANGES}, settled AS (
        SELECT * FROM scored WHERE {KEYS_NOT_NULL}
        QUALIFY change_id = max(change_id) OVER (PARTITION BY employee_id, snapshot_date)
    )
    SELECT employee_id, snapshot_date, change_id, flight_risk_score, flight_risk_band,
           lag(snapshot_date) OVER history AS previous_date, lag(flight_risk_band) OVER history AS previous_band
    FROM settled WINDOW history AS (PARTITION BY employee_id ORDER BY snapshot_date)
    QUALIFY previous_band || ' ' || flight_risk_band IN ('Low Medium', 'Low High', 'Medium High')
"""


def stream_monthly_forecasts(
    spark: SparkSession,
    folder: str,
    workspace: Workspace | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Update the monthly headcount and diversity forecasts as new snapshots and late corrections arrive."""
    job = partial(totals.maintain_forecasts, history=read_workforce(spark, folder))
    return _run_stream_and_read(spark, folder, workspace, landing, "forecasts", job)


STREAM_MONTHLY_FORECASTS_SQL = f"{WITH_CORRECTED} SELECT * FROM forecasts"


def stream_extract_monitor(
    spark: SparkSession,
    folder: str,
    workspace: Workspace | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Report feed quality metrics per extract day: deliveries, redeliveries, late arrivals and null keys."""
    return _run_stream_and_read(
        spark, folder, workspace, landing, "extract_days", totals.monitor_extracts
    )


STREAM_EXTRACT_MONITOR_SQL = f"""
    SELECT extract_day, count(*) AS delivered_rows, count(DISTINCT change_id) AS changes,
           delivered_rows - changes AS redelivered_rows,
           count(DISTINCT change_id) FILTER (NOT ({KEYS_NOT_NULL})) AS null_key_changes,
           count(DISTINCT change_id) FILTER (extract_day - snapshot_date > 31) AS late_changes,
           min(snapshot_date) AS oldest_snapshot
    FROM (SELECT *, make_timestamp(epoch_us(extracted_at))::DATE AS extract_day FROM snapshot_changes)
    GROUP BY extract_day
"""


def attrition_model_serving(
    spark: SparkSession,
    folder: str,
    workspace: Workspace | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Predict 90-day attrition probability for each incoming snapshot, using a model trained once and persisted."""
    workspace = workspace or Workspace.create(spark, "serving")
    job = partial(
        scores.predict_leaving,
        model=load_or_train_leave_model(workspace, spark, folder),
    )
    return _run_stream_and_read(
        spark, folder, workspace, landing, "leave_probabilities", job
    )
