"""Row-level streaming outputs from the change feed: scores, pay anomalies, current employee state and alerts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crewgauge.functions.dates import snapshot_month
from crewgauge.functions.numeric import as_double
from crewgauge.functions.scores import band_ordinal
from crewgauge.models.boosted import PROBABILITY, AttritionModel
from crewgauge.operators import pay
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize
from crewgauge.operators.scoring import (
    FLIGHT_BAND,
    FLIGHT_SCORE,
    RISK,
    RISK_BUCKET,
    with_attrition_risk,
    with_flight_risk,
)
from crewgauge.operators.snapshots import drop_null_keys, latest_per_key
from crewgauge.rules import DEFAULT_RULES, FlightRules, PayRules, Rules
from crewgauge.schema import (
    CHANGE_ID,
    DATE,
    EMPLOYEE_ID,
    SNAPSHOT_MONTH,
    SNAPSHOT_KEY,
    BUSINESS_UNIT,
)
from crewgauge.sinks import partitions
from crewgauge.sinks.merge import merge_into, replace_groups
from crewgauge.sinks.tables import TableLayout, write_table
from crewgauge.streaming.batches import (
    BATCH,
    BUCKET,
    append_unseen,
    create_bucketed_table,
    with_bucket,
    write_batch,
)

# Sized for roughly 100 million employees. Use about one bucket per GB of table data; the count cannot change later.
NUM_BUCKETS = 16


def score_changes(
    feed: DataFrame, table: str, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Append each change's attrition and flight risk scores to ``table``, deduplicated by ``change_id``."""
    scored_df = with_flight_risk(
        with_attrition_risk(feed, rules.attrition), rules.flight
    )
    output_df = scored_df.select(
        CHANGE_ID, EMPLOYEE_ID, DATE, RISK, RISK_BUCKET, FLIGHT_SCORE, FLIGHT_BAND
    )
    return output_df.writeStream.foreachBatch(partial(append_unseen, table=table))


def flag_pay(
    feed: DataFrame, history: DataFrame, table: str, rules: PayRules = DEFAULT_RULES.pay
) -> DataStreamWriter:
    """Append changes with a Medium or higher pay anomaly relative to the pay band statistics of ``history``.

    The statistics are saved to ``<table>_norms`` on the first run, so restarts use the same baseline.
    """
    band_col = rules.pay_band_col
    amount_col = rules.compensation_col
    baseline_table = f"{table}_norms"
    write_table(pay.band_statistics(history, rules), baseline_table, "ignore")
    baseline = materialize(
        history.sparkSession.table(baseline_table).select(
            band_col, pay.BAND_MEAN, pay.BAND_DEVIATION
        )
    )
    pay_df = feed.select(
        CHANGE_ID, EMPLOYEE_ID, band_col, as_double(amount_col).alias(amount_col)
    )
    output_cols = [
        *pay_df.columns,
        pay.BAND_MEAN,
        pay.BAND_DEVIATION,
        pay.ANOMALY_SCORE,
        pay.ANOMALY_FLAG,
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        anomalies_df = pay.with_pay_anomaly(batch_df, rules, baseline).filter(
            F.col(pay.ANOMALY_SCORE) >= rules.medium_threshold
        )
        append_unseen(anomalies_df.select(*output_cols), batch_id, table)

    return pay_df.writeStream.foreachBatch(process_batch)


def track_current_state(
    feed: DataFrame,
    table: str,
    rules: FlightRules = DEFAULT_RULES.flight,
    buckets: int = NUM_BUCKETS,
) -> DataStreamWriter:
    """Upsert the latest row per employee into ``table``, ordered by snapshot date and then change ID.

    A late correction to an older month therefore never overwrites newer data. The table is partitioned
    into ``buckets`` employee hash buckets, and each batch reads and rewrites only the affected ones.
    """
    order_cols = (DATE, CHANGE_ID)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_into(
            latest_per_key(batch_df, [EMPLOYEE_ID], order_cols),
            table,
            [EMPLOYEE_ID, BUCKET],
            order_cols,
        )

    scored_df = with_bucket(with_flight_risk(drop_null_keys(feed), rules), buckets)
    state_df = scored_df.select(
        EMPLOYEE_ID,
        CHANGE_ID,
        DATE,
        BUSINESS_UNIT,
        "current_role",
        FLIGHT_SCORE,
        FLIGHT_BAND,
        BUCKET,
    )
    create_bucketed_table(state_df, table, buckets)
    return state_df.writeStream.foreachBatch(process_batch)


def alert_on_rising_risk(
    feed: DataFrame,
    table: str,
    rules: FlightRules = DEFAULT_RULES.flight,
    buckets: int = NUM_BUCKETS,
) -> DataStreamWriter:
    """Maintain an alert in ``table`` for each increase in an employee's flight risk band between consecutive snapshots.

    Scores are logged in ``<table>_scores``. Each batch recomputes its employees' alerts from that log,
    so a late-arriving row can insert, update or delete an alert. Both tables are partitioned into
    ``buckets`` employee hash buckets, and each batch reads and rewrites only the affected ones.
    """
    log_table = f"{table}_scores"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch_df), log_table, batch_id, within=[BUCKET])
        affected_employees = materialize(
            batch_df.select(EMPLOYEE_ID, BUCKET).distinct()
        )
        affected_partitions = partitions.get_affected_partitions(
            affected_employees.frame, [BUCKET]
        )
        log_df = partitions.prune_partitions(
            batch_df.sparkSession.table(log_table), [BUCKET], affected_partitions
        )
        score_history_df = join_lookup(
            log_df.drop(BATCH),
            affected_employees.select(EMPLOYEE_ID),
            [EMPLOYEE_ID],
            "left_semi",
        )
        replace_groups(
            detect_band_increases(latest_per_key(score_history_df)),
            table,
            affected_employees,
        )

    scored_df = with_bucket(with_flight_risk(drop_null_keys(feed), rules), buckets)
    flight_scores_df = scored_df.select(
        EMPLOYEE_ID, DATE, CHANGE_ID, FLIGHT_SCORE, FLIGHT_BAND, BUCKET
    )
    create_bucketed_table(detect_band_increases(flight_scores_df), table, buckets)
    return flight_scores_df.writeStream.foreachBatch(process_batch)


def predict_leaving(
    feed: DataFrame, model: AttritionModel, table: str
) -> DataStreamWriter:
    """Upsert the model's attrition probability into ``table``, using the latest change per employee and date.

    The table is partitioned by month, and each batch rewrites only the affected partitions.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        scored_df = model.predict(latest_per_key(batch_df)).select(
            *SNAPSHOT_KEY, CHANGE_ID, PROBABILITY, snapshot_month()
        )
        merge_into(
            scored_df,
            table,
            [*SNAPSHOT_KEY, SNAPSHOT_MONTH],
            [CHANGE_ID],
            TableLayout(partition_by=[SNAPSHOT_MONTH]),
        )

    feature_cols = [as_double(name).alias(name) for name in model.cuts]
    return (
        drop_null_keys(feed)
        .select(*SNAPSHOT_KEY, CHANGE_ID, *feature_cols)
        .writeStream.foreachBatch(process_batch)
    )


def detect_band_increases(scored_df: DataFrame) -> DataFrame:
    """Return rows in a higher risk band than the employee's previous row. Expects one row per employee and date."""
    window = Window.partitionBy(EMPLOYEE_ID).orderBy(DATE)
    lag_cols = {
        "previous_date": F.lag(DATE).over(window),
        "previous_band": F.lag(FLIGHT_BAND).over(window),
    }
    return scored_df.withColumns(lag_cols).filter(
        band_ordinal(FLIGHT_BAND) > band_ordinal("previous_band")
    )
