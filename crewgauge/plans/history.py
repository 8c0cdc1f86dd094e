"""Maintain the snapshot history table from the nightly feed of new and corrected snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.functions.dates import snapshot_month
from crewgauge.operators.snapshots import latest_per_key
from crewgauge.schema import CHANGE_ID, SNAPSHOT_MONTH, SNAPSHOT_KEY
from crewgauge.sinks.merge import merge_into
from crewgauge.sinks.tables import TableLayout, align_to_table_columns, write_table


def init_history_table(
    snapshots_df: DataFrame, table: str, table_format: str = "parquet"
) -> int:
    """Write snapshots partitioned by month, with a null ``change_id`` for later corrections to populate."""
    history_df = snapshots_df.select(
        "*", F.lit(None).cast("bigint").alias(CHANGE_ID), snapshot_month()
    )
    return write_table(
        history_df, table, "overwrite", TableLayout(table_format, [SNAPSHOT_MONTH])
    )


def apply_changes(changes_df: DataFrame, table: str) -> int:
    """Upsert full-row changes by employee and date, rewriting only the affected month partitions.

    The row with the highest ``change_id`` per key is kept, including rows already in the table, so batches
    can be replayed or applied out of order. Returns the number of distinct keys in the batch.
    """
    latest_df = latest_per_key(changes_df).select("*", snapshot_month())
    return merge_into(
        align_to_table_columns(latest_df, table),
        table,
        [*SNAPSHOT_KEY, SNAPSHOT_MONTH],
        sequence=[CHANGE_ID],
    )
