"""Idempotent writes to tables partitioned by micro-batch. A replayed batch overwrites its own partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.errors import WriteRefused
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize
from crewgauge.rules import require_positive
from crewgauge.schema import CHANGE_ID, EMPLOYEE_ID
from crewgauge.sinks.tables import (
    TableLayout,
    create_table,
    set_table_properties,
    table_properties,
)

BATCH, BUCKET = "batch_id", "employee_bucket"
BY_BUCKET = TableLayout(partition_by=[BUCKET])

_OWNER = "crewgauge.stream_id"
_BUCKETS = "crewgauge.buckets"


def write_batch(
    frame: DataFrame, table: str, batch_id: int, within: Sequence[str] = ()
) -> None:
    """Overwrite this batch's partition with ``frame``. Subpartition columns (``within``) must come last in it."""
    spark = frame.sparkSession
    create_table(
        frame.withColumn(BATCH, F.lit(batch_id).cast("bigint")),
        table,
        TableLayout(partition_by=[BATCH, *within]),
    )
    _bind_table_to_checkpoint(spark, table)
    partition_spec = ", ".join([f"{BATCH} = {batch_id}", *within])
    spark.sql(
        f"INSERT OVERWRITE {table} PARTITION ({partition_spec}) SELECT * FROM {{rows}}",
        rows=frame,
    )


def with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Add the employee hash bucket column used to partition per-employee tables."""
    require_positive("buckets", buckets)
    return rows.withColumn(
        BUCKET, F.pmod(F.xxhash64(EMPLOYEE_ID), F.lit(buckets)).cast("int")
    )


def create_bucketed_table(template_df: DataFrame, table: str, buckets: int) -> None:
    """Create a table partitioned by bucket, or validate that the existing table has the same bucket count."""
    spark = template_df.sparkSession
    create_table(template_df, table, BY_BUCKET)
    if BUCKET not in spark.table(table).columns:
        raise WriteRefused(
            f"{table} is not partitioned by {BUCKET}. Start a new table."
        )
    if (existing_buckets := table_properties(spark, table).get(_BUCKETS)) is None:
        set_table_properties(spark, table, {_BUCKETS: str(buckets)})
    elif int(existing_buckets) != buckets:
        raise WriteRefused(
            f"{table} has {existing_buckets} buckets, not {buckets}. Keep that number, or start a new table."
        )


def append_unseen(changes: DataFrame, batch_id: int, table: str) -> None:
    """Append changes, deduplicated within the batch and against earlier batches. Use as a ``foreachBatch`` sink.

    Only stored change IDs within the batch's range are scanned, and only redelivered IDs are materialized.
    """
    spark = changes.sparkSession
    new_changes_df = changes.distinct()
    if spark.catalog.tableExists(table):
        incoming = materialize(new_changes_df)
        existing_df = spark.table(table).filter(
            (F.col(BATCH) < batch_id) & batch_range_filter(incoming.frame, CHANGE_ID)
        )
        # Materialize these IDs first, because Spark cannot overwrite a partition of a table it is reading.
        duplicate_ids = materialize(
            join_lookup(
                existing_df.select(CHANGE_ID),
                incoming.select(CHANGE_ID),
                [CHANGE_ID],
                "left_semi",
            )
        )
        new_changes_df = incoming.frame.join(
            duplicate_ids.hinted, CHANGE_ID, "left_anti"
        ).select(*changes.columns)
    write_batch(new_changes_df, table, batch_id)


def batch_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that restricts ``column`` to its min/max range in the batch."""
    return F.col(column).between(
        batch_df.select(F.min(column)).scalar(), batch_df.select(F.max(column)).scalar()
    )


def _bind_table_to_checkpoint(spark: SparkSession, table: str) -> None:
    """Bind the table to the running query's checkpoint. A new one would restart at batch 0 and overwrite old batches."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    owner_query_id = table_properties(spark, table).get(_OWNER)
    if owner_query_id is None and query_id is not None:
        set_table_properties(spark, table, {_OWNER: query_id})
    elif owner_query_id != query_id:
        raise WriteRefused(
            f"{table} belongs to another checkpoint. Resume from that one, or start a new table."
        )
