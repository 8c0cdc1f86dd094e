"""Upserts and replace-by-key writes for table formats without ``MERGE`` support, such as plain Parquet.

The new data is written once to a staging table with the target's layout, and its files are then moved
to the target. A crash during the move loses no data: the target's properties still reference the
staging table, and the next merge completes the move before reading. Readers may see a partially
populated table in the meantime, and concurrent writers are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.errors import WriteRefused
from crewgauge.functions.names import quoted
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import Stored, materialize
from crewgauge.operators.snapshots import drop_nulls
from crewgauge.sinks import partitions
from crewgauge.sinks.tables import (
    MERGING_FROM,
    PLAIN,
    TableLayout,
    align_to_table_columns,
    partition_columns,
    recover_table,
    refill_table,
    set_table_properties,
    sibling_table_name,
    staging_table,
    table_properties,
)

log = logging.getLogger(__name__)

# Which target rows must still be deleted before publishing: all, those in the staged partitions, or none.
_OVERWRITE_MODE = "crewgauge.merging_mode"
_ALL = "static"
_STAGED_PARTITIONS = "dynamic"
_CLEARED = "cleared"


def merge_into(
    updates_df: DataFrame,
    table: str,
    keys: Sequence[str],
    sequence: Sequence[str] = (),
    layout: TableLayout = PLAIN,
) -> int:
    """Upsert the updates, replacing all existing rows with a matching key. Return the input row count.

    With ``sequence`` columns, an update that is no newer than the existing row is ignored, so updates may
    arrive out of order. If the table is partitioned by key columns, only the affected partitions
    are read and rewritten. ``layout`` applies only when the table does not exist yet.
    """
    if not keys:
        raise WriteRefused("A merge needs at least one key column.")
    spark = updates_df.sparkSession
    incoming = materialize(updates_df)
    if (
        drop_nulls(incoming.frame, *keys).select(*map(quoted, keys)).distinct().count()
        < incoming.rows
    ):
        raise WriteRefused(
            f"The rows to merge into {table} have null or repeated values of {', '.join(keys)}."
        )

    if (target_df := recover_and_read(spark, table)) is None:
        refill_table(incoming.frame, table, layout)
        return incoming.rows

    columns = partition_columns(spark, table)
    can_prune = bool(columns) and set(columns) <= set(keys)
    if can_prune:
        target_df = partitions.prune_partitions(
            target_df,
            columns,
            partitions.get_affected_partitions(incoming.frame, columns),
        )
    upserts = (
        _drop_stale_updates(incoming, target_df, keys, sequence)
        if sequence
        else incoming
    )
    if upserts.rows:
        unchanged_df = join_lookup(target_df, upserts.select(*keys), keys, "left_anti")
        _rewrite(
            unchanged_df.unionByName(upserts.frame),
            table,
            columns,
            _STAGED_PARTITIONS if can_prune else _ALL,
        )
    return incoming.rows


def replace_groups(
    rows: DataFrame, table: str, group_keys: Stored, layout: TableLayout = PLAIN
) -> None:
    """Delete all existing rows whose key is in ``group_keys``, and insert ``rows``.

    Unlike an upsert, this can leave a key with fewer rows than before, or with none. If the table is
    partitioned by key columns, only the affected partitions are read and rewritten.
    """
    spark = rows.sparkSession
    keys = group_keys.frame.columns
    if (target_df := recover_and_read(spark, table)) is None:
        refill_table(rows, table, layout)
        return

    columns = partition_columns(spark, table)
    mode = _ALL
    affected_specs = []
    if (
        columns
        and set(columns) <= set(keys)
        and partitions.Storage.of(spark, table).movable
    ):
        mode = _STAGED_PARTITIONS
        affected_specs = partitions.get_affected_partitions(group_keys.frame, columns)
        target_df = partitions.prune_partitions(target_df, columns, affected_specs)
    _rewrite(
        join_lookup(target_df, group_keys, keys, "left_anti").unionByName(rows),
        table,
        columns,
        mode,
        affected_specs,
    )


def recover_and_read(spark: SparkSession, table: str) -> DataFrame | None:
    """Complete any interrupted rewrite and read the table. Return ``None`` if it does not exist."""
    recover_table(spark, table)
    if not spark.catalog.tableExists(table):
        return None
    properties = table_properties(spark, table)
    if suffix := properties.get(MERGING_FROM):
        staging = sibling_table_name(table, suffix)
        _publish(spark, staging, table, properties[_OVERWRITE_MODE])
        log.warning(
            "Completed an interrupted merge into %s. Its staging table %s can be dropped.",
            table,
            staging,
        )
    return spark.table(table)


def _drop_stale_updates(
    updates: Stored, stored: DataFrame, keys: Sequence[str], sequence: Sequence[str]
) -> Stored:
    """Drop updates that are no newer than the existing rows with the same key.

    Only the key and sequence columns are compared. Full rows are processed only if an update is stale.
    """
    key_columns = [*map(quoted, keys)]
    version = F.struct(*map(quoted, sequence))
    matched_df = join_lookup(
        drop_nulls(stored, *sequence), updates.select(*keys), keys, "left_semi"
    )
    latest_versions_df = matched_df.groupBy(*key_columns).agg(
        F.max(version).alias("_reached")
    )
    stale_df = updates.hinted.join(latest_versions_df, list(keys)).filter(
        version <= F.col("_reached")
    )
    stale_keys = materialize(stale_df.select(*key_columns))
    return (
        materialize(join_lookup(updates.frame, stale_keys, keys, "left_anti"))
        if stale_keys.rows
        else updates
    )


def _rewrite(
    frame: DataFrame,
    table: str,
    columns: Sequence[str],
    mode: str,
    affected_specs: Sequence[partitions.PartitionSpec] = (),
) -> None:
    """Stage and publish the DataFrame. Partitions in ``affected_specs`` are overwritten even if left empty."""
    spark = frame.sparkSession
    storage = partitions.Storage.of(spark, table)
    layout = TableLayout(storage.format, columns) if storage.movable else PLAIN
    with staging_table(spark.table(table), table, layout) as suffix:
        staging = sibling_table_name(table, suffix)
        refill_table(frame, staging, TableLayout(partition_by=columns))
        partitions.add_partitions(spark, staging, affected_specs)
    set_table_properties(spark, table, {MERGING_FROM: suffix, _OVERWRITE_MODE: mode})
    _publish(spark, staging, table, mode)
    spark.sql(f"DROP TABLE {staging}")


def _publish(spark: SparkSession, staging: str, table: str, mode: str) -> None:
    """Publish the staged rows to the target table. Safe to retry after a partial failure."""
    if partitions.Storage.of(spark, table).movable:
        if mode == _ALL:
            spark.sql(f"TRUNCATE TABLE {table}")
        elif mode == _STAGED_PARTITIONS:
            partitions.drop(
                spark, table, partitions.list_partitions(spark, staging).values()
            )
        set_table_properties(spark, table, {_OVERWRITE_MODE: _CLEARED})
        partitions.move_files(spark, staging, table)
    else:
        _copy(
            spark, _qualified_name(spark, staging), _qualified_name(spark, table), mode
        )
    set_table_properties(spark, table, {MERGING_FROM: ""})
    spark.catalog.refreshTable(table)


def _copy(spark: SparkSession, staging: str, table: str, mode: str) -> None:
    # insertInto ignores the partitionOverwriteMode writer option and would delete unaffected partitions.
    # Set it on a separate session so that writes from other threads are not affected.
    session = spark.newSession()
    settings = spark.conf.getAll | {"spark.sql.sources.partitionOverwriteMode": mode}
    for key, value in settings.items() - session.conf.getAll.items():
        with suppress(
            AnalysisException
        ):  # application-wide configs cannot be set, and are already shared
            session.conf.set(key, value)
    align_to_table_columns(session.table(staging), table).write.insertInto(
        table, overwrite=True
    )


def _qualified_name(spark: SparkSession, table: str) -> str:
    metadata = spark.catalog.getTable(table)
    return ".".join(map(quoted, [metadata.catalog, *metadata.namespace, metadata.name]))
