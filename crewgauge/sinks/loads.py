"""Idempotent appends: each load is written once, even if it is retried."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from crewgauge.errors import WriteRefused
from crewgauge.sinks.tables import (
    MERGING_FROM,
    OPEN_LOAD,
    PLAIN,
    TableLayout,
    create_table,
    recover_table,
    save_counted,
    set_table_properties,
    table_properties,
)

# Number of recent loads retained in a table's load history, enough for years of nightly loads.
REMEMBERED_LOADS = 1000

_ROWS_BEFORE = "crewgauge.rows_before_open_load"
_LOADED = "crewgauge.loaded."


def append_once(
    frame: DataFrame, table: str, load_id: str, layout: TableLayout = PLAIN
) -> int:
    """Append the DataFrame unless ``load_id`` is already loaded, and return the load's row count.

    Table properties record the pending load and the row count before it. If a process crashes before
    marking its load complete, the next one uses the count to determine whether the write was committed.
    No column is added to the table. As with any plain file-based table, concurrent writers are not supported.
    """
    spark, load = frame.sparkSession, _digest(load_id)
    table_row_count, load_counts = _recover_pending_load(spark, table)
    if load in load_counts:
        if (row_count := frame.count()) != load_counts[load]:
            raise WriteRefused(
                f"{table} holds {load_counts[load]} rows of the load {load_id!r}, which now has {row_count}."
            )
        return row_count

    create_table(frame, table, layout)
    set_table_properties(
        spark, table, {OPEN_LOAD: load, _ROWS_BEFORE: str(table_row_count)}
    )
    row_count = save_counted(frame, table, "append", layout)
    _close(spark, table, load, row_count)
    return row_count


def count_rows_excluding_load(spark: SparkSession, table: str, load_id: str) -> int:
    """Return the table's row count, excluding any rows written by ``load_id``."""
    table_row_count, load_counts = _recover_pending_load(spark, table)
    return table_row_count - load_counts.get(_digest(load_id), 0)


def _digest(load_id: str) -> str:
    return hashlib.sha256(load_id.encode()).hexdigest()[:32]


def _recover_pending_load(
    spark: SparkSession, table: str
) -> tuple[int, dict[str, int]]:
    """Finalize a pending load that committed before a crash. Return the total and per-load row counts."""
    recover_table(spark, table)
    if not spark.catalog.tableExists(table):
        return 0, {}
    properties = table_properties(spark, table)
    if properties.get(MERGING_FROM):
        raise WriteRefused(
            f"A merge into {table} was interrupted. Run it again before appending."
        )
    table_row_count = spark.table(table).count()
    load_counts = {
        load: row_count for _, load, row_count in _parse_load_history(properties)
    }
    if (
        properties.get(OPEN_LOAD)
        and (committed_count := table_row_count - int(properties[_ROWS_BEFORE])) > 0
    ):
        _close(spark, table, properties[OPEN_LOAD], committed_count)
        load_counts[properties[OPEN_LOAD]] = committed_count
    return table_row_count, load_counts


def _parse_load_history(properties: dict[str, str]) -> list[tuple[int, str, int]]:
    """Return the sequence number, digest and row count of each retained load, oldest first."""
    entries = (
        (key, *value.partition(" "))
        for key, value in properties.items()
        if key.startswith(_LOADED)
    )
    return sorted(
        (int(seq or 0), key.removeprefix(_LOADED), int(row_count))
        for key, row_count, _, seq in entries
    )


def _close(spark: SparkSession, table: str, load: str, rows: int) -> None:
    history = _parse_load_history(table_properties(spark, table))
    next_seq = history[-1][0] + 1 if history else 1
    set_table_properties(
        spark, table, {_LOADED + load: f"{rows} {next_seq}", OPEN_LOAD: ""}
    )
    if expired_keys := [
        f"'{_LOADED}{digest}'"
        for seq, digest, _ in history
        if seq <= next_seq - REMEMBERED_LOADS
    ]:
        spark.sql(
            f"ALTER TABLE {table} UNSET TBLPROPERTIES ({', '.join(expired_keys)})"
        )
