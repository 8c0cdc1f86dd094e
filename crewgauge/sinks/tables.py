"""Table writes and catalog helpers shared by the other sinks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crewgauge.errors import WriteRefused
from crewgauge.functions.names import quoted

WRITE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# Plain file formats. Any other format is assumed to be transactional.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "xml", "text")

# Backup suffix given to the old table during a table swap, until it is dropped.
_REPLACED = "__replaced"

# Table property set while a merge publishes staged rows; the value is the staging table's suffix.
MERGING_FROM = "crewgauge.merging_from"

# Table property set while an idempotent append is in progress; the value is a digest of the load ID.
OPEN_LOAD = "crewgauge.open_load"


@dataclass(frozen=True)
class TableLayout:
    """Storage format and partitioning for a new table."""

    format: str = "parquet"
    partition_by: Sequence[str] = ()


PLAIN = TableLayout()


def write_table(
    frame: DataFrame, table: str, mode: str = "overwrite", layout: TableLayout = PLAIN
) -> int | None:
    """Write a table and return the number of rows written, counted in the same pass.

    ``overwrite`` replaces both the schema and the data, and leaves the old table intact on failure. If
    the table exists, ``ignore`` returns ``None`` and ``error`` raises ``WriteRefused``.
    """
    if mode not in WRITE_MODES:
        raise WriteRefused(
            f"The write mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}."
        )
    spark = frame.sparkSession
    recover_table(spark, table)
    if mode == "overwrite" or not spark.catalog.tableExists(table):
        use_staging = layout.format.lower() in FILE_FORMATS and mode != "append"
        return (
            _replace_table(frame, table, layout)
            if use_staging
            else save_counted(frame, table, mode, layout)
        )
    if mode == "ignore":
        return None
    if mode != "append":
        raise WriteRefused(f"The table {table} already exists.")
    properties = table_properties(spark, table)
    if properties.get(MERGING_FROM) or properties.get(OPEN_LOAD):
        raise WriteRefused(
            f"A merge or load into {table} was interrupted. Run it again before appending."
        )
    return save_counted(frame, table, mode, layout)


def _replace_table(frame: DataFrame, table: str, layout: TableLayout) -> int:
    """Write to a staging table, then swap it with the target by renaming."""
    spark = frame.sparkSession
    with staging_table(frame, table, layout) as suffix:
        row_count = save_counted(
            frame, sibling_table_name(table, suffix), "append", layout
        )
        try:
            if spark.catalog.tableExists(table):
                _rename(spark, table, "", _REPLACED)
            _rename(spark, table, suffix, "")
        finally:
            recover_table(spark, table)
    return row_count


def recover_table(spark: SparkSession, table: str) -> None:
    """Finish or roll back a table swap: drop the backup if the new table exists, otherwise restore it."""
    backup_table = sibling_table_name(table, _REPLACED)
    if spark.catalog.tableExists(backup_table):
        if spark.catalog.tableExists(table):
            spark.sql(f"DROP TABLE {backup_table}")
        else:
            _rename(spark, table, _REPLACED, "")


@contextmanager
def staging_table(like: DataFrame, table: str, layout: TableLayout) -> Iterator[str]:
    """Create an empty staging table and yield its suffix for ``sibling_table_name``. Drop it if the block fails."""
    suffix = f"__staging_{uuid.uuid4().hex[:12]}"
    create_table(like, sibling_table_name(table, suffix), layout)
    try:
        yield suffix
    except Exception:
        like.sparkSession.sql(
            f"DROP TABLE IF EXISTS {sibling_table_name(table, suffix)}"
        )
        raise


def sibling_table_name(table: str, suffix: str) -> str:
    """Append ``suffix`` to a table name, preserving its schema and any backtick quoting."""
    return f"{table[:-1]}{suffix}`" if table.endswith("`") else table + suffix


def _rename(spark: SparkSession, table: str, old_suffix: str, new_suffix: str) -> None:
    """Rename ``<table><old_suffix>`` to ``<table><new_suffix>``."""
    old_table = sibling_table_name(table, old_suffix)
    new_table = sibling_table_name(table, new_suffix)
    unqualified_name = (
        spark.catalog.getTable(old_table).name.removesuffix(old_suffix) + new_suffix
    )
    spark.sql(f"ALTER TABLE {old_table} RENAME TO {quoted(unqualified_name)}")
    # Spark's built-in catalog moves the directories, but can leave stale partition locations.
    if partition_columns(spark, new_table):
        spark.sql(f"MSCK REPAIR TABLE {new_table} SYNC PARTITIONS")


def save_counted(frame: DataFrame, table: str, mode: str, layout: TableLayout) -> int:
    """Save the DataFrame as a table and return the number of rows written, without ``write_table``'s checks."""
    frame = _rebalance(frame, layout)
    observation = Observation()
    writer = (
        frame.observe(observation, F.count("*").alias("rows"))
        .write.format(layout.format)
        .mode(mode)
    )
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    if layout.format == "delta" and mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    writer.saveAsTable(table)
    return observation.get["rows"]


def refill_table(frame: DataFrame, table: str, layout: TableLayout = PLAIN) -> None:
    """Overwrite a table's data while keeping its definition, creating the table if needed.

    The table is registered in the catalog before any file is written, so even a killed process leaves no
    orphaned directory that would block a retry.
    """
    create_table(frame, table, layout)
    _rebalance(align_to_table_columns(frame, table), layout).write.insertInto(
        table, overwrite=True
    )


def _rebalance(frame: DataFrame, layout: TableLayout) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones are split across tasks."""
    columns = [F.col(quoted(name)) for name in layout.partition_by]
    return frame.hint("rebalance", *columns) if columns else frame


def create_table(like: DataFrame, table: str, layout: TableLayout = PLAIN) -> None:
    """Create an empty table with the schema of ``like`` if it does not exist. Does not trigger a Spark job."""
    partitioning = (
        f" PARTITIONED BY ({', '.join(map(quoted, layout.partition_by))})"
        if layout.partition_by
        else ""
    )
    schema_ddl = like.schema.toNullable().toDDL()
    like.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING {layout.format}{partitioning}"
    )


def create_schemas(spark: SparkSession, tables: Iterable[str]) -> None:
    """Create any missing schemas referenced by the qualified table names."""
    for schema in {table.rpartition(".")[0] for table in tables} - {""}:
        if not spark.catalog.databaseExists(schema):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")


def align_to_table_columns(frame: DataFrame, table: str) -> DataFrame:
    """Select columns in the table's order, since ``insertInto`` resolves them by position."""
    return frame.select(*map(quoted, frame.sparkSession.table(table).columns))


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the table's partition columns, if any."""
    # catalog.listColumns() would run a job for each column.
    lines = [row.col_name for row in spark.sql(f"DESCRIBE TABLE {table}").collect()]
    header = "# Partition Information"
    return (
        list(takewhile(bool, lines[lines.index(header) + 2 :]))
        if header in lines
        else []
    )


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the table's properties. Spark redacts any that look like a secret or URL, so don't store free text."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def set_table_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Set table properties in one catalog update. They are not escaped, so use only plain words or digests."""
    assignments = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({assignments})")
