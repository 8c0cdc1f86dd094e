"""Helpers to list, prune, add and drop table partitions, and to move them between tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import dropwhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.functions.names import quoted
from crewgauge.sinks.tables import FILE_FORMATS

# Identifies one partition by mapping each partition column to its value as a string.
PartitionSpec = Mapping[str, str | None]

# Directory name used for both null and empty-string partition values.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Storage:
    """A table's storage metadata. ``movable`` means managed and file-based, with no bucketing or storage options."""

    format: str
    location: str
    partitioned: bool
    movable: bool

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> Storage:
        lines = [
            row[:2] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        ]
        details = dict(
            dropwhile(lambda line: line[0] != "# Detailed Table Information", lines)
        )
        table_format = details.get("Provider", "").lower()
        movable = details.get("Type") == "MANAGED" and table_format in FILE_FORMATS
        no_options = not details.keys() & {"Num Buckets", "Storage Properties"}
        return cls(
            table_format,
            details.get("Location"),
            "# Partition Information" in dict(lines),
            movable and no_options,
        )


def get_affected_partitions(
    rows: DataFrame, columns: Sequence[str]
) -> list[PartitionSpec]:
    """Return the distinct partition specs of ``rows``.

    The collected result is bounded by the number of partitions in the catalog once the rows are written.
    """
    values_df = rows.select(*(F.col(quoted(name)).cast("string") for name in columns))
    return [dict(zip(columns, values)) for values in values_df.distinct().collect()]


def prune_partitions(
    stored: DataFrame, columns: Sequence[str], specs: Sequence[PartitionSpec]
) -> DataFrame:
    """Filter each partition column to its values in ``specs``, using literals to enable partition pruning."""
    for name in columns:
        partition_value = F.coalesce(F.col(quoted(name)).cast("string"), F.lit(""))
        stored = stored.filter(
            partition_value.isin(*{spec[name] or "" for spec in specs})
        )
    return stored


def list_partitions(spark: SparkSession, table: str) -> dict[str, PartitionSpec]:
    """Return the table's partition specs, keyed by directory relative to the table location."""
    return {
        partition_dir: dict(
            map(unquote, segment.split("=")) for segment in partition_dir.split("/")
        )
        for (partition_dir,) in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }


def add_partitions(
    spark: SparkSession, table: str, specs: Iterable[PartitionSpec]
) -> None:
    """Register partitions in the catalog."""
    if clauses := [*map(_partition_clause, specs)]:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")


def drop(spark: SparkSession, table: str, specs: Iterable[PartitionSpec]) -> None:
    """Drop the given partitions if they exist."""
    if clauses := [*map(_partition_clause, specs)]:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(clauses)}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the source table's remaining data files to the matching partitions of a target with the same layout."""
    storage = Storage.of(spark, source)
    specs = list_partitions(spark, source) if storage.partitioned else {}
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    roots = hadoop_path(storage.location), hadoop_path(
        Storage.of(spark, target).location
    )
    filesystem = roots[0].getFileSystem(spark._jsc.hadoopConfiguration())

    def move(relative_path: str) -> None:
        source_path, target_path = (hadoop_path(root, relative_path) for root in roots)
        if not filesystem.exists(source_path):
            return
        if filesystem.isDirectory(target_path):
            for name in (
                entry.getPath().getName()
                for entry in filesystem.listStatus(source_path)
            ):
                if not name.startswith(("_", ".")):
                    move(f"{relative_path}/{name}")
        elif not (
            filesystem.mkdirs(target_path.getParent())
            and filesystem.rename(source_path, target_path)
        ):
            raise OSError(
                f"{relative_path} could not be moved from {source} to {target}."
            )

    for partition_dir in specs if storage.partitioned else [""]:
        move(f"./{partition_dir}")
    add_partitions(spark, target, specs.values())


def _partition_clause(spec: PartitionSpec) -> str:
    return f"PARTITION ({', '.join(f'{quoted(name)} = {_literal(value)}' for name, value in spec.items())})"


def _literal(value: str | None) -> str:
    if not value or value == _NULL_FOLDER:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
