"""Small helpers for building test inputs and reading results."""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewgauge.operators.lineage import BROADCAST_LIMIT_SETTING

# Forces every join to use its fallback strategy, as if its small side were too large to broadcast.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

day = dt.date.fromisoformat


def frame(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on the DataFrame, this is the final adaptive plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def entries(folder: str, pattern: str) -> set[Path]:
    """Return the paths matching a glob pattern in a local folder, given as a path or a URI."""
    return set(Path(urlparse(folder).path).glob(pattern))


def write_extracts(
    folder: Path, tables: Mapping[str, pa.Table], num_files: int = 3
) -> str:
    """Write each table as a directory of several Parquet files."""
    for name, table in tables.items():
        directory = folder / f"{name}.parquet"
        directory.mkdir()
        rows_per_file = table.num_rows // num_files + 1
        for part in range(num_files):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                directory / f"part-{part}.parquet",
            )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def fail(*_: object, **__: object) -> None:
    raise InjectedFailure("made to fail")
