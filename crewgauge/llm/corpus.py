"""Shared DataFrame utilities for the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewgauge.functions.names import quoted
from crewgauge.llm.batches import release_memory
from crewgauge.operators.skew import SALT, salt_hot_keys
from crewgauge.workspace import ensure_checkpoint_dir

# Cast both sides of a join to this exact type, since an implicit cast of the join key would add a shuffle.
IDENTITY_TYPE = "struct<doc_id: long, text_hash: long>"


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(_raw_text()).alias("text")


def _raw_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def identity() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same id."""
    return (
        F.struct(document_id(), F.xxhash64(_raw_text()))
        .cast(IDENTITY_TYPE)
        .alias("identity")
    )


def pack_row() -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(*(f"row.{quoted(name)}" for name in fields), *extra_columns)


def filter_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the documents whose ``identity`` is in ``identities``, deduplicated by id and text."""
    metadata = F.struct(
        *(quoted(name) for name in docs.columns if name.lower() != "text")
    ).cast("string")
    keyed = docs.select(identity(), pack_row(), F.xxhash64(metadata).alias("tie_break"))
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy("tie_break")
    )
    # An inner join reuses the window's shuffle. A semi join would be pushed below it and shuffle the texts again.
    deduplicated = keyed.withColumn("turn", row_number).where("turn = 1")
    return unpack_row(
        deduplicated.join(
            identities.select(F.col("identity").cast(IDENTITY_TYPE)).distinct(),
            "identity",
        )
    )


def salted_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join with hot keys salted, for a lookup table that has few rows per key but grows with the corpus."""
    salted_df, salted_table = salt_hot_keys(df, [table], keys)
    return salted_df.join(salted_table, [*keys, SALT], how).drop(SALT)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory shared by all executors."""
    return f"{ensure_checkpoint_dir(spark)}/crewgauge_{purpose}_{uuid.uuid4().hex}"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a wide DataFrame as Parquet on shared storage, so that later reads can prune columns."""
    path = path or new_scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the workers' ``PYTHONPATH``, in case it is not installed."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str | pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on the workers."""

    def process_partition(batches: Iterator) -> Iterator:
        yield from func(batches)
        release_memory()

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        process_partition,
        schema if isinstance(schema, str) else from_arrow_schema(schema),
    )
