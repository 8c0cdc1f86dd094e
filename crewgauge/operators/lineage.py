"""Reliable checkpoints that collect size statistics, so join strategies can be chosen from actual sizes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from crewgauge.functions.names import quoted
from crewgauge.workspace import ensure_checkpoint_dir

BROADCAST_LIMIT_SETTING = "spark.crewgauge.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_BYTES_PER_FIELD = 8
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class Stored:
    """A DataFrame in the shared checkpoint directory, with statistics collected during the write."""

    frame: DataFrame
    rows: int
    column_bytes: Mapping[str, int]
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        size_bytes = self.rows * _BYTES_PER_FIELD + sum(self.column_bytes.values())
        return size_bytes <= broadcast_limit(self.frame.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it fits the limit. Use when the other join side has no hot keys.

        Larger DataFrames get a sort-merge hint. Spark estimates a checkpoint's size from its compressed source
        files, and would otherwise broadcast data many times larger than the limit.
        """
        return (
            F.broadcast(self.frame) if self.fits_broadcast else self.frame.hint("merge")
        )

    def select(self, *names: str, **aliases: str) -> Stored:
        """Select columns, optionally renaming them (``new="old"``), and preserve their size statistics."""
        source_cols = {name: name for name in names} | aliases
        frame = self.frame.selectExpr(
            *(f"{quoted(old)} AS {quoted(new)}" for new, old in source_cols.items())
        )
        return replace(
            self,
            frame=frame,
            column_bytes={
                new: self.column_bytes[old] for new, old in source_cols.items()
            },
        )


def materialize(frame: DataFrame, **metrics: Column) -> Stored:
    """Checkpoint the DataFrame to compute it once and truncate its lineage. The result survives executor loss.

    Additional aggregates passed as keyword arguments are computed in the same pass.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    length_exprs = {
        f"_length_{index}": F.expr(
            f"SUM(OCTET_LENGTH(CAST({quoted(field.name)} AS STRING)))"
        )
        for index, field in enumerate(frame.schema)
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    }
    agg_exprs = {"_rows": F.count("*"), **length_exprs, **metrics}
    observation = Observation()
    checkpoint_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in agg_exprs.items())
    ).checkpoint()

    observed = observation.get
    column_bytes = {
        name: observed["_rows"] * _BYTES_PER_FIELD
        + (observed.get(f"_length_{index}") or 0)
        for index, name in enumerate(frame.columns)
    }
    # Re-alias the columns: a checkpoint shares expression IDs with its source, which can break a join back to it.
    realiased_df = checkpoint_df.toDF(*frame.columns)
    return Stored(
        realiased_df,
        observed["_rows"],
        column_bytes,
        {name: observed[name] for name in metrics},
    )
