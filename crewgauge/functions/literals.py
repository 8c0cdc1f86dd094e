"""Build small DataFrames from driver-side values, such as a run's row counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers that ``createDataFrame`` would start."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
    )


def append_zero_row(df: DataFrame, *count_cols: str) -> DataFrame:
    """Append a row with zero counts and nulls elsewhere, because Spark emits no grand total for empty input."""
    zero_row_df = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in count_cols)
    )
    return df.unionByName(zero_row_df, allowMissingColumns=True)
