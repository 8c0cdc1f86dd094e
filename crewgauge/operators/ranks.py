"""Exact order statistics that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize


def with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the per-group cumulative weight (``below``) and total weight (``total``) to a histogram.

    ``below`` is the weight of all strictly smaller values in the group. The histogram must have one row
    per non-null key and value. It is range-partitioned evenly; a running sum is computed within each
    partition and offset by the total weight of the preceding partitions.
    """
    partitioned = histogram.repartitionByRange(*keys, value_col).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned).frame
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            *keys,
            "_range",
            (
                F.sum(weight_col).over(group_window.orderBy("_range"))
                - F.col(weight_col)
            ).alias("_offset"),
            F.sum(weight_col).over(group_window).alias("total"),
        )
    )
    local_prefix_sum = F.sum(weight_col).over(
        Window.partitionBy(*keys, "_range").orderBy(value_col)
    ) - F.col(weight_col)
    cumulative_df = join_lookup(partitioned, offsets, [*keys, "_range"]).withColumn(
        "below", F.col("_offset") + local_prefix_sum
    )
    return cumulative_df.drop("_range", "_offset")


def exact_median(value_col: str, weight_col: str) -> Column:
    """Build a median aggregate over ``with_cumulative_weights``: the middle value, or the mean of the middle two."""
    return (
        _value_at("(total + 1) DIV 2", value_col, weight_col)
        + _value_at("total DIV 2 + 1", value_col, weight_col)
    ) / 2


def quantile_cuts(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    bins: int,
) -> DataFrame:
    """Compute each group's ``cuts`` array: the smallest values whose CDF reaches 1/``bins``, 2/``bins``, etc."""
    cut_points = [
        _value_at(f"(total * {i} + {bins - 1}) DIV {bins}", value_col, weight_col)
        for i in range(1, bins)
    ]
    return (
        with_cumulative_weights(histogram, keys, value_col, weight_col)
        .groupBy(*keys)
        .agg(F.array(*cut_points).alias("cuts"))
    )


def _value_at(rank_sql: str, value_col: str, weight_col: str) -> Column:
    """Return the value at a 1-based rank, given as a SQL expression in terms of ``total``."""
    contains_rank = F.expr(rank_sql).between(
        F.col("below") + 1, F.col("below") + F.col(weight_col)
    )
    return F.max(F.when(contains_rank, F.col(value_col)))
