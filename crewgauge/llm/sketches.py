"""Mergeable quantile sketches as DataFrames, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in logarithmically spaced buckets, and sketches merge by summing their counts.
The result is therefore independent of partitioning and retries, and a sketch has at most a few thousand rows
regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum relative error of a quantile estimate. Values below MIN_INDEXABLE_VALUE are treated as zero.
RELATIVE_ERROR = 0.005
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, _BUCKET_GROWTH_FACTOR)) - 1


def build_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a sketch of non-negative values per group, as rows of keys, ``bucket`` and ``count``. Skips nulls."""
    bucket = F.when(
        F.col(column) >= MIN_INDEXABLE_VALUE,
        F.ceil(F.log(_BUCKET_GROWTH_FACTOR, column)),
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, for example across sources or crawls."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Merge sketches by ``keys`` and return each group's ``count`` and named quantiles."""

    def estimate_quantile(probability: float) -> Column:
        bucket = F.percentile("bucket", probability, F.col("count"))
        return F.when(
            bucket > _ZERO_BUCKET,
            2
            * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bucket)
            / (_BUCKET_GROWTH_FACTOR + 1),
        ).otherwise(0.0)

    quantile_cols = [
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return sketches.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
