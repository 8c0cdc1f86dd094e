"""Iterative sigma clipping: remove pay outliers and recompute band statistics until no outliers remain.

A single 10x salary inflates a band's standard deviation enough to mask smaller errors. Removing it
and recomputing the statistics exposes those errors in the next iteration.

The table is scanned once to build a histogram by band and amount. Bands with few enough distinct
amounts are clipped to convergence in a single task. Larger bands take one distributed pass per iteration.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewgauge.errors import ConfigError
from crewgauge.functions.numeric import as_double
from crewgauge.functions.scores import ANOMALY_PLACES, z_score
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize
from crewgauge.operators.snapshots import drop_nulls
from crewgauge.rules import DEFAULT_RULES, PayRules

# Maximum distinct amounts processed in a single task (about 100 MB of working memory).
AMOUNTS_PER_TASK = 2_000_000

_STATS_SCHEMA = (
    "paid_rows bigint, outlier_rows bigint, rounds int, "
    "clean_avg_comp double, clean_std_comp double, clean_min_comp double, clean_max_comp double"
)


def clip_pay_outliers(
    df: DataFrame,
    rules: PayRules = DEFAULT_RULES.pay,
    amounts_per_task: int = AMOUNTS_PER_TASK,
) -> DataFrame:
    """Return each band's High outlier count, iteration count and pay statistics after clipping."""
    cutoff = _z_score_cutoff(rules.high_threshold)
    if cutoff <= 1:
        raise ConfigError(
            "Clipping needs a high threshold above one deviation, or it could remove a whole band."
        )
    pay_df = df.select(
        F.col(rules.pay_band_col).alias("band"),
        as_double(rules.compensation_col).alias("pay"),
    )
    histogram = materialize(
        drop_nulls(pay_df, "band")
        .filter(F.abs("pay") < np.inf)
        .groupBy("band", "pay")
        .count()
    )

    small_df, large_df = histogram.frame, None
    if histogram.rows > amounts_per_task:
        large_bands = materialize(
            small_df.groupBy("band")
            .count()
            .filter(F.col("count") > amounts_per_task)
            .select("band")
        )
        if large_bands.rows:
            small_df, large_df = (
                join_lookup(histogram.frame, large_bands, ["band"], how)
                for how in ("left_anti", "left_semi")
            )
    stats_df = _clip_in_tasks(small_df, cutoff)
    if large_df is not None:
        stats_df = stats_df.unionByName(
            _clip_iteratively(materialize(large_df).frame, cutoff)
        )
    return stats_df.withColumnRenamed("band", rules.pay_band_col)


def _z_score_cutoff(threshold: float) -> float:
    """Return the smallest absolute z-score that reaches the threshold after rounding, e.g. 2.4995 for 2.5."""
    step = Decimal(1).scaleb(-ANOMALY_PLACES)
    return float(Decimal(str(threshold)).quantize(step, ROUND_CEILING) - step / 2)


def _clip_in_tasks(histogram_df: DataFrame, cutoff: float) -> DataFrame:
    schema = StructType(
        [histogram_df.schema["band"], *StructType.fromDDL(_STATS_SCHEMA)]
    )
    column_names = schema.names

    def clip_band(band_table: pa.Table) -> pa.Table:
        sorted_table = band_table.select(["pay", "count"]).sort_by("pay")
        pay = sorted_table["pay"].to_numpy()
        counts = sorted_table["count"].to_numpy()
        paid_rows, iterations = counts.sum(), np.int32(0)
        while True:
            mean, stddev = pay[0], 0.0
            if len(pay) > 1:
                mean = np.average(pay, weights=counts)
                stddev = np.sqrt(np.average((pay - mean) ** 2, weights=counts))
            if (
                stddev == 0
                or (inlier_mask := np.abs(pay - mean) / stddev < cutoff).all()
            ):
                stats = (
                    paid_rows,
                    paid_rows - counts.sum(),
                    iterations,
                    mean,
                    stddev,
                    pay[0],
                    pay[-1],
                )
                return pa.table(
                    [band_table["band"][:1], *([stat] for stat in stats)], column_names
                )
            pay = pay[inlier_mask]
            counts = counts[inlier_mask]
            iterations = iterations + np.int32(1)

    return histogram_df.groupBy("band").applyInArrow(clip_band, schema)


def _clip_iteratively(histogram_df: DataFrame, cutoff: float) -> DataFrame:
    """Clip bands in distributed passes. Inliers form a contiguous range, so the state is one row per band."""
    # A standard deviation of 0 flags no outliers, so the first pass only computes statistics.
    initial_df = histogram_df.groupBy("band").agg(
        F.sum("count").alias("paid_rows"),
        F.lit(0).alias("outlier_rows"),
        F.lit(0).alias("rounds"),
        _weighted_mean(F.col("pay")).alias("clean_avg_comp"),
        F.lit(0.0).alias("clean_std_comp"),
        F.min("pay").alias("clean_min_comp"),
        F.max("pay").alias("clean_max_comp"),
        F.lit(True).alias("open"),
    )
    is_inlier = F.col("pay").between(
        F.col("clean_min_comp"), F.col("clean_max_comp")
    ) & ~_is_outlier("pay", cutoff)
    state = materialize(initial_df, open=F.count_if("open"))
    while state.metrics["open"]:
        stats_df = _compute_band_stats(
            join_lookup(histogram_df, state, ["band"], "inner").filter(
                F.col("open") & is_inlier
            ),
            cutoff,
        )
        state = materialize(
            state.frame.filter("NOT open").unionByName(stats_df),
            open=F.count_if("open"),
        )
    return state.frame.drop("open")


def _compute_band_stats(inliers_df: DataFrame, cutoff: float) -> DataFrame:
    """Recompute band statistics from moments about the previous iteration's mean.

    If the mean shifts by many standard deviations, those moments lose precision. The standard deviation
    is then set to 0, which makes the next iteration recompute it around the new mean.
    """
    centered_pay = F.col("pay") - F.col("clean_avg_comp")
    mean_shift = _weighted_mean(centered_pay)
    variance = _weighted_mean(centered_pay**2) - mean_shift**2
    is_constant = F.min("pay") == F.max("pay")
    is_precise = mean_shift**2 <= variance * 1e4
    outlier_count = F.col("paid_rows") - F.sum("count")
    stats_df = inliers_df.groupBy("band", "paid_rows").agg(
        outlier_count.alias("outlier_rows"),
        (F.max("rounds") + (outlier_count > F.max("outlier_rows")).cast("int")).alias(
            "rounds"
        ),
        F.when(is_constant, F.min("pay"))
        .otherwise(F.max("clean_avg_comp") + mean_shift)
        .alias("clean_avg_comp"),
        F.when(is_precise & ~is_constant, F.sqrt(variance))
        .otherwise(0.0)
        .alias("clean_std_comp"),
        F.min("pay").alias("clean_min_comp"),
        F.max("pay").alias("clean_max_comp"),
        (~is_precise & ~is_constant).alias("open"),
    )
    has_outliers = _is_outlier("clean_min_comp", cutoff) | _is_outlier(
        "clean_max_comp", cutoff
    )
    return stats_df.withColumn("open", F.col("open") | has_outliers)


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("count")) / F.sum("count")


def _is_outlier(amount_col: str, cutoff: float) -> Column:
    return F.abs(z_score(amount_col, "clean_avg_comp", "clean_std_comp")) >= cutoff
