"""Pay anomaly detection within pay bands and peer groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.functions import scores
from crewgauge.functions.numeric import as_double, round_half_up
from crewgauge.operators.joins import join_lookup, join_lookup_lazy
from crewgauge.operators.lineage import Stored, materialize
from crewgauge.operators.scoring import select_source_columns
from crewgauge.operators.snapshots import drop_nulls
from crewgauge.rules import DEFAULT_RULES, PayRules
from crewgauge.workspace import has_shared_folder

BAND_MEAN = "band_avg_comp"
BAND_DEVIATION = "band_std_comp"
Z_SCORE = "z_score"
ANOMALY_SCORE = "anomaly_score"
ANOMALY_FLAG = "anomaly_flag"


def pay_stats_aggregates(pay_col: str, prefix: str) -> dict[str, Column]:
    """Build aggregates for the mean and population standard deviation of pay, keyed by output column name.

    Merging partial moments introduces floating-point error even when pay is constant within a group, and
    dividing by that error would flag the whole group. Constant groups get their exact statistics instead.
    """
    pay = as_double(pay_col)
    is_constant = F.min(pay) == F.max(pay)
    return {
        f"{prefix}_avg_comp": F.when(is_constant, F.min(pay)).otherwise(F.avg(pay)),
        f"{prefix}_std_comp": F.when(is_constant, 0.0).otherwise(F.stddev_pop(pay)),
    }


def peer_statistics(
    rows: DataFrame, peer_cols: Sequence[str], pay_col: str, prefix: str
) -> DataFrame:
    """Compute the row count, non-null pay count, mean pay and population standard deviation per peer group."""
    aggregates = [
        expr.alias(name) for name, expr in pay_stats_aggregates(pay_col, prefix).items()
    ]
    paid_rows = F.count(as_double(pay_col)).alias("paid_rows")
    return rows.groupBy(*peer_cols).agg(
        F.count("*").alias("row_count"), paid_rows, *aggregates
    )


def band_statistics(rows: DataFrame, rules: PayRules = DEFAULT_RULES.pay) -> DataFrame:
    """Compute pay statistics per band across all dates."""
    return peer_statistics(rows, [rules.pay_band_col], rules.compensation_col, "band")


def materialize_band_stats(
    rows: DataFrame, rules: PayRules = DEFAULT_RULES.pay
) -> Stored | None:
    """Materialize each band's mean and standard deviation, or return ``None`` without shared storage.

    Analyses that reuse the result share one scan. Its size is known, so they can join it without a shuffle.
    """
    return (
        materialize(_norms(rows, rules))
        if has_shared_folder(rows.sparkSession)
        else None
    )


def with_pay_anomaly(
    rows: DataFrame, rules: PayRules = DEFAULT_RULES.pay, norms: Stored | None = None
) -> DataFrame:
    """Add the band statistics, z-score, anomaly score (absolute z-score) and anomaly flag.

    ``norms`` holds materialized band statistics. If omitted, they are computed lazily from ``rows``.
    """
    join_keys = [rules.pay_band_col]
    joined = (
        join_lookup(rows, norms, join_keys)
        if norms
        else join_lookup_lazy(rows, _norms(rows, rules), join_keys)
    )
    return _with_anomaly_score(joined, BAND_MEAN, BAND_DEVIATION, rules)


def anomaly_table(
    rows: DataFrame,
    rules: PayRules = DEFAULT_RULES.pay,
    carry: Sequence[str] = (),
    norms: Stored | None = None,
) -> DataFrame:
    """Score each snapshot's pay against its band. A row with a null band has no peers and scores 0."""
    inputs = select_source_columns(rows, carry, rules.inputs)
    scored = with_pay_anomaly(inputs, rules, norms)
    return scored.select(
        *inputs.columns, BAND_MEAN, BAND_DEVIATION, Z_SCORE, ANOMALY_SCORE, ANOMALY_FLAG
    )


def with_peer_anomaly(
    rows: DataFrame, peer_cols: Sequence[str], rules: PayRules = DEFAULT_RULES.pay
) -> DataFrame:
    """Score pay within the groups defined by ``peer_cols``. Rows with null pay or a null peer column are dropped."""
    valid_df = drop_nulls(rows, *peer_cols, rules.compensation_col)
    peer_stats = peer_statistics(valid_df, peer_cols, rules.compensation_col, "peer")
    joined = join_lookup(
        valid_df,
        peer_stats.drop("row_count").withColumnRenamed("paid_rows", "peer_rows"),
        peer_cols,
    )
    return _with_anomaly_score(joined, "peer_avg_comp", "peer_std_comp", rules)


def pay_percentiles(
    rows: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    rules: PayRules = DEFAULT_RULES.pay,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate pay percentiles, which are robust to outliers, using fixed-size mergeable sketches.

    Each percentile is a value that occurs in the group, with a relative rank error of at most
    ``rank_error``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        as_double(rules.compensation_col), quantiles, round(1 / rank_error)
    )
    grouped = drop_nulls(rows, *by, rules.compensation_col).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("paid_rows"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def _norms(rows: DataFrame, rules: PayRules) -> DataFrame:
    return band_statistics(rows, rules).select(
        rules.pay_band_col, BAND_MEAN, BAND_DEVIATION
    )


def _with_anomaly_score(
    df: DataFrame, mean_col: str, stddev_col: str, rules: PayRules
) -> DataFrame:
    standardized = df.withColumn(
        Z_SCORE, scores.z_score(rules.compensation_col, mean_col, stddev_col)
    )
    scored = standardized.withColumn(
        ANOMALY_SCORE, round_half_up(F.abs(Z_SCORE), scores.ANOMALY_PLACES)
    )
    return scored.withColumn(ANOMALY_FLAG, scores.band(ANOMALY_SCORE, rules))
