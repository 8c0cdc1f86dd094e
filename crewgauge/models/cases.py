"""Training cases for the attrition models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.functions.numeric import as_double
from crewgauge.operators.exits import DAYS_TO_EXIT, exited_within, with_days_to_exit
from crewgauge.operators.skew import aggregate_by_key_and_period
from crewgauge.operators.snapshots import drop_null_keys
from crewgauge.rules import DEFAULT_RULES
from crewgauge.schema import SNAPSHOT_KEY

FEATURES = tuple(DEFAULT_RULES.attrition.features)
HORIZON_DAYS = 90
LEFT = f"left_{HORIZON_DAYS}d"


def build_attrition_cases(
    df: DataFrame, separations: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per employee and date, with feature means and a label for exit within ``HORIZON_DAYS``.

    Duplicate rows collapse into one case, and a feature is null only if it is null in all of that case's rows.
    """
    feature_df = drop_null_keys(df).select(
        *SNAPSHOT_KEY, *(as_double(name).alias(name) for name in features)
    )
    cases = aggregate_by_key_and_period(
        feature_df, *SNAPSHOT_KEY, *(F.avg(name).alias(name) for name in features)
    )
    return (
        with_days_to_exit(cases, separations)
        .withColumn(LEFT, exited_within(HORIZON_DAYS))
        .drop(DAYS_TO_EXIT)
    )
