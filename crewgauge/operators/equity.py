"""Representation and pay equity metrics by demographic attributes from the versioned employee dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.functions.dates import snapshot_month
from crewgauge.functions.numeric import as_double, stable_mean, stable_sum
from crewgauge.operators.joins import as_of_join
from crewgauge.operators.ranks import exact_median, with_cumulative_weights
from crewgauge.operators.snapshots import drop_nulls, drop_null_keys
from crewgauge.operators.versions import daily_versions, latest_versions
from crewgauge.rules import DEFAULT_RULES, PayRules
from crewgauge.schema import DATE, EMPLOYEE_ID, SNAPSHOT_MONTH

_GENDERS = {"female": "women", "male": "men"}


def representation(
    df: DataFrame,
    employees_df: DataFrame,
    attributes: Sequence[str] = ("gender", "ethnicity"),
    window_months: int = 3,
) -> DataFrame:
    """Compute monthly category shares for each attribute, using employee records as of each snapshot date."""
    snapshots_df = drop_nulls(df, DATE).select(
        EMPLOYEE_ID, DATE, as_double("headcount", if_null=0).alias("headcount")
    )
    enriched_df = as_of_join(
        snapshots_df, EMPLOYEE_ID, DATE, person=daily_versions(employees_df, attributes)
    )
    headcount = stable_sum(F.col("headcount")).alias("headcount")
    category = F.coalesce(
        F.nullif(_normalize_category("category"), F.lit("")), F.lit("unknown")
    )
    counts_df = (
        enriched_df.groupBy(
            snapshot_month(),
            *(F.col("person")[name].alias(name) for name in attributes),
        )
        .agg(F.count("*").alias("row_count"), headcount)
        .unpivot(
            [SNAPSHOT_MONTH, "row_count", "headcount"],
            list(attributes),
            "attribute",
            "category",
        )
        .groupBy(SNAPSHOT_MONTH, "attribute", category.alias("category"))
        .agg(F.sum("row_count").alias("row_count"), headcount)
    )
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy(SNAPSHOT_MONTH, "attribute")
    )
    trailing_window = (
        Window.partitionBy("attribute", "category")
        .orderBy(SNAPSHOT_MONTH)
        .rowsBetween(1 - window_months, 0)
    )
    return counts_df.withColumn("row_share", share).withColumn(
        "trailing_share", F.avg("row_share").over(trailing_window)
    )


def gender_pay_gaps(
    df: DataFrame, employees_df: DataFrame, rules: PayRules = DEFAULT_RULES.pay
) -> DataFrame:
    """Compute mean and exact median pay by band and gender, with female-to-male ratios. Employees count once per band."""
    band_col = rules.pay_band_col
    pay = as_double(rules.compensation_col)
    pay_df = (
        drop_nulls(df, EMPLOYEE_ID, band_col)
        .filter(pay > 0)
        .groupBy(EMPLOYEE_ID, band_col)
        .agg(stable_mean(pay).alias("pay"))
    )
    genders_df = latest_versions(drop_null_keys(employees_df), ["gender"]).withColumn(
        "gender", _normalize_category("gender")
    )
    pay_groups = pay_df.join(
        genders_df.filter(F.col("gender").isin(*_GENDERS)), EMPLOYEE_ID
    ).groupBy(band_col, "gender", "pay")
    stats_df = (
        with_cumulative_weights(
            pay_groups.count(), [band_col, "gender"], "pay", "count"
        )
        .groupBy(band_col, "gender")
        .agg(
            F.sum("count").alias("people"),
            (F.sum(F.col("pay") * F.col("count")) / F.sum("count")).alias("mean"),
            exact_median("pay", "count").alias("median"),
        )
    )

    def get_stat(gender: str, stat: str) -> Column:
        return F.max(F.when(F.col("gender") == gender, F.col(stat)))

    pay_stats = ("mean", "median")
    return stats_df.groupBy(band_col).agg(
        *(
            F.coalesce(get_stat(gender, "people"), F.lit(0)).alias(label)
            for gender, label in _GENDERS.items()
        ),
        *(
            get_stat(gender, stat).alias(f"{stat}_pay_{label}")
            for stat in pay_stats
            for gender, label in _GENDERS.items()
        ),
        *(
            (get_stat("female", stat) / get_stat("male", stat)).alias(f"{stat}_ratio")
            for stat in pay_stats
        ),
    )


def _normalize_category(col_name: str) -> Column:
    return F.lower(F.trim(col_name))
