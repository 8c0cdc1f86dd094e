"""Data quality checks for the analytics inputs and outputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crewgauge.errors import InputRejected
from crewgauge.functions.dates import month_start, snapshot_month
from crewgauge.functions.literals import create_literal_df
from crewgauge.functions.names import find_field, quoted
from crewgauge.functions.numeric import (
    sum_columns,
    as_double,
    parse_number_sql,
    stable_sum,
)
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize
from crewgauge.operators.ranks import quantile_cuts
from crewgauge.operators.snapshots import drop_nulls, drop_null_keys
from crewgauge.schema import DATE, EMPLOYEE_ID, SNAPSHOT_MONTH, ColumnKind

# Expected value range (inclusive) for each measure.
EXPECTED_RANGES = {
    "performance_rating": (1, 5),
    "engagement_score": (0, 100),
    "hiring_velocity_score": (0, 100),
    "diversity_ratio": (0, 1),
    "absence_days_90d": (0, 90),
    "headcount": (0, 1),
}


def validate_source(
    source: DataFrame, required: Sequence[str] = (), id_column: str | None = None
) -> None:
    """Raise ``InputRejected``, listing every failure, if required columns are missing or ``id_column`` has nulls."""
    expected_cols = {*required, id_column} - {None}
    missing = [
        name for name in expected_cols if find_field(source.schema, name) is None
    ]
    has_id_column = id_column is not None and id_column not in missing
    null_id_count = (
        source.filter(F.isnull(quoted(id_column))).count() if has_id_column else 0
    )
    if missing or null_id_count:
        raise InputRejected(missing, null_id_count)


def column_quality_report(
    source: DataFrame, required: Mapping[str, ColumnKind]
) -> DataFrame:
    """Report each required column's presence, null count and count of unparseable numeric values.

    The source is scanned once and only invalid values are aggregated. They are first counted per distinct
    value, which also yields the most frequent unparseable one.
    """
    fields = {
        name.lower(): (find_field(source.schema, name), kind)
        for name, kind in required.items()
    }
    checks = []
    for name, (field, kind) in fields.items():
        if field is not None:
            quoted_name = quoted(field.name)
            needs_parsing = kind in (
                ColumnKind.MEASURE,
                ColumnKind.FLAG,
            ) and isinstance(field.dataType, StringType)
            violation = F.struct(
                F.lit(name).alias("column_name"),
                F.col(quoted_name).cast("string").alias("text"),
            )
            checks.append(
                F.when(
                    F.expr(
                        parse_number_sql(quoted_name) if needs_parsing else quoted_name
                    ).isNull(),
                    violation,
                )
            )
    violations = F.array(*checks).cast("array<struct<column_name:string,text:string>>")

    raw_value = F.col("text")
    row_count = F.col("count")
    violation_stats = (
        drop_nulls(source.select(F.inline(violations)), "column_name")
        .groupBy("column_name", "text")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(F.when(raw_value.isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(raw_value.isNotNull(), row_count)).alias("unreadable_rows"),
            F.min(F.when(raw_value.isNotNull(), F.struct(-row_count, raw_value)))[
                "text"
            ].alias("top_unreadable"),
        )
    )
    presence_rows = [(name, field is not None) for name, (field, _) in fields.items()]
    presence_df = create_literal_df(
        source.sparkSession, presence_rows, "column_name string, present boolean"
    )
    counts = {
        name: F.when(F.col("present"), F.coalesce(name, F.lit(0)))
        for name in ("null_rows", "unreadable_rows")
    }
    return presence_df.join(violation_stats, "column_name", "left").withColumns(counts)


def monthly_profile(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]] = EXPECTED_RANGES,
    max_null_percent: float = 10,
    max_out_of_range_percent: float = 1,
) -> DataFrame:
    """Profile nulls, out-of-range values and summary statistics per month and measure in one aggregation."""

    def profile_measure(measure: str, low: float, high: float) -> Column:
        value = as_double(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_rows"),
            F.count_if(value < low).alias("low_rows"),
            F.count_if(value > high).alias("high_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
        )

    profiles = F.array(
        *(profile_measure(measure, *bounds) for measure, bounds in ranges.items())
    )
    monthly_stats = (
        df.groupBy(snapshot_month())
        .agg(profiles.alias("profiles"))
        .select(SNAPSHOT_MONTH, F.inline("profiles"))
    )
    passes_null_check = (
        F.col("null_rows") * 100 <= F.col("row_count") * max_null_percent
    )
    passes_range_check = (F.col("low_rows") + F.col("high_rows")) * 100 <= F.col(
        "row_count"
    ) * max_out_of_range_percent
    return monthly_stats.withColumn("passed", passes_null_check & passes_range_check)


def grain_violations(df: DataFrame, headcount_col: str = "headcount") -> DataFrame:
    """Find employees with multiple snapshots in one month, who are overcounted in the headcount forecast.

    Violations are ``copy`` (exact duplicates), ``off_cycle`` (multiple dates) or ``conflict`` (different rows
    for one date). Duplicate keys are found from the two key columns; only their rows are compared in full.
    """
    snapshots = drop_null_keys(df).withColumn(SNAPSHOT_MONTH, snapshot_month())
    keys = [EMPLOYEE_ID, SNAPSHOT_MONTH]
    duplicate_keys = snapshots.groupBy(*keys).count().filter("count > 1").drop("count")
    versions = (
        join_lookup(snapshots, duplicate_keys, keys, "left_semi")
        .groupBy(*snapshots.columns)
        .agg(F.count("*").alias("_copies"))
    )
    headcount = as_double(headcount_col, if_null=0)
    distinct_rows = F.count("*")
    distinct_dates = F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, day({DATE}))")))
    violation = F.when(distinct_rows > distinct_dates, "conflict").when(
        distinct_dates > 1, "off_cycle"
    )
    return versions.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"),
        distinct_rows.alias("distinct_rows"),
        distinct_dates.cast("bigint").alias("distinct_dates"),
        violation.otherwise("copy").alias("violation"),
        (stable_sum(headcount * F.col("_copies")) - F.max(headcount)).alias(
            "excess_headcount"
        ),
    )


def population_drift(
    df: DataFrame, features: Sequence[str], baseline_before: dt.date, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month against rows before ``baseline_before``.

    Bins are exact quantiles of the baseline, plus one for nulls. Additive smoothing of 0.5 per bin keeps
    the PSI finite when a bin is empty. The table is scanned once and aggregated to counts per month and value.
    """
    period = F.when(F.col(DATE) >= baseline_before, month_start(DATE)).alias(
        SNAPSHOT_MONTH
    )
    values = drop_nulls(df, DATE).select(
        period, *(as_double(name).alias(name) for name in features)
    )
    counts = (
        values.unpivot(SNAPSHOT_MONTH, list(features), "feature", "value")
        .groupBy("feature", SNAPSHOT_MONTH, "value")
        .count()
    )
    counts = materialize(counts).frame

    bin_edges = quantile_cuts(
        drop_nulls(counts, "value").filter(F.isnull(SNAPSHOT_MONTH)),
        ["feature"],
        "value",
        "count",
        bins,
    )
    edges_below = sum_columns(
        F.when(F.col("cuts")[i] < F.col("value"), 1).otherwise(0)
        for i in range(bins - 1)
    )
    binned = join_lookup(counts, bin_edges, ["feature"]).withColumn(
        "bin", F.when(F.isnull("value"), bins).otherwise(edges_below)
    )
    bin_counts = [
        F.sum(F.when(F.col("bin") == bin_index, F.col("count")))
        for bin_index in range(bins + 1)
    ]
    histograms = binned.groupBy("feature", SNAPSHOT_MONTH).agg(
        F.struct(
            F.sum("count").alias("rows"), F.array(*bin_counts).alias("sizes")
        ).alias("now")
    )
    baseline = F.first(
        F.when(F.isnull(SNAPSHOT_MONTH), F.col("now")), ignorenulls=True
    ).over(Window.partitionBy("feature"))

    def smoothed_proportion(histogram_col: str, bin_index: Column) -> Column:
        bin_count = F.get(F.col(histogram_col)["sizes"], bin_index)
        total_count = F.col(histogram_col)["rows"]
        return (F.coalesce(bin_count, F.lit(0)) + 0.5) / (
            F.coalesce(total_count, F.lit(0)) + 0.5 * (bins + 1)
        )

    def add_psi_term(acc: Column, bin_index: Column) -> Column:
        actual = smoothed_proportion("now", bin_index)
        expected = smoothed_proportion("then", bin_index)
        return acc + (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(F.sequence(F.lit(0), F.lit(bins)), F.lit(0.0), add_psi_term)
    comparison_df = drop_nulls(histograms.withColumn("then", baseline), SNAPSHOT_MONTH)
    return comparison_df.select(
        "feature",
        SNAPSHOT_MONTH,
        F.col("now.rows").alias("row_count"),
        psi.alias("psi"),
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's name as ``label_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "output_name"
) -> DataFrame:
    """Return one row per table with its ``row_count``, as a single query."""
    return union_with_label(
        {
            name: table.agg(F.count("*").alias("row_count"))
            for name, table in tables.items()
        },
        label_col,
    )


def non_null_counts(table: DataFrame) -> DataFrame:
    """Count total and non-null rows for each column in one pass."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(F.col(quoted(name))).alias("filled_rows"),
        )
        for name in table.columns
    ]
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def preview(
    table: DataFrame, order_by: Sequence[Column], num_rows: int = 100
) -> DataFrame:
    """Return the first ``num_rows`` rows in the given order, numbered from 1. A per-task top-N avoids a full sort."""
    top_rows = table.orderBy(*order_by).limit(num_rows)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
