"""Lookup and as-of joins for large tables that handle skew from hot and null join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.operators.lineage import Stored, materialize
from crewgauge.operators.skew import SALT, salt_hot_keys, shuffle_partitions

MAX_BLIND_SALTS = 256


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Stored,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a large table to a lookup table with few rows per key. Null keys never match.

    The lookup is materialized first to measure its size. If it fits the broadcast limit, ``df`` is not
    shuffled; otherwise a sort-merge join is used with hot keys salted. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``.
    """
    stored_lookup = lookup if isinstance(lookup, Stored) else materialize(lookup)
    if stored_lookup.fits_broadcast:
        return df.join(stored_lookup.hinted, list(join_keys), how)
    salted_df, salted_lookup_df = salt_hot_keys(df, [stored_lookup.frame], join_keys)
    return salted_df.join(salted_lookup_df.hint("merge"), [*join_keys, SALT], how).drop(
        SALT
    )


def join_lookup_lazy(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a low-cardinality lookup table without triggering a job or materializing data.

    The input is not scanned for hot keys, so every key is salted. Adaptive query execution broadcasts
    the lookup if it is small at runtime, and splits any partitions that are still skewed.
    """
    num_salts = min(shuffle_partitions(df.sparkSession), MAX_BLIND_SALTS)
    replicated_df = lookup_df.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return (
        df.withColumn(SALT, F.spark_partition_id() % num_salts)
        .join(replicated_df, [*join_keys, SALT], "left")
        .drop(SALT)
    )


def as_of_join(
    df: DataFrame, key_col: str, date_col: str, **histories: DataFrame
) -> DataFrame:
    """Join each row to the version of each history table in effect on the row's date.

    Each history must contain ``key_col`` and ``date_col`` and be unique on that pair. It is added as a
    struct column named after its keyword argument, null if no version was in effect yet. Rows and
    versions are unioned, sorted and forward-filled, so there is one shuffle and each row matches at
    most one version per history.
    """
    version_dfs = [
        history.dropna(subset=[key_col, date_col]).select(
            key_col, date_col, F.struct(*history.drop(key_col).columns).alias(name)
        )
        for name, history in histories.items()
    ]
    timeline_df, *version_dfs = salt_hot_keys(
        df.withColumn("_is_row", F.lit(True)), version_dfs, [key_col]
    )
    for version_df in version_dfs:
        timeline_df = timeline_df.unionByName(version_df, allowMissingColumns=True)
    as_of_window = (
        Window.partitionBy(key_col, SALT)
        .orderBy(F.asc_nulls_first(date_col), F.asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_versions = {
        name: F.last(name, ignorenulls=True).over(as_of_window) for name in histories
    }
    return (
        timeline_df.withColumns(effective_versions)
        .filter("_is_row")
        .drop("_is_row", SALT)
    )
