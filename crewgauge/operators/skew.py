"""Data skew handling: balanced shuffles when a hot key, such as a placeholder id or null, dominates a table."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crewgauge.concurrency import run_concurrently
from crewgauge.functions.names import quoted

SALT = "_salt"

# Fraction of rows sampled to detect hot keys and size a shuffle. It affects only partitioning, never results.
_PROBE_FRACTION = 0.01

# A key is hot when it would fill more than a quarter of an average shuffle partition.
_PIECES_PER_PARTITION = 4

_COPIES_PER_RUN = 1024

# A task holds all of its groups in memory, at about 650 bytes per group with eight averages.
_ROWS_PER_TASK = 250_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts it needs.

    There are at most four hot keys per shuffle partition, regardless of table size.
    """
    return _detect_hot_keys(rows, key_hash)[0]


def _detect_hot_keys(rows: DataFrame, key_hash: Column) -> tuple[dict[int, int], float]:
    """Return the salt count per hot key hash and an estimated row count, both from one sampling pass."""
    max_hot_keys = _PIECES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    observation = Observation()
    key_counts = (
        rows.select(key_hash.alias("_key_hash"))
        .sample(_PROBE_FRACTION, seed=0)
        .groupBy("_key_hash")
        .count()
    )
    top_keys = (
        key_counts.observe(observation, F.sum("count").alias("rows"))
        .orderBy(F.desc("count"))
        .take(max_hot_keys)
    )
    sample_size = observation.get["rows"] if top_keys else 0
    salt_counts = {
        hash_value: math.ceil(count * max_hot_keys / sample_size)
        for hash_value, count in top_keys
        if count * max_hot_keys > sample_size
    }
    return salt_counts, sample_size / _PROBE_FRACTION


def salt_hot_keys(
    rows: DataFrame, lookups: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Return ``rows`` and the lookups, each with a ``_salt`` column to use as an additional shuffle key.

    A hot key's rows are distributed over a number of salts proportional to its size, and its lookup rows are
    replicated for each salt. All other keys get one salt. The salt is derived from the input partition id,
    so it splits even exact duplicates and is deterministic across task retries.
    """
    key_hash = _key_hash([rows, *lookups], keys)
    salt_counts = hot_keys(rows, F.expr(key_hash))
    if not salt_counts:
        return [df.withColumn(SALT, F.lit(0)) for df in (rows, *lookups)]
    num_salts = _salt_count(salt_counts, key_hash)
    return [
        rows.withColumn(SALT, _assign_salt(num_salts)),
        *(lookup.withColumn(SALT, _explode_salts(num_salts)) for lookup in lookups),
    ]


def left_join_skewed(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two large tables whose join keys may be skewed on either or both sides.

    Each side salts its own hot keys and replicates its rows for the other side's. A key that is hot on
    the right side is guaranteed to have a match, so unmatched replicas of left rows are dropped.
    """
    key_hash = _key_hash([rows, right_df], keys)
    sides = {"_row_salt": rows, "_match_salt": right_df}
    sampling_jobs = {
        salt_col: partial(hot_keys, df, F.expr(key_hash))
        for salt_col, df in sides.items()
    }
    hot_keys_by_side = run_concurrently(rows.sparkSession, sampling_jobs)
    num_salts_by_col = {
        salt_col: _salt_count(salt_counts, key_hash)
        for salt_col, salt_counts in hot_keys_by_side.items()
        if salt_counts
    }
    sides["_row_salt"] = rows.withColumn(
        "_repeated", num_salts_by_col.get("_match_salt", F.lit(1)) > 1
    )
    sides["_match_salt"] = right_df.withColumn("_matched", F.lit(True))
    for salt_col, num_salts in num_salts_by_col.items():
        for side in sides:
            sides[side] = sides[side].withColumn(
                salt_col,
                (
                    _assign_salt(num_salts)
                    if side == salt_col
                    else _explode_salts(num_salts)
                ),
            )
    joined = sides["_row_salt"].join(
        sides["_match_salt"], [*keys, *num_salts_by_col], "left"
    )
    return joined.filter("_matched OR NOT _repeated").drop(
        "_repeated", "_matched", *num_salts_by_col
    )


def replicate_rows(rows: DataFrame, num_copies: Column, most: int) -> DataFrame:
    """Emit ``num_copies`` (from 1 to ``most``) of each row, spreading large expansions across tasks."""
    if most > _COPIES_PER_RUN:
        batches = rows.withColumn(
            "_made",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(_COPIES_PER_RUN))),
        )
        rows = batches.repartition(shuffle_partitions(rows.sparkSession))
        num_copies = num_copies - F.col("_made")
    return rows.withColumn(
        "_copy", _explode_salts(F.least(num_copies, F.lit(_COPIES_PER_RUN)))
    ).drop("_made", "_copy")


def aggregate_by_key_and_period(
    rows: DataFrame, key: str, period: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key and period, partitioned by key so that a window or join by key needs no shuffle.

    Grouping and then windowing would shuffle the table twice, and shuffling by key alone would send
    all rows of a hot key to one task. Instead, only hot keys are pre-aggregated, reducing them to one
    row per period. Each aggregate must therefore be aliased to its input column name and return a single
    input value unchanged, as ``min``, ``max``, ``sum`` and ``avg`` do.

    Tables too large for the session's shuffle partitions get more partitions, so task memory does not
    grow with the table. Spark chooses the partition count only if all rows fit in one task, because AQE
    coalesces partitions by compressed size, which is far below the in-memory size of their groups.
    """
    hot_hashes, estimated_rows = _detect_hot_keys(rows, F.xxhash64(quoted(key)))
    if hot_hashes:
        is_hot = _hash_in(f"xxhash64({quoted(key)})", hot_hashes)
        rows = rows.filter(~is_hot).unionByName(
            rows.filter(is_hot).groupBy(key, period).agg(*aggregates)
        )
    # With fewer partitions than the session setting, a downstream join by key would shuffle these rows again.
    num_partitions = max(
        math.ceil(estimated_rows / _ROWS_PER_TASK),
        shuffle_partitions(rows.sparkSession),
    )
    partitioned = (
        rows.repartition(num_partitions, key)
        if estimated_rows > _ROWS_PER_TASK
        else rows.repartition(key)
    )
    return partitioned.groupBy(key, period).agg(*aggregates)


def _hash_in(hash_sql: str, hashes: Iterable[int]) -> Column:
    return F.expr(f"{hash_sql} IN ({', '.join(f'{value}L' for value in hashes)})")


def _key_hash(dfs: Sequence[DataFrame], keys: Sequence[str]) -> str:
    # Equal int and bigint values hash differently, so cast the keys on all sides to their common type first.
    common_schema = reduce(
        DataFrame.union, (df.select(*map(quoted, keys)) for df in dfs)
    ).schema
    return f"xxhash64({', '.join(f'TRY_CAST({quoted(key.name)} AS {key.dataType.simpleString()})' for key in common_schema)})"


def _salt_count(salt_counts: dict[int, int], key_hash: str) -> Column:
    """Return the number of salts for each row's key."""
    map_entries = ", ".join(
        f"{hot_hash}L, {count}" for hot_hash, count in salt_counts.items()
    )
    return F.when(
        _hash_in(key_hash, salt_counts), F.expr(f"map({map_entries})[{key_hash}]")
    ).otherwise(1)


def _assign_salt(num_salts: Column) -> Column:
    return F.pmod(F.spark_partition_id(), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))
