"""A uniformly random shuffle into shards of exact sizes.

Implements Gustedt's method ("Efficient sampling of random permutations", 2008). The number of rows each input
partition sends to each shard is sampled from the distribution that a uniform permutation would give: a matrix
of hypergeometric counts. Each partition permutes its rows and distributes them according to its matrix row, and
each shard permutes the rows it receives. Everything, including sampling, uses only built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.errors import ConfigError
from crewgauge.llm.corpus import store, unpack_row, pack_row
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize
from crewgauge.operators.skew import shuffle_partitions
from crewgauge.workspace import scratch_folder

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_POSITION_BITS = 33

# Repartition the submatrices across tasks after this many bisection levels.
_LEVELS_PER_STAGE = 4


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, scratch_dir: str | None = None
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot``, numbered consecutively from 0 within the shard.

    Shard sizes differ by at most one, with larger shards first, and every such assignment is equally likely.
    Assignment ignores column values, so nulls, long texts and duplicates are treated like any other row, and
    duplicates do not cluster. The result is deterministic per seed and input partitioning, and empty for empty input.

    The locally permuted rows are written to ``scratch_dir`` (default: the shared folder), which the result reads.
    """
    if n_shards < 1:
        raise ConfigError("There must be at least one shard.")
    permuted = store(_permute_within_partitions(df, seed), scratch_dir)
    partition_sizes = materialize(
        permuted.groupBy("source").agg(F.count("*").alias("rows"))
    )
    matrix = sample_communication_matrix(
        partition_sizes.frame, partition_sizes.rows, n_shards, seed
    )

    shard_bounds = matrix.select(
        "source", _cumulative_sums(F.col("quotas")).alias("bounds")
    )
    shard = F.size(F.filter("bounds", lambda bound: bound <= F.col("position")))
    assigned = (
        join_lookup(permuted, shard_bounds, ["source"])
        .withColumn("shard", shard)
        .drop("bounds")
    )
    buckets_per_shard = math.ceil(
        4 * max(partition_sizes.rows, shuffle_partitions(df.sparkSession)) / n_shards
    )
    return unpack_row(
        _permute_shards(assigned, buckets_per_shard, seed), "shard", "slot"
    )


def write_shards(df: DataFrame, output_dir: str, n_shards: int, seed: int = 0) -> None:
    """Shuffle the rows into a new Parquet table partitioned by ``shard``. Each file is sorted by ``slot``."""
    with scratch_folder(df.sparkSession) as scratch_dir:
        shuffled = shuffle_into_shards(df, n_shards, seed, scratch_dir)
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(output_dir)


def sample_communication_matrix(
    partition_sizes: DataFrame, n_sources: int, n_shards: int, seed: int
) -> DataFrame:
    """Return a ``quotas`` array per ``source`` partition, giving the number of its ``rows`` sent to each shard.

    The root node holds all sources, with the shard sizes as its quotas. Nodes are bisected recursively, and
    at each step a multivariate hypergeometric sample splits the quotas between the two children.
    """
    total = F.col("total")
    shard_sizes = F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda shard: F.expr(f"total DIV {n_shards}")
        + (shard < total % n_shards).cast("long"),
    )
    nodes = partition_sizes.agg(
        F.sort_array(F.collect_list(F.struct("source", "rows"))).alias("members"),
        F.sum("rows").alias("total"),
    )
    nodes = nodes.filter(total > 0).select("members", shard_sizes.alias("quotas"))
    first_source = F.col("members")[0]["source"]
    for level in range(max(n_sources - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, shuffle_partitions(partition_sizes.sparkSession)),
                first_source,
            )
        nodes = _bisect_nodes(
            nodes, F.xxhash64(F.lit(seed), F.lit(level), first_source)
        )
    return nodes.select(first_source.alias("source"), "quotas")


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Tag each row with its ``source`` partition and a random ``position`` within it, without a shuffle."""
    sort_key = F.xxhash64(F.lit(seed), F.lit("send"), F.monotonically_increasing_id())
    position = F.monotonically_increasing_id() % (1 << _POSITION_BITS)
    return (
        df.select(pack_row(), sort_key.alias("lot"))
        .sortWithinPartitions("lot")
        .select(
            "row", F.spark_partition_id().alias("source"), position.alias("position")
        )
    )


def _permute_shards(df: DataFrame, buckets_per_shard: int, seed: int) -> DataFrame:
    """Shuffle the rows and add ``slot``. Shards are sorted in random buckets so no task holds a whole shard."""
    sort_key = F.xxhash64(F.lit(seed), F.lit("receive"), "source", "position")
    df = df.withColumn("lot", sort_key).withColumn(
        "lane", F.pmod("lot", F.lit(buckets_per_shard))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offsets = (
        df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("lot", "source", "position")
    )
    return join_lookup(df, offsets, ["shard", "lane"]).withColumn(
        "slot", F.col("before") + row_number - 1
    )


def _bisect_nodes(nodes: DataFrame, seed: Column) -> DataFrame:
    """Split each node's ``members`` in half and divide its ``quotas`` between the two children."""
    n_members = F.size("members")
    midpoint = F.ceil(n_members / 2).cast("int")
    left = F.slice("members", 1, midpoint)
    right = F.slice("members", midpoint + 1, n_members)
    sampled = nodes.withColumn(
        "taken",
        _sample_multivariate_hypergeometric(F.col("quotas"), _sum(left["rows"]), seed),
    )
    right_quotas = F.zip_with(
        "quotas", "taken", lambda quota, left_quota: quota - left_quota
    )
    children = F.array(
        F.struct(left.alias("members"), F.col("taken").alias("quotas")),
        F.struct(right.alias("members"), right_quotas.alias("quotas")),
    )
    return sampled.select(F.inline(children)).filter(F.size("members") > 0)


def _sample_multivariate_hypergeometric(
    quotas: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of ``n_draws`` items, drawn without replacement, come from each quota."""

    def make_state(population: Column, remaining: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("pool"), remaining.alias("left"), counts.alias("taken")
        )

    def draw_next(state: Column, quota: Column) -> Column:
        def update_state(n_drawn: Column) -> Column:
            return make_state(
                state["pool"] - quota,
                state["left"] - n_drawn,
                F.array_append(state["taken"], n_drawn),
            )

        subseed = F.xxhash64(seed, F.size(state["taken"]))
        return F.transform(
            F.array(
                sample_hypergeometric(quota, state["pool"], state["left"], subseed)
            ),
            update_state,
        )[0]

    return F.aggregate(
        quotas,
        make_state(_sum(quotas), n_draws, F.array().cast("array<long>")),
        draw_next,
    )["taken"]


def sample_hypergeometric(
    n_good: Column, population: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of ``n_good`` items appear in ``n_draws`` draws from ``population`` without replacement.

    All arguments are long columns. Uses the Gumbel-max trick on values near the mean only: the remaining values
    have a combined probability below 1e-21, which is beyond the resolution of the random numbers.
    """
    n_bad = population - n_good
    mean = n_draws * (n_good / F.greatest(population, F.lit(1)))
    margin = 10 * F.sqrt(mean) + 40
    low = F.greatest(F.lit(0), n_draws - n_bad, F.floor(mean - margin))
    high = F.least(n_good, n_draws, F.ceil(mean + margin))

    def make_candidate(score: Column, value: Column) -> Column:
        return F.struct(score.alias("score"), value.alias("value"))

    def update_argmax(state: Column, value: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, value), 12) + 0.5) / float(
            1 << 52
        )
        best = F.greatest(
            state["best"],
            make_candidate(state["log_weight"] - F.log(-F.log(uniform)), value),
        )
        pmf_ratio = (
            (n_good - value)
            / (value + 1)
            * (n_draws - value)
            / (n_bad - n_draws + value + 1)
        )
        return F.struct(
            (state["log_weight"] + F.log(pmf_ratio)).alias("log_weight"),
            best.alias("best"),
        )

    initial_state = F.struct(
        F.lit(0.0).alias("log_weight"),
        make_candidate(F.lit(-math.inf), low).alias("best"),
    )
    return F.aggregate(F.sequence(low, high), initial_state, update_argmax)["best"][
        "value"
    ]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _cumulative_sums(values: Column) -> Column:
    return F.aggregate(
        values,
        F.array().cast("array<long>"),
        lambda acc, x: F.array_append(
            acc, F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + x
        ),
    )
