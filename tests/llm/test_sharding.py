import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewgauge.llm import queries
from crewgauge.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    sample_texts,
    with_conflicting_columns,
)


def assert_exact_shards(assignments, num_shards):
    sizes = [
        len(assignments) // num_shards + (shard < len(assignments) % num_shards)
        for shard in range(num_shards)
    ]
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def collect_random_draws(spark, num_samples, good, pool, wanted):
    sample_col = sample_hypergeometric(
        *(F.lit(value).cast("long") for value in (good, pool, wanted)), F.col("id")
    )
    return spark.range(num_samples).select(sample_col).toArrow()[0].to_numpy()


def test_sharding_preserves_all_sample_documents(spark, sample_folder):
    actual = collect_by_doc_id(
        queries.query_shard_assignments(spark, sample_folder),
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    expected = {
        i: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for i, text in sample_texts(sample_folder).items()
    }
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == expected
    assert_exact_shards([row[2:] for row in actual.values()], 40)


def test_samples_follow_hypergeometric_distribution(spark):
    observed = Counter(
        collect_random_draws(spark, 40_000, good=7, pool=12, wanted=8).tolist()
    )
    expected = {
        x: 40_000 * math.comb(7, x) * math.comb(5, 8 - x) / math.comb(12, 8)
        for x in range(3, 8)
    }
    assert observed.keys() == expected.keys()
    assert (
        sum((observed[x] - count) ** 2 / count for x, count in expected.items()) < 18.5
    )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    samples = collect_random_draws(
        spark, 400, good=10**7, pool=4 * 10**10, wanted=4 * 10**7
    )
    assert samples.mean() == pytest.approx(10_000, abs=20)
    assert samples.std() == pytest.approx(100, rel=0.15)


def test_communication_matrix_has_exact_marginals_and_expected_dispersion(spark):
    sizes_df = spark.range(37).selectExpr(
        "int(id * 2) AS source", "500 + id * 31 AS rows"
    )
    matrix = np.array(
        [
            row.quotas
            for row in sample_communication_matrix(sizes_df, 37, 11, seed=5)
            .orderBy("source")
            .collect()
        ]
    )
    assert matrix.sum(1).tolist() == [500 + source * 31 for source in range(37)]
    assert np.ptp(matrix.sum(0)) <= 1
    expected = np.outer(matrix.sum(1), matrix.sum(0)) / matrix.sum()
    assert 270 < ((matrix - expected) ** 2 / expected).sum() < 460


def test_assignments_are_uncorrelated_with_input_order(spark, no_broadcasts):
    df = spark.range(6000, numPartitions=5).withColumnRenamed("id", "doc_id")
    baseline, same_seed_run, other_seed_run = (
        collect_by_doc_id(shuffle_into_shards(df, 7, seed), "shard", "slot")
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_run != other_seed_run
    assert_exact_shards(list(baseline.values()), 7)
    assignments = np.array([baseline[doc_id] for doc_id in range(6000)])
    for order in (np.arange(6000), np.arange(6000) % 1200):
        assert np.abs(np.corrcoef(order, assignments.T)[0, 1:]).max() < 0.05
    assert (assignments[1:, 0] == assignments[:-1, 0]).mean() == pytest.approx(
        1 / 7, abs=0.02
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", random_text(200_000, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)),
        "source",
        "position",
        "lot",
        "shard",
    )
    rows = shuffle_into_shards(docs_df, 40).collect()
    assert Counter(row[:-2] for row in rows) == Counter(
        map(tuple, docs_df.drop("shard").collect())
    )
    assert_exact_shards([row[-2:] for row in rows], 40)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(spark.range(100), str(tmp_path / "shards"), 3)
    assert_exact_shards(
        [
            (r.shard, r.slot)
            for r in spark.read.parquet(str(tmp_path / "shards")).collect()
        ],
        3,
    )


def test_empty_input(spark):
    assert shuffle_into_shards(documents(spark, []), 4).collect() == []
