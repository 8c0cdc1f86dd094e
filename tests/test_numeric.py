import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewgauge.functions.numeric import (
    parse_number_sql,
    round_half_up,
    stable_mean,
    stable_sum,
)
from tests.builders import frame, collect_rows


def find_spark_rounding_mismatches(df, places):
    actual = round_half_up(F.col("x"), places)
    expected = F.round("x", places)
    return collect_rows(
        df.filter(~actual.cast("string").eqNullSafe(expected.cast("string")))
    )


@pytest.mark.parametrize("places", [0, 2, 3, 4])
def test_rounding_matches_spark_at_and_near_ties(spark, places):
    rng = random.Random(places)
    prefixes = [
        *range(-2000, 2000),
        *(rng.randrange(10**digits) for digits in range(4, 17) for _ in range(300)),
    ]
    ties = [float(f"{prefix}5e-{places + 1}") for prefix in prefixes]
    values = [
        value
        for tie in ties
        for value in (
            math.nextafter(tie, -math.inf),
            tie,
            math.nextafter(tie, math.inf),
        )
    ]
    assert (
        find_spark_rounding_mismatches(frame(spark, "x double", *zip(values)), places)
        == []
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.none() | st.floats(), min_size=50, max_size=200), st.integers(0, 4))
def test_rounding_matches_spark_for_any_double(spark, values, places):
    assert (
        find_spark_rounding_mismatches(frame(spark, "x double", *zip(values)), places)
        == []
    )


def test_stable_sum_and_mean_of_tenths_are_exact_regardless_of_partitioning(spark):
    for num_partitions in (1, 7):
        tenths_df = spark.range(500, numPartitions=num_partitions).select(
            F.lit(0.1).alias("x")
        )
        assert collect_rows(
            tenths_df.agg(stable_sum(F.col("x")), stable_mean(F.col("x")))
        ) == [(50.0, 0.1)]


def test_stable_sum_preserves_small_values_infinity_and_nulls(spark):
    df = frame(
        spark,
        "g int, x double",
        (1, 1e-9),
        (1, 2e-9),
        (2, math.inf),
        (2, 1.0),
        (3, None),
    )
    sums = dict(collect_rows(df.groupBy("g").agg(stable_sum(F.col("x")))))
    assert sums == {1: pytest.approx(3e-9), 2: math.inf, 3: None}


def test_parse_number_accepts_only_decimal_strings(spark):
    valid_cases = {" 12 ": 12.0, "+2.5": 2.5, ".5": 0.5, "4.85E4": 48500.0, "-1.": -1.0}
    # Synthetic malformed values, including some that Spark's built-in cast would accept.
    invalid_cases = dict.fromkeys(
        [
            "",
            "Y",
            "12%",
            "52,400.00",
            "1 2",
            "1e",
            "NaN",
            "Infinity",
            "1d",
            "0x1p3",
            "\t4",
        ]
    )
    df = frame(spark, "text string", *zip(valid_cases | invalid_cases))
    assert (
        dict(collect_rows(df.selectExpr("text", parse_number_sql("text"))))
        == valid_cases | invalid_cases
    )
