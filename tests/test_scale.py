"""Scalability tests for large, skewed tables: query plan shape and row distribution across tasks."""

import random
import re
import statistics
import uuid
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crewgauge import ConfigError
from crewgauge.operators.health import unit_signals
from crewgauge.operators.joins import as_of_join, join_lookup
from crewgauge.operators.lineage import BROADCAST_LIMIT_SETTING, materialize
from crewgauge.operators.pay import anomaly_table
from crewgauge.operators.ranks import exact_median, with_cumulative_weights
from crewgauge.operators.skew import (
    SALT,
    left_join_skewed,
    salt_hot_keys,
    aggregate_by_key_and_period,
)
from crewgauge.queries import all_queries
from crewgauge.sinks.tables import TableLayout, write_table
from crewgauge.sources.extracts import read_workforce
from crewgauge.sources.star import StarSchema, join_star, star_join_sql
from crewgauge.workspace import ensure_checkpoint_dir
from tests.builders import (
    entries,
    frame,
    get_physical_plan,
    collect_rows,
    settings,
    collect_sorted_rows,
)

QUERIES = all_queries()


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows, of which a third have key 0 and a third have a null key."""
    return spark.range(90_000, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [("attrition_risk", 9), ("flight_risk", 5), ("mobility_recommendation", 4)],
)
def test_row_level_scores_use_single_pruned_scan(spark, sample_folder, name, columns):
    plan = get_physical_plan(QUERIES[name](spark, sample_folder))
    assert not re.search("Exchange|Python", plan)
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == columns


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_health_plan_has_no_python_udfs_or_non_equi_joins(
    spark, sample_folder, adaptive
):
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert not re.search(
            "Python|NestedLoop|Cartesian",
            get_physical_plan(QUERIES["workforce_health"](spark, sample_folder)),
        )


def test_pay_anomalies_avoid_shuffle(spark, sample_folder):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        QUERIES["compensation_anomaly"](spark, sample_folder)
    )


@pytest.mark.parametrize("name", ["history_window", "flight_band_rollup"])
def test_date_filters_are_pushed_down(spark, sample_folder, name):
    assert "GreaterThanOrEqual(snapshot_date" in get_physical_plan(
        QUERIES[name](spark, sample_folder)
    )


def test_watchlist_applies_window_group_limit_before_shuffle(spark, sample_folder):
    assert re.search(
        r"WindowGroupLimit .*10, Partial",
        get_physical_plan(QUERIES["key_talent_watchlist"](spark, sample_folder)),
    )


def test_percentiles_reuse_shuffle_exchange(spark, sample_folder):
    percentiles_df = QUERIES["attrition_risk_percentiles"](spark, sample_folder)
    percentiles_df.toArrow()
    assert "ReusedExchange" in get_physical_plan(percentiles_df)


def test_summary_is_broadcast_only_when_measured_size_is_within_limit(spark, skewed):
    summary = materialize(
        spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS note")
    )
    with settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "50000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert summary.select("key").fits_broadcast
        assert "SortMergeJoin" not in get_physical_plan(
            join_lookup(skewed, summary.select("key"), ["key"])
        )
        assert "SortMergeJoin" in get_physical_plan(
            join_lookup(skewed, summary, ["key"])
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_summary_over_limit_is_not_auto_broadcast(spark, skewed, how):
    summary = materialize(
        spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS note")
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "50000"}):
        for joined_df in (
            join_lookup(skewed, summary, ["key"], how),
            skewed.join(summary.hinted, "key", how),
        ):
            keys_df = joined_df.select("key")
            assert (
                keys_df.toArrow().num_rows
                == skewed.join(summary.frame, "key", how).count()
            )
            assert "BroadcastExchange" not in get_physical_plan(keys_df)


def test_salting_distributes_duplicates_and_nulls_without_replicating_other_keys(
    spark, skewed
):
    salted_df, lookup_df = salt_hot_keys(
        skewed, [spark.range(1000).toDF("key")], ["key"]
    )
    assert (
        salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0]
        <= 90_000 / 16
    )
    assert lookup_df.filter("key > 0").count() == 999


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcasts, how):
    # The join key is an int in the lookup table and a bigint on the skewed side.
    lookup_df = frame(
        spark,
        "key int, note string",
        (0, "hot"),
        (0, "hot again"),
        (4, "cold"),
        (None, "never"),
    )
    salted_df = join_lookup(skewed, lookup_df, ["key"], how)
    plain_df = skewed.join(lookup_df, "key", how)
    assert salted_df.columns == plain_df.columns
    assert collect_sorted_rows(
        salted_df.groupBy(*plain_df.columns).count()
    ) == collect_sorted_rows(plain_df.groupBy(*plain_df.columns).count())


def test_period_aggregation_shuffles_once_unless_skewed(spark, skewed):
    def get_aggregation_stats(df):
        daily_df = aggregate_by_key_and_period(
            df.selectExpr("key", "1 AS day", "1 AS n"),
            "key",
            "day",
            F.sum("n").alias("n"),
        )
        return (
            get_physical_plan(daily_df).count("Exchange"),
            daily_df.agg(F.sum("n"), F.max("n")).first()[:],
        )

    assert get_aggregation_stats(spark.range(90_000).toDF("key")) == (1, (90_000, 1))
    assert get_aggregation_stats(skewed) == (2, (90_000, 30_000))


@pytest.mark.parametrize(
    ("key", "groups"),
    [("id DIV 4", 600_000), ("IF(id < 400000, 0, id DIV 4)", 400_002)],
)
def test_period_aggregation_adds_shuffle_partitions_for_large_input(spark, key, groups):
    df = spark.range(1_200_000).selectExpr(f"{key} AS key", "id % 2 AS day", "1 AS n")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        daily_df = aggregate_by_key_and_period(
            df, "key", "day", F.sum("n").alias("n")
        ).withColumn("task", F.spark_partition_id())
        _, row_counts, totals = zip(
            *collect_rows(daily_df.groupBy("task").agg(F.count("*"), F.sum("n")))
        )
    assert (sum(row_counts), sum(totals)) == (groups, 1_200_000)
    assert max(row_counts) < groups / 4


@pytest.mark.parametrize(
    ("key", "groups"),
    [("id DIV 2", 600_000), ("IF(id < 200000, 0, id DIV 2)", 400_002)],
)
def test_period_aggregation_keeps_partitions_small_under_aqe_coalescing(
    spark, key, groups
):
    df = spark.range(600_000).selectExpr(f"{key} AS key", "id % 2 AS day", "1 AS n")
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with settings(spark, conf):
        daily_df = aggregate_by_key_and_period(
            df, "key", "day", F.sum("n").alias("n")
        ).withColumn("task", F.spark_partition_id())
        _, row_counts, totals = zip(
            *collect_rows(daily_df.groupBy("task").agg(F.count("*"), F.sum("n")))
        )
    assert (sum(row_counts), sum(totals)) == (groups, 600_000)
    assert max(row_counts) < groups / 4


def test_as_of_join_selects_effective_version(spark):
    df = frame(
        spark,
        "key int, day int",
        (1, 4),
        (1, 5),
        (1, 5),
        (1, 9),
        (1, None),
        (2, 9),
        (None, 9),
    )
    history_df = frame(
        spark,
        "key int, day int, grade string",
        (1, 5, "A"),
        (1, 8, None),
        (1, None, "X"),
        (None, 1, "Y"),
    )
    joined_df = as_of_join(df, "key", "day", version=history_df)
    assert collect_sorted_rows(
        joined_df, "key", "day", "version.day", "version.grade"
    ) == [
        (None, 9, None, None),
        (1, None, None, None),
        (1, 4, None, None),
        (1, 5, 5, "A"),
        (1, 5, 5, "A"),
        (1, 9, 8, None),
        (2, 9, None, None),
    ]


@pytest.fixture
def skewed_star(spark, awkward_folder):
    """Return a star schema in which half of the workforce fact rows share one employee ID and job code."""
    star = StarSchema.from_extracts(spark, awkward_folder)
    keys_df = spark.range(60_000, numPartitions=24).selectExpr(
        "id", "IF(id % 2 = 0, -1, id) AS employee_id"
    )
    fact_df = keys_df.selectExpr(
        "employee_id", "employee_id AS job_code", "md5(string(id)) AS gs"
    )
    return star._replace(
        workforce=fact_df.unionByName(star.workforce, allowMissingColumns=True)
    )


def test_star_join_handles_skew_without_aqe(spark, skewed_star):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        rows_per_task = collect_rows(
            join_star(skewed_star)
            .withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .count()
        )
    assert max(count for _, count in rows_per_task) < 0.25 * sum(
        count for _, count in rows_per_task
    )


def test_aqe_skew_optimization_applies_to_all_star_sql_joins(
    spark, skewed_star, no_broadcasts
):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with settings(spark, small_partition_conf):
        joined_df = spark.sql(
            star_join_sql("{workforce}", "{pay}", "{employees}", "{jobs}"),
            **skewed_star._asdict(),
        )
        joined_df.toArrow()
    assert get_physical_plan(joined_df).count("SortMergeJoin(skew=true)") == 3


def measure_shuffle_skew(spark, action):
    """Run the action and return the largest task's share of rows for each stage reading over 10,000 shuffled rows."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, max_shares = sc.statusTracker(), []
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = sc._jsc.sc().statusStore().taskList(stage, 0, 1000)
        row_counts = [
            tasks.apply(n).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for n in range(tasks.size())
        ]
        if sum(row_counts) > 10_000:
            max_shares.append(max(row_counts) / sum(row_counts))
    return max_shares


@pytest.mark.parametrize("form", ["frames", "sql"])
def test_star_join_handles_skew_present_only_in_pay_or_employees(
    spark, awkward_folder, no_broadcasts, form
):
    star = StarSchema.from_extracts(spark, awkward_folder)

    def generate_table(template_df, num_rows, employee_id_expr):
        keys_df = spark.range(num_rows, numPartitions=24).selectExpr(
            f"{employee_id_expr} AS employee_id", "DATE '2020-01-31' AS snapshot_date"
        )
        return keys_df.unionByName(template_df.limit(0), allowMissingColumns=True)

    star = star._replace(
        workforce=generate_table(star.workforce, 30_000, "id").withColumn(
            "job_code", F.col("employee_id") + 10**6
        ),
        pay=generate_table(star.pay, 90_000, "IF(id % 3 = 0, 0, id)"),
        employees=generate_table(star.employees, 90_000, "IF(id % 3 = 0, 3, id)"),
    )
    sql = star_join_sql("{workforce}", "{pay}", "{employees}", "{jobs}")
    counts = Counter()

    def run_join():
        joined_df = (
            join_star(star) if form == "frames" else spark.sql(sql, **star._asdict())
        )
        counts.update(joined_df.toArrow()["employee_id"].to_pylist())

    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        assert max(measure_shuffle_skew(spark, run_join)) < 0.25
    assert counts == dict.fromkeys(range(30_000), 1) | {0: 30_000, 3: 30_000}


def test_left_join_with_skew_on_either_or_both_sides_matches_plain_join(
    spark, no_broadcasts
):
    left_df = spark.range(1500, numPartitions=6).selectExpr(
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 2 THEN id END AS key"
    )
    right_df = spark.range(1500, numPartitions=5).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN 2 ELSE id END) AS key", "id"
    )
    salted_df = left_join_skewed(left_df, right_df, ["key"])
    plain_df = left_df.join(right_df, "key", "left")
    assert "_row_salt" in get_physical_plan(
        salted_df
    ) and "_match_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(
        salted_df.groupBy("key", "id").count()
    ) == collect_sorted_rows(plain_df.groupBy("key", "id").count())


def test_health_uses_three_scans_and_handles_pay_band_skew_without_materializing(
    spark, sample_folder, no_broadcasts
):
    signals_df = unit_signals(read_workforce(spark, sample_folder))
    assert (
        signals_df._jdf.queryExecution().optimizedPlan().toString().count("Relation ")
        == 3
    )

    employees_df = spark.range(60_000, numPartitions=24).selectExpr(
        "id AS employee_id", "id AS compensation_amount"
    )
    anomalies_df = anomaly_table(
        employees_df.withColumn(
            "pay_band", F.expr("IF(employee_id % 2 = 0, -1, employee_id % 99)")
        )
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        assert max(measure_shuffle_skew(spark, anomalies_df.toArrow)) < 0.25


def test_skewed_partition_is_written_by_multiple_tasks(spark, workspace):
    table = workspace.table("by_unit")
    ids_df = spark.range(60_000, numPartitions=12)
    df = ids_df.selectExpr(
        "md5(string(id)) AS note", "IF(id < 9, 'small', 'hot') AS unit"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        assert (
            write_table(df, table, layout=TableLayout(partition_by=["unit"])) == 60_000
        )
    assert sum("unit=hot" in path for path in spark.table(table).inputFiles()) >= 6


def test_medians_are_exact_when_group_spans_range_partitions(spark):
    rng = random.Random(5)
    groups = {
        "huge": [rng.randrange(3000) for _ in range(5000)],
        "odd": [1, 2, 2, 9, 9],
        "even": [1, 4],
        "one": [7],
    }
    df = frame(
        spark,
        "g string, x int",
        *((name, x) for name, values in groups.items() for x in values),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cumulative_df = with_cumulative_weights(
            df.groupBy("g", "x").count(), ["g"], "x", "count"
        )
        medians = dict(
            collect_rows(cumulative_df.groupBy("g").agg(exact_median("x", "count")))
        )
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_materialized_dataframe_survives_dropped_source_and_cleared_cache(
    spark, workspace
):
    table = workspace.table("source")
    spark.range(5).write.saveAsTable(table)
    checkpoints_before = entries(spark.sparkContext.getCheckpointDir(), "rdd-*")
    materialized = materialize(spark.table(table), total=F.sum("id"))
    spark.sql(f"DROP TABLE {table}")
    spark.catalog.clearCache()
    assert (materialized.frame.count(), materialized.rows, materialized.metrics) == (
        5,
        5,
        {"total": 10},
    )
    assert entries(spark.sparkContext.getCheckpointDir(), "rdd-*") - checkpoints_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(fake_spark)
