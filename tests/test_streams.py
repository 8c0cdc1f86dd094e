"""Tests that streaming jobs produce the same table regardless of batch boundaries or where they are interrupted."""

from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from crewgauge import WriteRefused
from crewgauge.queries import streams
from crewgauge.streaming import batches
from crewgauge.streaming.batches import BUCKET, append_unseen, write_batch
from crewgauge.streaming.feed import run_available_now, read_feed
from crewgauge.streaming.scores import score_changes, track_current_state
from tests.awkward import CURATED_SCHEMA, FEED_SCHEMA, generate_edge_case_extracts
from tests.builders import day, fail, frame, collect_sorted_rows, write_extracts
from tests.comparison import assert_matches_sql

STREAMING_JOBS = [name for name in vars(streams) if name.startswith("stream_")]


def crash_before_commit(patch):
    """Make the next micro-batch fail after finishing its writes, so it is not committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        return original_foreach_batch(writer, lambda *args: fail(process_batch(*args)))

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_out_of_order_batches_crash_and_restarts(
    spark, workspace, tmp_path, monkeypatch, name
):
    extracts = generate_edge_case_extracts(seed=1)
    feed = extracts["snapshot_changes"]
    folder = write_extracts(tmp_path, extracts | {"snapshot_changes": feed[:150]})
    job = getattr(streams, name)
    sql = getattr(streams, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, folder, workspace), sql, folder)

    pq.write_table(
        feed[150:320], tmp_path / "snapshot_changes.parquet" / "second.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        crash_before_commit(patch)
        job(spark, folder, workspace)

    pq.write_table(feed[300:], tmp_path / "snapshot_changes.parquet" / "third.parquet")
    assert_matches_sql(job(spark, folder, workspace), sql, folder)


def test_correction_retracts_previous_values_without_precision_loss(
    spark, workspace, tmp_path
):
    def build_snapshot(employee_id, headcount, **fields):
        return {
            "employee_id": employee_id,
            "snapshot_date": day("2026-01-31"),
            "headcount": Decimal(headcount),
            **fields,
        }

    history = [*[build_snapshot(1, "8.04")] * 5, build_snapshot(2, "9.70")]
    changes = [
        build_snapshot(employee_id, "8.06", change_id=employee_id)
        for employee_id in (1, 3, 4, 5, 6)
    ]
    tables = {
        "employee_curated": (history, CURATED_SCHEMA),
        "snapshot_changes": (changes, FEED_SCHEMA),
    }
    folder = write_extracts(
        tmp_path, {name: pa.Table.from_pylist(*table) for name, table in tables.items()}
    )
    forecasts_df = streams.stream_monthly_forecasts(spark, folder, workspace)
    assert collect_sorted_rows(
        forecasts_df, "actual_headcount", "forecast_headcount"
    ) == [(50, 51)]


def test_replayed_batch_overwrites_only_its_own_rows(spark, workspace):
    table = workspace.table("log")
    for num_rows, batch_id in ((1, 0), (5, 1), (2, 1)):
        write_batch(spark.range(num_rows), table, batch_id)
    assert collect_sorted_rows(spark.table(table)) == [(0, 0), (0, 1), (1, 1)]


def test_new_checkpoint_cannot_overwrite_batches_from_old_checkpoint(
    spark, workspace, awkward_folder
):
    feed_df = read_feed(spark, f"{awkward_folder}/snapshot_changes.parquet")
    table = workspace.table("scores")
    run_available_now(score_changes(feed_df, table), workspace.path("old"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_available_now(
            score_changes(feed_df.filter("change_id = 1"), table), workspace.path("new")
        )
    assert spark.table(table).count() == 300


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_processes_multiple_batches_in_single_run(
    spark, awkward_folder, monkeypatch, name
):
    monkeypatch.setattr(streams, "read_feed", partial(read_feed, files_per_batch=1))
    job = getattr(streams, name)
    sql = getattr(streams, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, awkward_folder), sql, awkward_folder)


@pytest.mark.parametrize("name", ["current_state", "risk_alerts"])
def test_small_batch_rewrites_only_affected_buckets(spark, workspace, tmp_path, name):
    def build_changes(first_id, num_employees, date, top_performer):
        fields = {"top_performer_flag": top_performer, "snapshot_date": day(date)}
        return [
            {"change_id": first_id + i, "employee_id": i, **fields}
            for i in range(num_employees)
        ]

    rising_risk_changes = build_changes(
        0, 200, "2026-01-31", top_performer=0
    ) + build_changes(1000, 200, "2026-02-28", top_performer=1)
    folder = write_extracts(
        tmp_path,
        {"snapshot_changes": pa.Table.from_pylist(rising_risk_changes, FEED_SCHEMA)},
    )
    job = getattr(streams, f"stream_{name}")
    files_before = set(job(spark, folder, workspace).inputFiles())

    corrections = pa.Table.from_pylist(
        build_changes(2000, 2, "2026-02-28", top_performer=0), FEED_SCHEMA
    )
    pq.write_table(corrections, tmp_path / "snapshot_changes.parquet" / "late.parquet")
    result_df = job(spark, folder, workspace)
    assert_matches_sql(
        result_df, getattr(streams, f"STREAM_{name.upper()}_SQL"), folder
    )
    rewritten_buckets = {
        path.partition(BUCKET)[2].partition("/")[0]
        for path in files_before ^ set(result_df.inputFiles())
    }
    assert len(files_before) == 16 and 1 <= len(rewritten_buckets) <= 2


def test_changing_bucket_count_is_rejected(spark, workspace, awkward_folder):
    feed_df = read_feed(spark, f"{awkward_folder}/snapshot_changes.parquet")
    track_current_state(feed_df, workspace.table("state"), buckets=4)
    with pytest.raises(WriteRefused, match="has 4 buckets"):
        track_current_state(feed_df, workspace.table("state"), buckets=8)


def test_deduplication_materializes_only_redelivered_ids(spark, workspace, monkeypatch):
    table = workspace.table("scores")
    checkpoints = []
    materialize = batches.materialize
    append_unseen(spark.range(5000).toDF("change_id"), 0, table)
    monkeypatch.setattr(
        batches,
        "materialize",
        lambda df: checkpoints.append(materialize(df)) or checkpoints[-1],
    )
    append_unseen(frame(spark, "change_id bigint", (3,), (9000,)), 1, table)
    assert spark.table(table).count() == 5001
    assert max(checkpoint.rows for checkpoint in checkpoints) <= 2
