"""Check that corpus jobs return the same results when simulated worker failures repeatedly drop shuffle outputs."""

import threading
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq

from crewgauge.concurrency import run_concurrently
from crewgauge.llm import queries
from crewgauge.queries import discover_queries
from tests.builders import collect_sorted_rows, write_extracts


@contextmanager
def losing_shuffles(spark):
    """Repeatedly report the only host as removed, backing off exponentially so that every job can finish."""
    spark_context = spark._jsc.sc()
    stop_event = threading.Event()
    host = spark_context.env().blockManager().blockManagerId().host()

    def inject_worker_failures():
        delay_seconds = 1.0
        while not stop_event.wait(delay_seconds):
            spark_context.dagScheduler().workerRemoved("worker", host, "made to fail")
            delay_seconds *= 1.1

    injector_thread = threading.Thread(target=inject_worker_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def has_retried_stage(tracker, job_id):
    stages = (
        map(tracker.getStageInfo, job_info.stageIds)
        if (job_info := tracker.getJobInfo(job_id))
        else []
    )
    return any(stage and stage.currentAttemptId for stage in stages)


def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_folder, tmp_path
):
    tables = {
        name: pq.read_table(f"{sample_folder}/{name}.parquet")
        for name in (queries.DOCUMENTS, queries.PAGES)
    }
    folder = write_extracts(tmp_path, tables)
    tracker = spark.sparkContext.statusTracker()

    def run_query(query):
        return collect_sorted_rows(query(spark, folder))

    runners = {
        name: partial(run_query, query)
        for name, query in discover_queries(queries).items()
    }
    baseline = run_concurrently(spark, runners)
    baseline_job_ids = set(tracker.getJobIdsForGroup())
    with losing_shuffles(spark):
        recovered = run_concurrently(spark, runners)
    assert [name for name in runners if recovered[name] != baseline[name]] == []
    assert any(
        has_retried_stage(tracker, job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - baseline_job_ids
    )
