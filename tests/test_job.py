"""End-to-end tests for the analytics job: column naming, validation, retries and audit logging."""

from dataclasses import replace

import pytest

from crewgauge import (
    ConfigError,
    InputRejected,
    JobConfig,
    WriteRefused,
    conform,
    define_views,
    plan_outputs,
    run_job,
)
from crewgauge.errors import OutputMismatchError
from crewgauge.operators import pay
from crewgauge.plans import analytics
from crewgauge.plans.analytics import read_outputs
from crewgauge.schema import BUSINESS_NAMES
from crewgauge.sinks.tables import write_table
from crewgauge.sources.extracts import CURATED, read_extract
from crewgauge.workspace import ensure_checkpoint_dir
from tests.builders import (
    InjectedFailure,
    day,
    entries,
    fail,
    frame,
    collect_rows,
    collect_sorted_rows,
)
from tests.comparison import assert_same_table

SNAPSHOT_SCHEMA = (
    "employee_id int, snapshot_date date, tenure_months int, business_unit string"
)
ROWS = [
    (1, day("2026-01-31"), 100, "East"),
    (1, day("2026-02-28"), 200, "East"),
    (None, day("2026-02-28"), 5, "East"),
]
SIZES = [3, 2, 3, 3, 2, 3, 1]


@pytest.fixture
def configure(spark, workspace):
    frame(spark, SNAPSHOT_SCHEMA, *ROWS).createOrReplaceTempView("people")
    base_config = {
        "source": {"table": "people"},
        "outputs": {"schema": workspace.schema},
    }
    return lambda **overrides: JobConfig.from_mapping(base_config | overrides)


def sizes(spark, config):
    return [df.count() for df in read_outputs(spark, config).values()]


def test_output_tables_preserve_source_column_names(spark, configure):
    config = configure(
        naming="business_names", carry=["snapshot_date"], partition_by=["business_unit"]
    )
    counts = run_job(
        spark, config, prepare=lambda df: df.withColumnsRenamed(BUSINESS_NAMES)
    )
    tables = read_outputs(spark, config)
    assert list(counts.values()) == [3, *SIZES]
    assert tables["internal_mobility"].columns == [
        "Employee Id",
        "Event Date",
        "Current Role",
        "Tenure Months",
        "Performance Rating",
        "recommended_role",
        "mobility_confidence",
        "Business Unit",
    ]
    assert tables["workforce_health"].columns[:2] == [
        "Business Unit",
        "workforce_health_score",
    ]


def test_use_cases_support_custom_logical_columns(spark, configure):
    forecasts = dict.fromkeys(
        ("workforce_demand", "dei_forecast"), {"date_col": "event_date"}
    )
    config = configure(
        source={
            "sql_query": "SELECT employee_id, snapshot_date AS taken, tenure_months AS service FROM people"
        },
        column_mappings={"event_date": "taken", "loyalty": "service"},
        use_cases={
            "attrition": {"features": ["loyalty"], "weights": [0.1]},
            **forecasts,
        },
    )
    scratch_before = entries(ensure_checkpoint_dir(spark), "crewgauge_scratch_*")
    run_job(spark, config)
    attrition_df = spark.table(config.outputs["attrition"])
    assert collect_sorted_rows(attrition_df, "service", "risk_60_days") == [
        (5, 0.5),
        (100, 10),
        (200, 20),
    ]
    assert (
        entries(ensure_checkpoint_dir(spark), "crewgauge_scratch_*") <= scratch_before
    )


def test_rejected_source_reports_all_errors_and_writes_no_output(spark, configure):
    config = configure(
        required_columns=["pay_band", "Tenure_Months", "headcount"],
        reject_null_ids=True,
    )
    with pytest.raises(InputRejected) as exc_info:
        run_job(spark, config)
    assert (exc_info.value.missing_columns, exc_info.value.null_id_rows) == (
        ["headcount", "pay_band"],
        1,
    )
    assert not any(map(spark.catalog.tableExists, config.outputs.values()))
    assert collect_rows(spark.table(config.audit_table), "status", "row_counts") == [
        ("failed", {})
    ]


@pytest.mark.parametrize(("mode", "copies"), [("overwrite", 1), ("append", 2)])
def test_retry_after_partial_failure_is_idempotent(spark, configure, mode, copies):
    config = configure(write_mode=mode)
    run_job(spark, config, run_id="first")
    with pytest.raises(InjectedFailure):
        serial_config = replace(config, parallel_writes=1)
        run_job(
            spark,
            serial_config,
            run_id="second",
            on_written=lambda name: name == "flight_risk" and fail(),
        )
    counts = run_job(spark, config, run_id="second")

    assert list(counts.values()) == [3, *SIZES]
    assert sizes(spark, config) == [copies * size for size in SIZES]
    audit_df = (
        spark.table(config.audit_table)
        .orderBy("started_at")
        .selectExpr("run_id", "status", "size(row_counts)")
    )
    assert collect_rows(audit_df) == [
        ("first", "finished", 8),
        ("second", "failed", 3),
        ("second", "finished", 8),
    ]


def test_change_feed_with_business_names_is_deduplicated_and_upserted(
    spark, configure, workspace
):
    overrides = {
        "naming": "business_names",
        "outputs": {"attrition": workspace.table("attrition")},
        "write_mode": "merge",
        "merge_keys": ["employee_id"],
    }
    spark.table("people").withColumnsRenamed(BUSINESS_NAMES).createOrReplaceTempView(
        "people"
    )
    with pytest.raises(WriteRefused, match="null or repeated"):
        run_job(spark, configure(**overrides))
    with pytest.raises(InputRejected):
        run_job(
            spark,
            configure(**overrides, latest_by=["snapshot_date"], reject_null_ids=True),
        )
    run_job(spark, configure(**overrides, latest_by=["snapshot_date"]))
    assert collect_rows(
        spark.table(workspace.table("attrition")), "Employee Id", "Tenure Months"
    ) == [(1, 200)]


def test_audit_write_failure_does_not_mask_original_error(spark, configure):
    config = configure(required_columns=["pay_band"])
    spark.range(1).write.saveAsTable(config.audit_table)
    with pytest.raises(InputRejected):
        run_job(spark, config)


def test_ignore_and_error_modes_leave_existing_table_unchanged(
    spark, configure, workspace
):
    outputs = {"demand_forecast": workspace.table("demand")}
    spark.range(9).write.saveAsTable(workspace.table("demand"))
    counts = run_job(
        spark,
        configure(outputs=outputs, write_mode="ignore", tracking={"enabled": False}),
    )
    assert counts == {"source_row_count": 3, "demand_forecast_row_count": 2}
    assert not spark.catalog.tableExists(workspace.table("run_audit"))
    with pytest.raises(WriteRefused):
        run_job(spark, configure(outputs=outputs, write_mode="error"))
    assert spark.table(workspace.table("demand")).count() == 9


def test_verification_detects_missing_rows(spark, configure, workspace):
    table = workspace.table("attrition")
    config = configure(outputs={"attrition": table}, verify_outputs=True)
    with pytest.raises(OutputMismatchError, match="holds 0 rows after 3"):
        run_job(
            spark, config, on_written=lambda _: spark.sql(f"TRUNCATE TABLE {table}")
        )


def test_append_can_be_retried_with_run_id_from_audit_table(spark, configure):
    config = configure(write_mode="append", verify_outputs=True)
    with pytest.raises(InjectedFailure):
        run_job(
            spark,
            replace(config, parallel_writes=1),
            on_written=lambda name: name == "flight_risk" and fail(),
        )
    run_job(spark, config, run_id=spark.table(config.audit_table).first().run_id)
    assert sizes(spark, config) == SIZES


def test_verification_detects_extra_rows_after_append(spark, configure, workspace):
    table = workspace.table("attrition")
    config = configure(
        outputs={"attrition": table}, write_mode="append", verify_outputs=True
    )
    run_job(spark, config)
    with pytest.raises(
        OutputMismatchError, match="holds 7 rows after 3 were written on top of 3"
    ):
        run_job(
            spark,
            config,
            on_written=lambda _: spark.sql(
                f"INSERT INTO {table} SELECT * FROM {table} LIMIT 1"
            ),
        )


def test_source_row_count_includes_superseded_and_null_key_rows(
    spark, configure, workspace
):
    merge_options = {
        "write_mode": "merge",
        "merge_keys": ["employee_id"],
        "latest_by": ["snapshot_date"],
    }
    counts = run_job(
        spark,
        configure(outputs={"attrition": workspace.table("attrition")}, **merge_options),
    )
    assert counts == {"source_row_count": 3, "attrition_row_count": 1}


@pytest.mark.parametrize(
    ("view", "copies"),
    [("SELECT DISTINCT * FROM people", 1), ("SELECT * FROM people", 0)],
)
def test_source_view_is_materialized_once_unless_plain_scan(
    spark, configure, workspace, monkeypatch, view, copies
):
    spark.sql(view).createOrReplaceTempView("derived")
    copied_dfs = []
    scratch_copy = analytics.scratch_copy
    monkeypatch.setattr(
        analytics, "scratch_copy", lambda df: copied_dfs.append(df) or scratch_copy(df)
    )
    run_job(
        spark,
        configure(
            source={"table": "derived"},
            outputs={"attrition": workspace.table("attrition")},
        ),
    )
    assert len(copied_dfs) == copies


def test_misspelled_column_mapping_is_rejected(configure):
    with pytest.raises(ConfigError, match="engagment_score"):
        configure(column_mappings={"engagment_score": "mood"})


def test_outputs_are_lazy_and_unchanged_without_shared_storage(
    spark, awkward_folder, monkeypatch
):
    source_df = conform(read_extract(spark, awkward_folder, CURATED))
    expected = {
        name: build().toArrow() for name, build in plan_outputs(source_df).items()
    }
    for module in (analytics, pay):
        monkeypatch.setattr(module, "has_shared_folder", lambda _: False)
    jobs_before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    lazy_dfs = [
        build()
        for build in plan_outputs(
            source_df.filter("raise_error(pay_band) IS NULL")
        ).values()
    ]
    assert (
        len(lazy_dfs) == 7
        and set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= jobs_before
    )
    for name, build in plan_outputs(source_df).items():
        assert_same_table(build().toArrow(), expected[name])


@pytest.mark.parametrize(
    "health", [{}, {"attribution": "snapshot", "forecast": "latest"}]
)
def test_views_reflect_source_updates_and_match_job_outputs(
    spark, configure, workspace, awkward_folder, health
):
    source = workspace.table("source")
    source_df = read_extract(spark, awkward_folder, CURATED).withColumnsRenamed(
        BUSINESS_NAMES
    )
    use_cases = {
        "workforce_health_score": health,
        "attrition": {"features": ["tenure_months"], "weights": [0.35]},
    }
    overrides = {
        "source": {"table": source},
        "naming": "business_names",
        "carry": ["snapshot_month"],
        "use_cases": use_cases,
    }
    job_config = configure(**overrides)
    view_config = configure(
        **overrides, outputs={"schema": f"{workspace.schema}_views"}
    )

    write_table(source_df.limit(0), source)
    define_views(spark, view_config)
    assert sizes(spark, view_config) == [0] * 7
    for _ in range(2):
        write_table(source_df, source, "append")
    run_job(spark, job_config)
    for view_df, table_df in zip(
        read_outputs(spark, view_config).values(),
        read_outputs(spark, job_config).values(),
    ):
        assert_same_table(view_df.toArrow(), table_df.toArrow())
