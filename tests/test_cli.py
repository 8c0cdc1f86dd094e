import json

from crewgauge.cli import main
from crewgauge.queries.storage import SNAPSHOT_UPSERT_SQL
from crewgauge.sources.extracts import CURATED, register_extracts
from tests.comparison import assert_matches_sql


def test_run_prints_row_counts(spark, workspace, awkward_folder, tmp_path, capsys):
    register_extracts(spark, awkward_folder, CURATED)
    config_path = tmp_path / "job.toml"
    config_path.write_text(
        f'source.table = "{CURATED}"\noutputs.flight_risk = "{workspace.table("flight")}"'
    )
    assert main(["run", str(config_path)]) == 0
    row_count = spark.table(CURATED).count()
    assert json.loads(capsys.readouterr().out) == {
        "source_row_count": row_count,
        "flight_risk_row_count": row_count,
    }


def test_query_writes_table_and_requires_explicit_overwrite(
    spark, workspace, awkward_folder, capsys
):
    command = [
        "query",
        "pay_band_stats",
        awkward_folder,
        "--table",
        workspace.table("bands"),
    ]
    assert [main(command), main(command), main([*command, "--mode", "overwrite"])] == [
        0,
        2,
        0,
    ]
    assert "already exists" in capsys.readouterr().err


def test_stream_processes_available_data_and_stops(spark, workspace, awkward_folder):
    feed_path = f"{awkward_folder}/snapshot_changes.parquet"
    table = workspace.table("scores")
    assert (
        main(
            [
                "stream",
                "forecasts",
                feed_path,
                table,
                "--checkpoint",
                workspace.path("unused"),
            ]
        )
        == 2
    )
    assert (
        main(
            [
                "stream",
                "risk_scores",
                feed_path,
                table,
                "--checkpoint",
                workspace.path("checkpoint"),
            ]
        )
        == 0
    )
    assert spark.table(table).count() == 300


def test_streams_use_scoring_rules_from_job_config(
    spark, workspace, awkward_folder, tmp_path
):
    config_path = tmp_path / "job.toml"
    threshold_overrides = (
        "use_cases.flight_risk = {high_threshold = -900, medium_threshold = -999}"
    )
    config_path.write_text(
        f'source.table = "unused"\noutputs.schema = "unused"\n{threshold_overrides}'
    )
    for job in ("risk_scores", "current_state"):
        stream_args = [
            f"{awkward_folder}/snapshot_changes.parquet",
            workspace.table(job),
            "--checkpoint",
            workspace.path(job),
        ]
        assert main(["stream", job, *stream_args, "--config", str(config_path)]) == 0
        assert {
            row.flight_risk_band
            for row in spark.newSession().table(workspace.table(job)).collect()
        } == {"High"}


def test_upsert_requires_start_from_to_create_history_table(
    spark, workspace, awkward_folder
):
    register_extracts(spark, awkward_folder, CURATED)
    table = workspace.table("history")
    command = ["upsert", f"{awkward_folder}/snapshot_changes.parquet", table]
    assert [
        main(command),
        main([*command, "--start-from", CURATED]),
        main(command),
    ] == [2, 0, 0]
    assert_matches_sql(
        spark.table(table).drop("snapshot_month"), SNAPSHOT_UPSERT_SQL, awkward_folder
    )


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "workforce_health: One index per unit" in capsys.readouterr().out
