"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException, SparkRuntimeException

from crewgauge.config import PROFILES, JobConfig, load_config, load_profile
from crewgauge.errors import (
    ConfigError,
    InputRejected,
    InvalidHeaderError,
    WriteRefused,
)
from crewgauge.models.boosted import AttritionModel
from crewgauge.operators.conform import conform
from crewgauge.operators.snapshots import HISTORY_DAYS
from crewgauge.plans.analytics import run_job
from crewgauge.plans.history import apply_changes, init_history_table
from crewgauge.plans.staging import load_upload, stage_star
from crewgauge.plans.star import run_star_job
from crewgauge.plans.views import define_views
from crewgauge.queries import all_queries
from crewgauge.rules import DEFAULT_RULES
from crewgauge.session import build_session
from crewgauge.sinks.tables import WRITE_MODES, create_schemas, write_table
from crewgauge.sources.star import StarSchema
from crewgauge.sources.uploads import validate_headers, read_lines
from crewgauge.streaming import scores, totals
from crewgauge.streaming.feed import run_available_now, read_feed

STREAMS = {
    "risk_scores": scores.score_changes,
    "pay_anomalies": scores.flag_pay,
    "current_state": scores.track_current_state,
    "risk_alerts": scores.alert_on_rising_risk,
    "forecasts": totals.maintain_forecasts,
    "extract_monitor": totals.monitor_extracts,
    "leave_probabilities": scores.predict_leaving,
}

# Streams that take a single section of the job's rules instead of the full set.
_STREAM_RULE_SECTIONS = {
    "pay_anomalies": "pay",
    "current_state": "flight",
    "risk_alerts": "flight",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Print the error and return exit code 2 if the config, source or write is rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crewgauge").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        ConfigError,
        InputRejected,
        InvalidHeaderError,
        WriteRefused,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"crewgauge: {error}", file=sys.stderr)
        return 2
    except SparkRuntimeException as error:
        if error.getCondition() == "LOCATION_ALREADY_EXISTS":
            error.add_note(
                "Without a metastore, Spark forgets its tables between runs but keeps their folders."
            )
        raise
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crewgauge", description="Workforce analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run)
    views_parser = add_command("views", _views)
    for job_parser in (run_parser, views_parser):
        job_parser.add_argument(
            "config",
            help=f"a TOML, JSON or YAML file, or a profile: {', '.join(PROFILES)}",
        )
    run_parser.add_argument(
        "--run-id",
        help="the failed attempt's id keeps the retry of an append from doubling rows",
    )
    run_parser.add_argument(
        "--keep-star",
        metavar="SCHEMA",
        help="also store the star's joins and their audit there",
    )

    stage_parser = add_command("stage", _run_stage)
    upload_parser = add_command("upload", _run_upload)
    upload_parser.add_argument(
        "--load-id", help="the same id on a retry keeps lines from being stored twice"
    )
    for load_parser, input_kind in (
        (stage_parser, "Parquet extracts"),
        (upload_parser, "CSV files"),
    ):
        load_parser.add_argument("folder", help=f"where the {input_kind} are")
        load_parser.add_argument("schema", help="the schema to write to")
        load_parser.add_argument(
            "--as-of",
            type=dt.date.fromisoformat,
            help="the end of the history window (default: today)",
        )
        load_parser.add_argument(
            "--days",
            type=int,
            default=HISTORY_DAYS,
            help="its length (default: %(default)s)",
        )

    upsert_parser = add_command("upsert", _run_upsert)
    upsert_parser.add_argument("changes", help="the path of Parquet files of changes")
    upsert_parser.add_argument("table", help="the stored history")
    upsert_parser.add_argument(
        "--start-from",
        help="the curated table to start the history from, if there is none yet",
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "feed", help="the folder in which the feed's Parquet files land"
    )
    stream_parser.add_argument("table", help="the table to keep current")
    stream_parser.add_argument(
        "--checkpoint", required=True, help="a shared folder; keep it to resume"
    )
    stream_parser.add_argument(
        "--history", help="the curated table, for pay_anomalies and forecasts"
    )
    stream_parser.add_argument(
        "--model", help="the folder of a saved model, for leave_probabilities"
    )
    stream_parser.add_argument(
        "--config",
        help="a job's file or profile, whose rules replace the standard ones",
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        default=scores.NUM_BUCKETS,
        help="for current_state and risk_alerts",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("folder", help="where the Parquet extracts are")
    query_parser.add_argument(
        "--table", help="store the result here instead of showing its first rows"
    )
    query_parser.add_argument(
        "--mode",
        choices=WRITE_MODES,
        default="error",
        help="how to write it (default: %(default)s)",
    )

    add_command("list", _list_queries)
    return parser


def _load_job_config(profile_or_path: str) -> JobConfig:
    return (load_profile if profile_or_path in PROFILES else load_config)(
        profile_or_path
    )


def _run(options: argparse.Namespace) -> None:
    """Write the analytics tables and print the row counts."""
    config = _load_job_config(options.config)
    job_fn = (
        partial(run_star_job, schema=options.keep_star)
        if options.keep_star
        else run_job
    )
    print(
        json.dumps(
            job_fn(build_session(config.app_name), config, run_id=options.run_id)
        )
    )


def _views(options: argparse.Namespace) -> None:
    """Define the analytics as views instead of writing them as tables."""
    config = _load_job_config(options.config)
    define_views(build_session(config.app_name), config)
    print(*config.outputs.values(), sep="\n")


def _run_stage(options: argparse.Namespace) -> None:
    """Stage the two facts and two dimensions as tables."""
    star = StarSchema.from_extracts(build_session(), options.folder)
    print(
        *stage_star(star, options.schema, options.as_of, options.days).values(),
        sep="\n",
    )


def _run_upload(options: argparse.Namespace) -> None:
    """Append CSV files to the workforce fact, quarantining bad lines."""
    lines_df = read_lines(build_session(), options.folder)
    validate_headers(lines_df)
    result_df = load_upload(
        lines_df, options.schema, options.as_of, options.days, options.load_id
    )
    print(
        json.dumps(dict(result_df.groupBy("status").count().collect()), sort_keys=True)
    )


def _run_upsert(options: argparse.Namespace) -> None:
    """Upsert a batch of changes into the snapshot history table."""
    spark = build_session()
    if not spark.catalog.tableExists(options.table):
        if not options.start_from:
            raise ConfigError(
                f"There is no history {options.table} yet; name its first contents with --start-from."
            )
        create_schemas(spark, [options.table])
        init_history_table(spark.table(options.start_from), options.table)
    print(
        json.dumps(
            {"keys": apply_changes(spark.read.parquet(options.changes), options.table)}
        )
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Bring a table up to date with the change feed, then stop."""
    job_fn = STREAMS[options.job]
    job_params = inspect.signature(job_fn).parameters
    for name in ("history", "model"):
        if name in job_params and not getattr(options, name):
            raise ConfigError(f"The stream {options.job} needs --{name}.")
    config = _load_job_config(options.config) if options.config else None
    rules = config.rules if config else DEFAULT_RULES
    spark = build_session()
    create_schemas(spark, [options.table])
    arg_factories = {
        "rules": lambda: (
            getattr(rules, _STREAM_RULE_SECTIONS[options.job])
            if options.job in _STREAM_RULE_SECTIONS
            else rules
        ),
        "history": lambda: conform(
            spark.table(options.history), config and config.column_mappings
        ),
        "model": lambda: AttritionModel.load(spark, options.model),
        "buckets": lambda: options.buckets,
    }
    job_kwargs = {
        name: factory() for name, factory in arg_factories.items() if name in job_params
    }
    run_available_now(
        job_fn(read_feed(spark, options.feed), table=options.table, **job_kwargs),
        options.checkpoint,
    )


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of extracts."""
    spark = build_session()
    result_df = all_queries()[options.name](spark, options.folder)
    if options.table:
        create_schemas(spark, [options.table])
        print(json.dumps({"rows": write_table(result_df, options.table, options.mode)}))
    else:
        result_df.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")
