"""SparkSession setup for the CLI. Library code uses the session provided by the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    # Delete checkpoints once no DataFrame references them, so long-running streams don't accumulate them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "crewgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. The master and catalog come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULTS | dict(settings or {}))
        .getOrCreate()
    )
