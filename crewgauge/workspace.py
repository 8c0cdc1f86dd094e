"""Manage locations for job checkpoints and working tables on shared storage accessible to every executor."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crewgauge.errors import ConfigError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CHECKPOINT_DIR_LOCK = threading.Lock()


def has_shared_folder(spark: SparkSession) -> bool:
    """Return whether the session has a shared directory configured, or runs in local mode and does not need one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    return bool(configured_dir) or sc.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``, made ready for ``checkpoint()``.

    Only a local session that names none gets a temporary folder instead.
    """
    if not has_shared_folder(spark):
        raise ConfigError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    with _CHECKPOINT_DIR_LOCK:
        active_dir = spark.sparkContext.getCheckpointDir()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or active_dir
            or tempfile.mkdtemp(prefix="crewgauge-")
        )
        if not active_dir:
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path under the shared directory and delete it on exit."""
    scratch_dir = f"{ensure_checkpoint_dir(spark)}/crewgauge_scratch_{uuid.uuid4().hex}"
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_copy(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of an expensive DataFrame, valid only inside the ``with`` block.

    Unlike a cache, it uses no executor memory or disk and survives executor loss. Reads also benefit
    from column pruning.
    """
    with scratch_folder(frame.sparkSession) as scratch_dir:
        frame.write.parquet(scratch_dir)
        yield frame.sparkSession.read.schema(frame.schema).parquet(scratch_dir)


@dataclass(frozen=True)
class Workspace:
    """A catalog schema for tables and a directory for streaming checkpoints and models."""

    schema: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, purpose: str) -> Workspace:
        """Create an empty workspace in the shared directory."""
        name = f"crewgauge_{purpose}_{uuid.uuid4().hex[:12]}"
        workspace = cls(schema=name, folder=f"{ensure_checkpoint_dir(spark)}/{name}")
        spark.sql(
            f"CREATE SCHEMA {name} LOCATION {{location}}",
            location=workspace.path("tables"),
        )
        return workspace

    def table(self, name: str) -> str:
        """Return the schema-qualified name of a workspace table."""
        return f"{self.schema}.{name}"

    def path(self, name: str) -> str:
        """Return the path of a workspace subdirectory."""
        return f"{self.folder}/{name}"
