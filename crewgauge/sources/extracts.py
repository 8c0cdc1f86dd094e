"""Readers for Parquet extracts, stored as one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewgauge.operators.conform import conform

CURATED = "employee_curated"
CHANGES = "snapshot_changes"
WORKFORCE_FACT = "fact_workforce_snapshot"
PAY_FACT = "fact_compensation_snapshot"
EMPLOYEE_DIM = "dim_employee"
JOB_DIM = "dim_job"
UPLOAD_LINES = "upload_lines"
SEPARATIONS = "separations"


def extract_path(extract_dir: str, name: str) -> str:
    """Return the path of the named extract under ``extract_dir``."""
    return f"{extract_dir}/{name}.parquet"


def read_extract(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read an extract without transforming it."""
    return spark.read.parquet(extract_path(extract_dir, name))


def register_extracts(spark: SparkSession, extract_dir: str, *names: str) -> None:
    """Register each extract as a temporary view of the same name, for use in SQL and job configurations."""
    for name in names:
        read_extract(spark, extract_dir, name).createOrReplaceTempView(name)


def read_workforce(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the curated extract and conform it to the logical workforce schema."""
    return conform(read_extract(spark, extract_dir, CURATED))
