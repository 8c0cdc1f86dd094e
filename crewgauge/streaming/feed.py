"""Read the change feed as a stream and run streaming jobs on the available data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

# Each change is a full snapshot row. Rows with the same change_id are exact duplicates.
FEED_SCHEMA = """
    change_id bigint,
    extracted_at timestamp,
    employee_id bigint,
    snapshot_date date,
    tenure_months int,
    salary_change_pct decimal(5,1),
    promotion_count_12m int,
    performance_rating decimal(2,1),
    manager_changes_12m int,
    internal_moves_12m int,
    absence_days_90d decimal(4,1),
    engagement_score decimal(4,1),
    location string,
    job_family string,
    top_performer_flag int,
    critical_role_flag int,
    leadership_pipeline_flag int,
    current_role string,
    headcount decimal(3,2),
    diversity_ratio decimal(5,4),
    compensation_amount decimal(12,2),
    pay_band string,
    business_unit string,
    hiring_velocity_score decimal(4,1)
"""


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Read a Parquet landing directory or a single file as a stream. A backlog is split across micro-batches."""
    # The file stream source only accepts a single file when its path is a glob pattern.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all files that are new since the last checkpoint, then stop. Call again after each delivery."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
