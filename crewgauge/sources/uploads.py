"""Read workforce fact CSV uploads, validating each line separately so that a bad line does not affect the others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crewgauge.errors import InvalidHeaderError
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize
from crewgauge.schema import DATE, EMPLOYEE_ID
from crewgauge.sources.star import JOB_CODE, RAW_FACT_COLUMNS

LOADED, EXPIRED = "loaded", "expired"
MALFORMED, BAD_ID, BAD_DATE = FAULTS = ("malformed", "bad_id", "bad_date")

# All fields are initially read as strings. Measures remain strings to match the fact table.
UPLOAD_SCHEMA = StructType(
    [StructField(name, StringType()) for name in RAW_FACT_COLUMNS]
)

# Match an RFC 4180 record with the expected number of fields. Spark's CSV reader accepts stray quotes, so the
# format is validated separately. Possessive quantifiers keep matching time linear in the line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(UPLOAD_SCHEMA) - 1}}}\z"
)
_CSV_DIALECT = {"quote": '"', "escape": '"'}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in parallel splits. Lines are numbered within each split and then offset by the
    line count of the preceding splits, so no file has to be processed by a single task.
    """
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(lines_df).frame
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets_df = splits_df.select(
        "file_name", "split", (last_line_no - F.col("last")).alias("shift")
    )
    line_no = F.col("position") + F.col("shift")
    return join_lookup(lines_df, offsets_df, ["file_name", "split"]).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def validate_headers(lines_df: DataFrame) -> None:
    """Raise ``InvalidHeaderError`` unless every file's header matches the fact columns (case-insensitive)."""
    normalized_header = F.lower(F.regexp_replace("line_text", '["\ufeff ]', ""))
    invalid_header = lines_df.filter(
        (F.col("line_no") == 1) & (normalized_header != ",".join(RAW_FACT_COLUMNS))
    ).first()
    if invalid_header:
        raise InvalidHeaderError(
            f"{invalid_header.file_name} must begin with the header {','.join(RAW_FACT_COLUMNS)}"
        )


def parse_lines(lines_df: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Parse non-header lines, adding a ``status`` and the fact columns, which are null unless it is ``loaded``.

    Lines dated before ``cutoff_date`` are ``expired``. Values are not trimmed, and empty fields become null. An
    unparseable job code becomes null; an unparseable ID or date marks the line as invalid.
    """
    text = F.col("line_text")
    record = F.when(
        text.rlike(_RECORD_PATTERN),
        F.from_csv(text, UPLOAD_SCHEMA.simpleString(), _CSV_DIALECT),
    )
    parsed_df = lines_df.filter(F.col("line_no") != 1).withColumn("_record", record)
    fields = F.col("_record")
    typed_cols = {
        EMPLOYEE_ID: _parse_unsigned_int(fields[EMPLOYEE_ID]),
        DATE: _parse_iso_date(fields[DATE]),
        JOB_CODE: _parse_unsigned_int(fields[JOB_CODE]),
    }
    status = (
        F.when(fields.isNull(), MALFORMED)
        .when(F.isnull(EMPLOYEE_ID), BAD_ID)
        .when(F.isnull(DATE), BAD_DATE)
        .when(F.col(DATE) < cutoff_date, EXPIRED)
        .otherwise(LOADED)
    )
    is_loaded = F.col("status") == LOADED
    fact_cols = [
        F.when(is_loaded, F.col(name) if name in typed_cols else fields[name]).alias(
            name
        )
        for name in RAW_FACT_COLUMNS
    ]
    return (
        parsed_df.withColumns(typed_cols)
        .withColumn("status", status)
        .select(*lines_df.columns, "status", *fact_cols)
    )


def _parse_unsigned_int(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def _parse_iso_date(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
