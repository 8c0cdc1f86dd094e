"""Utilities for reading and writing binary files on shared storage from Spark tasks.

Spark resolves and lists the paths. Tasks open them through PyArrow, which supports mounted file systems,
HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import posixpath
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from crewgauge.errors import WriteRefused


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. A non-empty folder is left intact and raises ``WriteRefused``."""
    path, filesystem = _hadoop_path(spark, folder)
    if filesystem.exists(path) and len(filesystem.listStatus(path)):
        raise WriteRefused(f"{folder} is not empty.")
    filesystem.mkdirs(path)
    return resolve_folder_uri(spark, folder)


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, resolved against the session's default file system."""
    path, filesystem = _hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toUri().toASCIIString().rstrip("/")


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``uri`` and ``length`` of non-empty files matching a glob pattern, without reading their contents."""
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return listing.selectExpr("_metadata.file_path AS uri", "length")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so failed or retried tasks leave no partial file at ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe=string.punctuation)}"
    )


def _hadoop_path(spark: SparkSession, folder: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
