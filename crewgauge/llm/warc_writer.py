"""Write web pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewgauge.llm import files
from crewgauge.llm.batches import split_batches
from crewgauge.llm.corpus import map_batches
from crewgauge.llm.warc_records import LINE_END, VERSION, serialise_record
from crewgauge.operators.joins import join_lookup

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SLICE_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to a new folder, one archive per partition.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by digest: the page with the smallest id is
    written as a response record, and the others as revisit records that refer to it. Each record is a
    separate gzip member, or uncompressed if ``gzip_level`` is ``None``.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Characters that are
    invalid in a header are percent-encoded. Null ids rank last when choosing the response. Duplicate rows
    produce duplicate records. Other columns are ignored, and empty input produces an empty folder.
    """
    uri = files.create_output_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = (
        hashed_pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    records = join_lookup(hashed_pages, duplicate_digests, ["digest"]).select(
        "page_id",
        "url",
        "size",
        "digest",
        _record_id(F.col("page_id")).alias("record_id"),
        F.when(is_revisit, _record_id(F.col("first_id"))).alias("refers_to"),
        F.when(is_revisit, b"").otherwise(F.col("payload")).alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        archive_path = f"{uri}/part-{TaskContext.get().partitionId():06}.warc{'' if gzip_level is None else '.gz'}"
        with files.publish(archive_path) as stream:
            for batch in split_batches(
                chain([first_batch], batches), "payload", _SLICE_BYTES
            ):
                stream.write(
                    b"".join(
                        _record(row, warc_date, gzip_level) for row in batch.to_pylist()
                    )
                )
        yield pa.record_batch({"archive": [archive_path]})

    map_batches(records, write_partition, "archive string").write.format("noop").mode(
        "append"
    ).save()


def _record_id(page_id: Column) -> Column:
    """Derive a deterministic UUID from the page id and payload digest, so a revisit can reference its response."""
    hex_digest = F.sha2(F.concat_ws(":", page_id, "digest"), 256)
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _record(row: dict, warc_date: str, gzip_level: int | None) -> bytes:
    block = _HTTP_HEAD % row["size"] + row["payload"]
    headers = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=string.punctuation),
        PAGE_ID_FIELD: row["page_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return serialise_record(LINE_END.join(lines).encode(), block, gzip_level)
