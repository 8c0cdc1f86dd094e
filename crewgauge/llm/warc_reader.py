"""Read WARC archives in parallel splits, without mistaking payload content for a record.

A task that starts mid-archive cannot distinguish a real record from one embedded in a payload. Tasks therefore
only emit candidates, each with the offset of its successor. The real records are those on the successor chain
from the start of the file. Pointer jumping finds them in a logarithmic number of steps: first within each
split, to find where each candidate's chain exits it, and then across splits using joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.errors import ConfigError
from crewgauge.llm import files
from crewgauge.llm.corpus import salted_lookup_join, map_batches
from crewgauge.llm.warc_records import Split, extract_payload
from crewgauge.operators.lineage import materialize
from crewgauge.operators.skew import shuffle_partitions

_RECORD_SCHEMA = pa.schema(
    [("uri", pa.string()), ("offset", pa.int64())]
    + [(name, pa.string()) for name in ("record_type", "record_id", "refers_to", "url")]
    + [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
)
_PROMOTED_HEADERS = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 2048


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, returning one row per record.

    The columns are ``uri``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``fields`` (the
    remaining headers, keyed by lowercase name) and ``payload`` (empty for revisit records). Missing fields are
    null. Records are not deduplicated, and a folder without archives yields an empty DataFrame.

    A corrupt record fails the job if ``strict`` is true; otherwise the rest of that archive is skipped.
    """
    if split_bytes < 1:
        raise ConfigError("A split must hold at least one byte.")
    start = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    )
    archives_df = files.list_files(spark, folder, "*.{warc,warc.gz}")
    splits = materialize(
        archives_df.select("uri", start.alias("start")), last_start=F.max("start")
    )
    n_partitions = max(
        1,
        min(
            splits.rows, max(shuffle_partitions(spark), splits.rows * split_bytes >> 27)
        ),
    )

    def partition_splits(df: DataFrame) -> DataFrame:
        stop = F.expr(f"(start DIV {split_bytes} + 1) * {split_bytes}")
        return df.select("uri", "start", stop.alias("stop")).repartition(n_partitions)

    candidates_df = map_batches(
        partition_splits(splits.frame),
        _find_candidates,
        "uri string, offset long, exit long",
    )
    entries_df = find_reachable_entries(
        materialize(candidates_df).frame,
        hops=(splits.metrics["last_start"] or 0) // split_bytes,
    )
    # Always read from offset 0, even if no record was found there, so that a corrupt first record is reported.
    starts_df = (
        entries_df.filter("offset > 0")
        .toDF("uri", "start")
        .union(splits.frame.filter("start = 0"))
    )
    return map_batches(
        partition_splits(starts_df),
        lambda batches: _read_records(batches, strict),
        _RECORD_SCHEMA,
    )


def find_reachable_entries(candidates_df: DataFrame, hops: int) -> DataFrame:
    """Return the ``uri`` and ``offset`` of candidates reachable from the start of a file within ``hops`` split exits.

    Only candidates where some chain enters a split are considered. Each iteration marks the targets of reached
    candidates and replaces every pointer with its target's pointer, doubling the distance covered.
    """
    targets_df = candidates_df.selectExpr(
        "uri", "explode(array(0L, exit)) AS offset"
    ).distinct()
    entries_df = candidates_df.join(targets_df, ["uri", "offset"]).withColumn(
        "reached", F.col("offset") == 0
    )
    for _ in range(hops.bit_length()):
        marked_df = entries_df.filter("reached").selectExpr(
            "uri", "exit AS offset", "true AS marked"
        )
        next_hop_df = entries_df.selectExpr("uri", "offset AS exit", "exit AS onward")
        updated_df = entries_df.join(marked_df, ["uri", "offset"], "left").join(
            next_hop_df, ["uri", "exit"], "left"
        )
        updated_df = updated_df.selectExpr(
            "uri", "offset", "onward AS exit", "nvl(marked, reached) AS reached"
        )
        entries_df = materialize(updated_df).frame
    return entries_df.filter("reached").select("uri", "offset")


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record a revisit refers to, or null if there is none.

    The input is scanned several times, so materialize it first. For duplicate record ids, the minimum struct is used.
    """
    originals_df = (
        records_df.filter("refers_to IS NULL")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    revisits_df = salted_lookup_join(
        records_df.filter("refers_to IS NOT NULL"), originals_df, ["refers_to"], "left"
    )
    return records_df.filter("refers_to IS NULL").unionByName(
        revisits_df, allowMissingColumns=True
    )


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Split]]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(row["uri"]) as file:
            yield row["uri"], Split(file, row["start"], row["stop"])


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidates with their ``exit``: the chain's first offset beyond the split, or null if it ends earlier."""
    for uri, split in _open_splits(batches):
        offsets, successors = (
            np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
        )
        next_indices = np.searchsorted(offsets, successors)
        pointers = np.where(
            np.append(offsets, -1)[next_indices] == successors,
            next_indices,
            np.arange(len(offsets)),
        )
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        exits = pa.array(successors[pointers], mask=successors[pointers] < split.stop)
        yield pa.record_batch(
            {"uri": pa.repeat(uri, len(offsets)), "offset": offsets, "exit": exits}
        )


def _read_records(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri, split in _open_splits(batches):
        offset = split.start
        stop = min(split.stop, split.length)
        while offset < stop and (record := split.record(offset)):
            promoted_values = [
                record.fields.pop(name, None) for name in _PROMOTED_HEADERS
            ]
            rows.append(
                (uri, offset, *promoted_values, record.fields, extract_payload(record))
            )
            offset = record.successor
            buffered_bytes = buffered_bytes + len(record.block)
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        if strict and offset < stop:
            raise ValueError(
                f"{uri} is damaged: no whole record starts at byte {offset}."
            )
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
