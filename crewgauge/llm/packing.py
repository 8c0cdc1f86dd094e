"""Harmonic bin packing of token sequences (Lee and Lee, 1985).

A piece belongs to size class j if it is longer than 1/(j + 1) of the capacity and at most 1/j. A bin of class j
holds exactly j pieces, so pieces need not be compared: each partition is packed independently in one
pass, with one open bin per class, and no tokens are shuffled. A document that would require too much
padding is first split into pieces that fit smaller size classes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.errors import ConfigError
from crewgauge.llm.batches import split_batches
from crewgauge.llm.corpus import document_id, document_text, map_batches, store
from crewgauge.llm.tokenizing import TEXT_SLICE_BYTES, append_end_id, library_encoder
from crewgauge.operators.joins import join_lookup

ID_BYTES = 4

_BATCH_TOKENS = 1 << 20
_PACKED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary()), ("bin", pa.int64()), ("offset", pa.int64())]
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.05,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``.
    Each document is encoded with a ``tokenizers`` file and terminated by ``end_id``; each token is in exactly
    one piece. ``ids`` holds little-endian 32-bit integers. Sequences are numbered from 0, and their pieces are
    contiguous. Except for the last few in each input partition, sequences leave at most a ``max_padding``
    fraction of the capacity unused; a larger value splits fewer documents.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are packed normally,
    with equal-length pieces in input order. Other columns are ignored. Empty input gives empty output.
    """
    if capacity < 1 or not 0 < max_padding < 1:
        raise ConfigError(
            "The capacity must be positive, and max_padding between 0 and 1."
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_documents(
            batches, tokenizer_json, end_id, capacity, max_padding
        )
        bins = enumerate(
            fill_bins(pieces, capacity, classes=math.ceil(1 / max_padding))
        )
        while batch_bins := list(islice(bins, max(1, _BATCH_TOKENS // capacity))):
            yield _bins_to_batch(batch_bins)

    packed = map_batches(
        docs.select(document_id(), document_text()), pack_partition, _PACKED_SCHEMA
    )
    packed = store(packed.withColumn("worker", F.spark_partition_id()))
    bin_counts = packed.groupBy("worker").agg((F.max("bin") + 1).alias("bins"))
    partition_offsets = bin_counts.select(
        "worker",
        (F.sum("bins").over(Window.orderBy("worker")) - F.col("bins")).alias("earlier"),
    )
    sequence_id = (F.col("earlier") + F.col("bin")).alias("sequence_id")
    return join_lookup(packed, partition_offsets, ["worker"]).select(
        *Piece._fields, sequence_id, "offset"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return the concatenated ``ids`` for each ``sequence_id``, with piece ``lengths`` for building attention masks.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    pad_length = (
        F.when(F.bit_count("tokens") > 1, capacity - F.col("tokens"))
        .otherwise(0)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)),
        padding,
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def compute_piece_lengths(
    num_tokens: int, capacity: int, max_padding: float
) -> Iterator[int]:
    """Split a token count into piece lengths that each leave at most ``max_padding`` of their bin slot unused."""
    while num_tokens:
        length = min(num_tokens, capacity)
        while capacity % length > max_padding * capacity:
            length = capacity // (capacity // length + 1)
        yield length
        num_tokens -= length


def fill_bins(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[list[Piece]]:
    """Yield bins of j pieces for each size class j. The last class packs all smaller pieces using next-fit."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    last_class_tokens = 0
    for piece in pieces:
        size_class = min(capacity // piece.length, classes)
        if size_class == classes:
            if last_class_tokens + piece.length > capacity:
                yield open_bins.pop(classes)
                last_class_tokens = 0
            last_class_tokens += piece.length
        open_bins[size_class].append(piece)
        if size_class < classes and len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    yield from _pack_first_fit_decreasing(
        [piece for pieces in open_bins.values() for piece in pieces], capacity
    )


def _pack_first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Repack the pieces left in open bins using first-fit decreasing."""
    bins: list[list[Piece]] = []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        available_bins = (
            bin_pieces
            for bin_pieces in bins
            if sum(other.length for other in bin_pieces) + piece.length <= capacity
        )
        if (target_bin := next(available_bins, None)) is None:
            bins.append([piece])
        else:
            target_bin.append(piece)
    return bins


def _split_documents(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    end_id: int,
    capacity: int,
    max_padding: float,
) -> Iterator[Piece]:
    encoder = library_encoder(tokenizer_json)
    for batch in split_batches(batches, "text", TEXT_SLICE_BYTES):
        ids, doc_offsets = append_end_id(*encoder(batch["text"]), end_id)
        ids = ids.astype("<u4")
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), doc_offsets.tolist(), doc_offsets[1:].tolist()
        ):
            offset = doc_start
            for length in compute_piece_lengths(
                doc_end - doc_start, capacity, max_padding
            ):
                yield Piece(
                    doc_id,
                    offset - doc_start,
                    length,
                    doc_end - doc_start,
                    ids[offset : offset + length].tobytes(),
                )
                offset += length


def _bins_to_batch(bins: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for bin_index, pieces in bins:
        offset = 0
        for piece in pieces:
            rows.append((*piece, bin_index, offset))
            offset += piece.length
    return pa.record_batch(list(zip(*rows)), schema=_PACKED_SCHEMA)
