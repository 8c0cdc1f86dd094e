"""Read and write token ids as Huffman-coded binary files, sorted by ascending ``doc_id``.

A single Huffman code is built from corpus-wide token frequencies. A folder contains the ``part-N.tok`` files
and a Parquet table, ``index``, with each file's first token position. All numbers are little-endian.

File layout:

    header      "HUFTOK01", uint32 ids per block, uint32 vocabulary size, then a uint8 code length per id
    frames      each holds whole documents, totaling about one million ids

Frame layout:

    header      uint64 document count, uint64 id count, uint64 encoded size in bytes
    documents   per document: int64 doc_id, uint8 doc_id null flag, uint32 id count
    checkpoints per block: uint64 bit offset of its first codeword
    code        concatenated codewords, most significant bit first

Blocks can be decoded independently. This allows vectorized decoding of a frame's blocks, as well as random
access to ids without decoding the preceding blocks.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crewgauge.errors import ConfigError
from crewgauge.llm import files
from crewgauge.llm.batches import (
    to_binary_array,
    split_batches,
    lengths_to_offsets,
    flatten_bytes,
)
from crewgauge.llm.corpus import document_id, document_text, map_batches, store
from crewgauge.llm.huffman import HuffmanCode, compute_code_lengths
from crewgauge.llm.tokenizing import TEXT_SLICE_BYTES, append_end_id, library_encoder
from crewgauge.operators.skew import shuffle_partitions
from crewgauge.workspace import scratch_folder

_MAGIC = b"HUFTOK01"
_FILE_HEADER = struct.Struct("<8sII")
_FRAME_HEADER = struct.Struct("<QQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_CHECKPOINT_DTYPE = np.dtype("<u8")
_FRAME_TOKENS = 1 << 20
_INDEX_SCHEMA = "file string, start long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
    block_tokens: int = 512,
    file_tokens: int = 1 << 25,
) -> None:
    """Tokenize texts using a ``tokenizers`` file, append ``end_id`` to each, and write them to a new folder.

    A null or empty text is encoded as just ``end_id``. Null ids sort first. Rows with duplicate ids are all
    written, ordered by content hash, and may span multiple files. Other columns are ignored. Empty input
    produces an empty index and no token files.
    """
    if min(block_tokens, file_tokens) < 1 or end_id < 0:
        raise ConfigError(
            "Blocks and files must hold at least one id, and ids are not negative."
        )
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    uri = files.create_output_folder(spark, folder)

    with scratch_folder(spark) as scratch:
        tokens_df = store(_tokenize(docs, definition, end_id, id_dtype), scratch)
        counts = _count_ids(tokens_df, vocab_size, id_dtype)
        code = HuffmanCode(compute_code_lengths(counts, max_code_bits))
        n_partitions = max(
            shuffle_partitions(spark), math.ceil(counts.sum() / file_tokens)
        )
        manifest_df = map_batches(
            _range_partition_by_id(tokens_df, n_partitions),
            lambda batches: _write_file(batches, uri, code, block_tokens, id_dtype),
            "part int, file string, n_tokens long",
        )
        start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        manifest_df.select("file", start.alias("start"), "n_tokens").write.parquet(
            f"{folder}/index"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    uri = files.resolve_folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for frame in _read_frames(f"{uri}/{entry['file']}", entry["start"]):
                yield frame.documents()

    index_df = _read_index(spark, folder).repartitionByRange(
        shuffle_partitions(spark), "start"
    )
    return map_batches(
        index_df, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return token range ``[start, stop)`` as rows of ``start`` and ``ids``, reading only overlapping blocks."""
    uri = files.resolve_folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for frame in _read_frames(f"{uri}/{entry['file']}", entry["start"]):
                overlap_start = max(start, frame.start)
                overlap_stop = min(stop, frame.start + frame.n_tokens)
                if overlap_start < overlap_stop:
                    ids = frame.ids(
                        overlap_start - frame.start, overlap_stop - frame.start
                    )
                    yield pa.record_batch(
                        {"start": [overlap_start], "ids": [ids.tobytes()]}
                    )

    pruned_index_df = _read_index(spark, folder).filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    return map_batches(
        pruned_index_df.repartitionByRange(shuffle_partitions(spark), "start"),
        read_partition,
        "start long, ids binary",
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _tokenize(
    docs: DataFrame, definition: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition)
        for batch in split_batches(batches, "text", TEXT_SLICE_BYTES):
            ids, offsets = append_end_id(*encoder(batch["text"]), end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(ids.astype(id_dtype), offsets),
                }
            )

    return map_batches(
        docs.select(document_id(), document_text()),
        tokenize_partition,
        "doc_id long, ids binary",
    )


def _count_ids(tokens_df: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    """Return the corpus frequency of each token id. At most one row per id is collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids", _FRAME_TOKENS * id_dtype.itemsize):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        map_batches(tokens_df.select("ids"), count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _range_partition_by_id(tokens_df: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition and sort the stored rows by ``doc_id``, splitting hot keys by content hash, then row index."""
    keyed_df = tokens_df.withColumns(
        {"content": F.xxhash64("ids"), "place": F.col("_metadata.row_index")}
    )
    partitioned_df = keyed_df.repartitionByRange(
        n_partitions, "doc_id", "content", "place"
    )
    return partitioned_df.sortWithinPartitions("doc_id", "content").select(
        *tokens_df.columns
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    code: HuffmanCode,
    block_tokens: int,
    id_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06}.tok"
    n_tokens = 0
    with files.publish(f"{folder_uri}/{file_name}") as stream:
        stream.write(
            _FILE_HEADER.pack(_MAGIC, block_tokens, len(code.lengths))
            + code.lengths.tobytes()
        )
        for batch in split_batches(
            chain([first_batch], batches), "ids", _FRAME_TOKENS * id_dtype.itemsize
        ):
            data, offsets = flatten_bytes(batch["ids"])
            ids = data.view(id_dtype)
            encoded, checkpoints = code.encode(ids, block_tokens)
            documents = np.empty(len(batch), _DOCUMENT_DTYPE)
            documents["doc_id"] = batch["doc_id"].fill_null(0)
            documents["is_null"] = batch["doc_id"].is_null()
            documents["n_tokens"] = np.diff(offsets) // id_dtype.itemsize
            header = _FRAME_HEADER.pack(len(batch), len(ids), len(encoded))
            stream.writelines(
                [
                    header,
                    documents.tobytes(),
                    checkpoints.astype(_CHECKPOINT_DTYPE).tobytes(),
                    encoded,
                ]
            )
            n_tokens += len(ids)
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "file": [file_name],
            "n_tokens": [n_tokens],
        }
    )


@dataclass(frozen=True)
class _Frame:
    """A frame of an open file. ``at`` is the byte offset after its header, ``start`` its first token position."""

    file: pa.NativeFile
    code: HuffmanCode
    block: int
    at: int
    start: int
    n_documents: int
    n_tokens: int
    code_bytes: int

    @property
    def checkpoints_at(self) -> int:
        return self.at + self.n_documents * _DOCUMENT_DTYPE.itemsize

    @property
    def code_at(self) -> int:
        return (
            self.checkpoints_at
            + math.ceil(self.n_tokens / self.block) * _CHECKPOINT_DTYPE.itemsize
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in the frame-relative range ``[start, stop)``, reading only overlapping blocks."""
        checkpoints = np.frombuffer(
            _read(self.file, self.checkpoints_at, self.code_at), _CHECKPOINT_DTYPE
        ).astype(np.int64)
        bit_offsets = np.append(checkpoints, 8 * self.code_bytes)[
            start // self.block : math.ceil(stop / self.block) + 1
        ]
        start_byte = int(bit_offsets[0]) // 8
        stop_byte = (int(bit_offsets[-1]) + 7) // 8
        encoded = _read(self.file, self.code_at + start_byte, self.code_at + stop_byte)
        n_skipped = start % self.block
        return self.code.decode(
            encoded,
            bit_offsets[:-1] - 8 * start_byte,
            self.block,
            n_skipped + stop - start,
        )[n_skipped:].astype("<u4")

    def documents(self) -> pa.RecordBatch:
        metadata = np.frombuffer(
            _read(self.file, self.at, self.checkpoints_at), _DOCUMENT_DTYPE
        )
        offsets = lengths_to_offsets(metadata["n_tokens"])
        columns = {
            "doc_id": pa.array(
                metadata["doc_id"].copy(), mask=metadata["is_null"].copy()
            ),
            "start": self.start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(self.ids(0, self.n_tokens), offsets),
        }
        return pa.record_batch(columns)


def _read_frames(uri: str, start: int) -> Iterator[_Frame]:
    with files.open_file(uri) as file:
        magic, block_tokens, vocab_size = _FILE_HEADER.unpack(
            _read(file, 0, _FILE_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token file.")
        offset = _FILE_HEADER.size + vocab_size
        code = HuffmanCode(
            np.frombuffer(_read(file, _FILE_HEADER.size, offset), np.uint8)
        )
        while offset < file.size():
            body_offset = offset + _FRAME_HEADER.size
            frame = _Frame(
                file,
                code,
                block_tokens,
                body_offset,
                start,
                *_FRAME_HEADER.unpack(_read(file, offset, body_offset)),
            )
            yield frame
            offset, start = frame.code_at + frame.code_bytes, start + frame.n_tokens


def _read(file: pa.NativeFile, start: int, stop: int) -> bytes:
    if stop > file.size():
        raise ValueError("A token file is cut short.")
    return file.read_at(stop - start, start)
