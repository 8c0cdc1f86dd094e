"""Byte-level BPE tokenization from a tiktoken rank file, using SentencePiece.

Rank-based BPE merges the adjacent pair whose concatenation has the lowest rank, whereas SentencePiece BPE
merges the pair with the highest score. A model can therefore be serialised directly from the ranks: each
byte is mapped to a character, each piece is scored by its negative rank, and normalisation is disabled. Texts
are split into pre-tokens, which are encoded independently. Decoding maps the model's pieces back to bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from crewgauge.errors import ConfigError
from crewgauge.llm.batches import (
    to_binary_array,
    split_batches,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    slice_by_weight,
)
from crewgauge.llm.corpus import document_id, document_text, map_batches
from crewgauge.llm.tokenizing import (
    BYTE_LEVEL_PATTERN,
    TEXT_SLICE_BYTES,
    SegmentEncoder,
)

# Map byte b to code point U+0100 + b, a range in which SentencePiece treats no character specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from SentencePiece's model protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_BPE, _UNKNOWN, _CONTROL = 2, 2, 3

_DECODE_SLICE_IDS = 1 << 20


def encode_texts(
    docs: DataFrame, rank_file: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids``. Matches tiktoken without special tokens.

    Null and empty texts produce no tokens. Rows are processed independently, so duplicates and null document
    IDs are preserved. Other columns are ignored. Only the driver needs access to the rank file.
    """
    model = serialise_model(read_ranks(rank_file))
    texts_df = docs.select(document_id(), document_text())
    return map_batches(
        texts_df,
        lambda batches: _encode(batches, model, pattern),
        "doc_id long, ids array<int>",
    )


def decode_ids(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode token IDs to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    The decoded bytes may end in an incomplete UTF-8 character. A null array decodes to empty bytes.
    The job fails if a token ID is missing from the rank file.
    """
    model = serialise_model(read_ranks(rank_file))
    ids_df = encoded_df.select(document_id(), encoded_df["ids"].cast("array<int>"))
    return map_batches(
        ids_df,
        lambda batches: _decode_batches(batches, model),
        "doc_id long, ids array<int>, decoded binary",
    )


def round_trip(
    docs: DataFrame, rank_file: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Encode and decode in the same Python worker to avoid transferring token IDs to the JVM and back."""
    model = serialise_model(read_ranks(rank_file))
    return map_batches(
        docs.select(document_id(), document_text()),
        lambda batches: _decode_batches(_encode(batches, model, pattern), model),
        "doc_id long, ids array<int>, decoded binary",
    )


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model in which each piece's ID equals its rank."""
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ConfigError("A byte-level vocabulary must hold all 256 bytes.")
    tokens = {rank: token for token, rank in ranks.items()}
    pieces = [
        (
            _encode_protobuf_message(
                {
                    _PIECE_TEXT: _bytes_to_unicode(tokens[rank]).encode(),
                    _PIECE_SCORE: float(-rank),
                }
            )
            if tokens.get(rank)
            else _encode_protobuf_message(
                {_PIECE_TEXT: b"<unused %d>" % rank, _PIECE_TYPE: _CONTROL}
            )
        )
        for rank in range(max(tokens) + 1)
    ]
    pieces.append(
        _encode_protobuf_message({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _UNKNOWN})
    )
    disabled_options = dict.fromkeys(
        (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES), 0
    )
    specs = {
        _MODEL_TRAINER: _encode_protobuf_message({_TRAINER_MODEL_TYPE: _BPE}),
        _MODEL_NORMALIZER: _encode_protobuf_message(
            {_NORMALIZER_NAME: b"identity", **disabled_options}
        ),
    }
    return b"".join(
        _encode_protobuf_message({_MODEL_PIECE: piece}) for piece in pieces
    ) + _encode_protobuf_message(specs)


def _encode(
    batches: Iterator[pa.RecordBatch], model: bytes, pattern: str
) -> Iterator[pa.RecordBatch]:
    encoder = _build_encoder(model, pattern)
    for batch in split_batches(batches, "text", TEXT_SLICE_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_list_array(*encoder(batch["text"]))}
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    tokens = _token_bytes(model)
    for input_batch in batches:
        for row_slice in slice_by_weight(
            np.diff(flatten_lists(input_batch["ids"])[1]), _DECODE_SLICE_IDS
        ):
            batch = input_batch[row_slice]
            ids, row_offsets = flatten_lists(batch["ids"])
            pieces = tokens.take(ids)
            if pieces.null_count:
                raise ValueError("The ids include one that the rank file lacks.")
            data, piece_offsets = flatten_bytes(pieces)
            yield batch.append_column(
                "decoded", to_binary_array(data, piece_offsets[row_offsets])
            )


@lru_cache(maxsize=1)
def _build_encoder(model: bytes, pattern: str) -> SegmentEncoder:
    processor = SentencePieceProcessor(model_proto=model)
    unk_id = processor.unk_id()
    # This regex engine classifies letters as tiktoken does; the regex module uses a newer Unicode version.
    splitter = Split(Regex(pattern), "removed", invert=True)

    def encode(segments: list[str]) -> list[list[int]]:
        split_segments = [splitter.pre_tokenize_str(segment) for segment in segments]
        pre_tokens = [
            _bytes_to_unicode(pre_token.encode())
            for parts in split_segments
            for pre_token, _ in parts
        ]
        encodings = processor.encode(pre_tokens, num_threads=1)
        # A pre-token in the vocabulary maps directly to its ID, even if no merge sequence produces it.
        ids = (
            bpe_ids if piece_id == unk_id else [piece_id]
            for piece_id, bpe_ids in zip(
                map(processor.piece_to_id, pre_tokens), encodings
            )
        )
        return [
            list(chain.from_iterable(islice(ids, len(parts))))
            for parts in split_segments
        ]

    return SegmentEncoder(encode, cut=pattern == BYTE_LEVEL_PATTERN)


@lru_cache(maxsize=1)
def _token_bytes(model: bytes) -> pa.Array:
    """Build a lookup array from token ID to bytes, with nulls for placeholder pieces."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return pa.array(
        [
            (
                None
                if piece[0] == "<"
                else piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            )
            for piece in pieces
        ]
    )


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_message(fields: dict[int, bytes | float | int]) -> bytes:
    """Encode a mapping of field numbers to values in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )
