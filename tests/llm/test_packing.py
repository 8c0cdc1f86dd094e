import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from crewgauge.llm import queries
from crewgauge.llm.packing import (
    Piece,
    assemble_sequences,
    fill_bins,
    pack_documents,
    compute_piece_lengths,
)
from crewgauge.llm.tokenizing import get_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference_tokenizer,
    random_text,
    sample_texts,
    unpack_token_ids,
    with_conflicting_columns,
)


def sum_contiguous_lengths(pieces, key_column, offset_column):
    """Return the total length of each document or sequence, asserting that its pieces are contiguous from offset 0."""
    totals = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert piece[offset_column] == totals[piece[key_column]] and piece.length > 0
        totals[piece[key_column]] += piece.length
    return totals


def test_sample_is_packed_losslessly_with_little_padding(spark, sample_folder):
    texts = sample_texts(sample_folder)
    encoded = encode_with_reference_tokenizer(
        get_tokenizer_path(queries.BYTE_TOKENIZER), texts.values()
    )
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 1], "<u4")
        for doc_id, token_ids in zip(texts, encoded)
    }
    pieces = queries.query_packed_pieces(spark, sample_folder).collect()
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    sequence_lengths = sum_contiguous_lengths(pieces, "sequence_id", "offset")
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("capacity", [1, 10, 2048])
def test_piece_lengths_respect_padding_tolerance(capacity):
    for num_tokens in range(1, 3 * capacity):
        lengths = list(compute_piece_lengths(num_tokens, capacity, 0.05))
        assert sum(lengths) == num_tokens
        assert all(0.95 * capacity <= capacity // length * length for length in lengths)
    assert list(compute_piece_lengths(capacity // 2 + 1, capacity, 0.5)) == [
        capacity // 2 + 1
    ]


def test_size_class_determines_pieces_per_bin():
    lengths = random.Random(0).choices(range(1, 101), k=5000)
    bins = [
        [piece.length for piece in pieces]
        for pieces in fill_bins((Piece(0, 0, n, n, b"") for n in lengths), 100, 8)
    ]
    assert sorted(sum(bins, [])) == sorted(lengths) and max(map(sum, bins)) <= 100
    for piece_lengths in bins[:-8]:
        (size_class,) = {min(100 // length, 8) for length in piece_lengths}
        assert (
            len(piece_lengths) == size_class
            if size_class < 8
            else sum(piece_lengths) > 100 * 7 / 8
        )


def test_edge_case_texts_round_trip_through_padded_sequences(spark, no_broadcasts):
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, random_text(100_000, 1)]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, texts), "start", "ids", "bin"),
        tokenizer_path,
        1,
        capacity=100,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=70_000, capacity=100).collect()
    }
    actual = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        actual[piece.doc_id] += unpack_token_ids(sequences[piece.sequence_id].ids)[
            piece.offset :
        ][: piece.length]
    assert actual == {
        doc_id: [*ids, 1]
        for doc_id, ids in enumerate(
            encode_with_reference_tokenizer(tokenizer_path, texts)
        )
    }
    for sequence in sequences.values():
        num_tokens = sum(sequence.lengths)
        assert unpack_token_ids(sequence.ids)[num_tokens:] == [70_000] * (
            0 if num_tokens.bit_count() == 1 else 100 - num_tokens
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    packed_df = pack_documents(
        documents(spark, ["a", "a", None], ids=[1, 1, None], partitions=1),
        tokenizer_path,
        1,
    )
    assert collect_sorted_rows(packed_df, "doc_id", "length", "sequence_id") == [
        (None, 1, 0),
        (1, 2, 0),
        (1, 2, 0),
    ]
    assert pack_documents(documents(spark, []), tokenizer_path, 1).collect() == []
