import heapq
import zlib
from itertools import accumulate, chain, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from crewgauge.llm import queries
from crewgauge.llm.huffman import HuffmanCode, compute_code_lengths
from crewgauge.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from crewgauge.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    encode_with_reference_tokenizer,
    random_text,
    sample_texts,
    unpack_token_ids,
    with_conflicting_columns,
)


def test_sample_matches_reference_tokenizer(spark, sample_folder):
    texts = dict(sorted(sample_texts(sample_folder).items()))
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(
            get_tokenizer_path(queries.WORD_TOKENIZER), texts.values()
        )
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = {
        doc_id: (start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in zip(texts, offsets, encoded)
    }
    assert (
        collect_by_doc_id(
            queries.query_token_file_round_trip(spark, sample_folder),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_length):
    feasible = (
        c
        for c in product(range(1, max_length + 1), repeat=len(counts))
        if sum(2.0**-length for length in c) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_length).tolist()
    assert max(lengths) <= max_length and sum(2.0**-length for length in lengths) == 1
    assert np.dot(lengths, counts) == min(
        np.dot(candidate, counts) for candidate in feasible
    )


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 500, 3000)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert np.dot(compute_code_lengths(counts, 24), counts) == cost


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), block=2
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 50),
    st.sampled_from([6, 11, 17]),
)
def test_blocks_decode_together_and_independently(ids, block_size, max_length):
    code = HuffmanCode(
        compute_code_lengths(
            (np.bincount(ids, minlength=40) > 0) * 2 ** np.arange(40), max_length
        )
    )
    bits, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(bits, checkpoints, block_size, len(ids)).tolist() == ids
    last_block = ids[(len(checkpoints) - 1) * block_size :]
    assert (
        code.decode(bits, checkpoints[-1:], block_size, len(last_block)).tolist()
        == last_block
    )


def test_edge_case_documents_round_trip_in_order_and_by_range(spark, tmp_path):
    tokenizer = get_tokenizer_path(queries.WORD_TOKENIZER)
    folder = str(tmp_path / "token files")
    texts = [
        "no id",
        "twice",
        "twice",
        *EDGE_CASE_TEXTS,
        random_text(500_000, 1),
        "last",
    ]
    doc_ids = [None, -5, -5, *range(len(texts) - 4), 2**62]
    docs_df = with_conflicting_columns(documents(spark, texts, doc_ids), "ids", "start")
    write_token_files(docs_df, folder, tokenizer, end_id=70_000, block_tokens=100)

    expected = [
        [*token_ids, 70_000]
        for token_ids in encode_with_reference_tokenizer(tokenizer, texts)
    ]
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == list(
        zip(doc_ids, expected)
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    for start, stop in ((3, 2777), (500_001, 500_002)):
        chunks = sorted(read_token_range(spark, folder, start, stop).collect())
        assert (
            unpack_token_ids(b"".join(chunk.ids for chunk in chunks))
            == list(chain(*expected))[start:stop]
        )


def test_duplicates_with_null_ids_do_not_skew_file_sizes(spark, tmp_path):
    doc_ids = [None] * 1500 + list(range(1500))
    docs_df = documents(spark, ["the same text"] * len(doc_ids), doc_ids)
    write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(queries.WORD_TOKENIZER), end_id=2
    )
    sizes = [
        file.n_tokens for file in spark.read.parquet(f"{tmp_path}/index").collect()
    ]
    assert max(sizes) < sum(sizes) / 4
    assert [
        row.doc_id
        for row in read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    ] == doc_ids


def test_single_token_round_trips_and_truncated_file_raises(spark, tmp_path):
    write_token_files(
        documents(spark, [None]),
        str(tmp_path),
        get_tokenizer_path(queries.WORD_TOKENIZER),
        end_id=2,
    )
    assert unpack_token_ids(read_token_files(spark, str(tmp_path)).first().ids) == [2]
    (path,) = tmp_path.glob("*.tok")
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut short"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(queries.WORD_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
