import base64
from hashlib import sha256

import pytest
import tiktoken
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from crewgauge.llm import queries
from crewgauge.llm.byte_bpe import (
    decode_ids,
    encode_texts,
    read_ranks,
    round_trip,
    serialise_model,
)
from crewgauge.llm.tokenizing import BYTE_LEVEL_PATTERN, get_tokenizer_path
from tests.builders import frame, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    sample_texts,
    generate_adversarial_texts,
    with_conflicting_columns,
)


def build_reference_encoder(rank_file, pattern=BYTE_LEVEL_PATTERN):
    ranks = read_ranks(rank_file)
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_matches_tiktoken(spark, sample_folder):
    encode = build_reference_encoder(get_tokenizer_path(queries.BYTE_RANKS))

    def summarise_encoding(text):
        ids = encode(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = collect_by_doc_id(
        queries.query_bpe_round_trip(spark, sample_folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: summarise_encoding(text)
        for doc_id, text in sample_texts(sample_folder).items()
    }


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rank_file = get_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_adversarial_texts(5000),
        random_text(800_000, 1),
    ]
    texts.append(
        "".join(
            f"a{chr(code_point)}'s"
            for code_point in range(0x20000)
            if not 0xD800 <= code_point < 0xE000
        )
    )
    encode = build_reference_encoder(rank_file)
    actual = collect_by_doc_id(
        decode_ids(encode_texts(documents(spark, texts), rank_file), rank_file),
        "ids",
        "decoded",
    )
    assert actual == {
        doc_id: (encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


def test_pieces_are_scored_by_negative_rank():
    model = SentencePieceProcessor(
        model_proto=serialise_model(read_ranks(get_tokenizer_path(queries.BYTE_RANKS)))
    )
    assert [model.get_score(rank) for rank in (0, 300, 50255)] == [0, -300, -50255]
    assert model.unk_id() == 50256


def test_handles_rank_gaps_unreachable_tokens_and_custom_pattern(spark, tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"xyz": 260,
        b"a a": 261,
        b"a ": 258,
    }
    rank_file = tmp_path / "small.tiktoken"
    rank_file.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for token, rank in ranks.items()
        )
    )
    text, pattern = "xyz,xyzx,aaa a a", "[^,]+|,"
    encoded_df = encode_texts(documents(spark, [text]), rank_file, pattern)
    assert encoded_df.first().ids == build_reference_encoder(rank_file, pattern)(text)

    def decode_rows(*rows):
        return collect_by_doc_id(
            decode_ids(frame(spark, "doc_id long, ids array<int>", *rows), rank_file),
            "decoded",
        )

    assert decode_rows((1, None), (2, [0xC3, 260])) == {1: b"", 2: b"\xc3xyz"}
    with pytest.raises(PythonException, match="rank file lacks"):
        decode_rows((1, [257]))


def test_invalid_utf8_becomes_replacement_character(spark):
    # Deliberately corrupted for the test.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        round_trip(docs, get_tokenizer_path(queries.BYTE_RANKS)).first().decoded
        == "a\ufffdb".encode()
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rank_file = get_tokenizer_path(queries.BYTE_RANKS)
    docs = with_conflicting_columns(
        documents(spark, ["a", "a", None], ids=[1, 1, None]), "ids", "decoded"
    )
    assert collect_sorted_rows(round_trip(docs, rank_file)) == [
        (None, [], b""),
        (1, [64], b"a"),
        (1, [64], b"a"),
    ]
    assert round_trip(documents(spark, []), rank_file).collect() == []
