from pathlib import Path

import pytest

from crewgauge.errors import ConfigError
from crewgauge.llm import queries
from crewgauge.llm.token_counts import count_tokens, compute_running_counts
from crewgauge.llm.tokenizing import get_tokenizer_path
from crewgauge.llm.transducer import Transducer
from tests.builders import get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    encode_with_reference_tokenizer,
    random_text,
    sample_texts,
    generate_adversarial_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def transducer(tokenizer):
    return Transducer(Path(tokenizer).read_text(encoding="utf-8"), max_states=100)


def test_sample_matches_reference_tokenizer_without_shuffle(
    spark, sample_folder, tokenizer
):
    texts = sample_texts(sample_folder)
    counts = map(len, encode_with_reference_tokenizer(tokenizer, texts.values()))
    expected = {
        doc_id: (len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(texts.items(), counts)
    }
    counts_df = queries.query_token_counts(spark, sample_folder)
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens", "over_limit") == expected
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("chunk_chars", [1, 2, 7, 256])
def test_counts_are_independent_of_chunk_size(transducer, tokenizer, chunk_chars):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_adversarial_texts(8000, chunk_chars),
        "".join(random_text(5000, 1).split()),
        "-" * 999,
        "0" * 500,
    ]
    transducer.trim()
    actual = [
        running_counts[-1]
        for running_counts in compute_running_counts(
            transducer, texts, chunk_chars
        ).to_pylist()
    ]
    assert actual == list(map(len, encode_with_reference_tokenizer(tokenizer, texts)))


def test_prefix_scan_matches_single_pass_at_chunk_boundaries(transducer):
    text = random_text(300, 1) + "unbroken" * 30 + " ".join(EDGE_CASE_TEXTS[1:10])
    (by_character,), (by_chunk,) = (
        compute_running_counts(transducer, [text], size).to_pylist() for size in (1, 16)
    )
    assert by_character == sorted(by_character)
    assert by_chunk == [
        *by_character[15:-1:16],
        compute_running_counts(transducer, [text], 10**6)[0].as_py()[0],
    ]


def test_character_classes_match_reference_tokenizer(transducer, tokenizer):
    texts = [
        f"{chr(codepoint)}'s {chr(codepoint)}"
        for codepoint in range(0x20000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    actual = [
        running_counts[-1]
        for running_counts in compute_running_counts(transducer, texts, 256).to_pylist()
    ]
    assert actual == list(map(len, encode_with_reference_tokenizer(tokenizer, texts)))


def test_handles_long_texts_duplicates_null_ids_and_empty_input(spark, tokenizer):
    long_text = random_text(400_000, 1)
    docs_df = with_conflicting_columns(
        documents(spark, ["é", "é", None, long_text], ids=[1, 1, None, 2]),
        "n_bytes",
        "n_tokens",
    )
    expected = [
        (None, 0, 0),
        (1, 2, 1),
        (1, 2, 1),
        (
            2,
            len(long_text),
            len(encode_with_reference_tokenizer(tokenizer, [long_text])[0]),
        ),
    ]
    assert (
        collect_sorted_rows(
            count_tokens(docs_df, tokenizer), "doc_id", "n_bytes", "n_tokens"
        )
        == expected
    )
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ConfigError, match="normalizer"):
        count_tokens(documents(spark, []), get_tokenizer_path(queries.WORD_TOKENIZER))
