import json
from pathlib import Path

import pyarrow as pa
import pytest

from crewgauge.llm.batches import to_list_array
from crewgauge.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from crewgauge.llm.tokenizing import (
    SegmentEncoder,
    supports_segmentation,
    library_encoder,
    get_tokenizer_path,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    encode_with_reference_tokenizer,
    random_text,
    generate_adversarial_texts,
)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_segmented_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    assert supports_segmentation(json.loads(tokenizer_json))
    whitespace_cases = [
        f"a {c}b  {c}\n{c} a{c}\n\n{c}" for c in map(chr, range(0x3100))
    ]
    for texts in (
        [""],
        EDGE_CASE_TEXTS[1:],
        generate_adversarial_texts(20_000),
        whitespace_cases,
    ):
        encoded = to_list_array(*library_encoder(tokenizer_json)(pa.array(texts)))
        assert encoded.to_pylist() == encode_with_reference_tokenizer(
            get_tokenizer_path(name), texts
        )


def test_segmentation_is_disabled_for_boundary_sensitive_tokenizers():
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    assert not supports_segmentation(config | {"pre_tokenizer": None})
    assert not supports_segmentation(config | {"normalizer": {"type": "Strip"}})
    assert not supports_segmentation(
        config | {"pre_tokenizer": config["pre_tokenizer"] | {"add_prefix_space": True}}
    )
    assert not supports_segmentation(
        config
        | {"added_tokens": [config["added_tokens"][0] | {"content": "<two words>"}]}
    )


def test_small_cache_does_not_change_token_ids():
    encoder = SegmentEncoder(
        lambda segments: [segment.encode() for segment in segments],
        cut=True,
        memory=2000,
    )
    for text in (random_text(300, seed, vocabulary=400) for seed in range(10)):
        assert bytes(encoder(pa.array([text]))[0].tolist()) == text.encode()
