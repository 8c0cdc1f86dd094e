"""Tokenize batches of texts, deduplicating segments so that each distinct one is encoded only once.

Texts are split into segments at boundaries where the tokenizer itself would split, so a text's token ids are
the concatenation of its segments' ids. Each worker caches the ids of its most frequently used segments.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crewgauge.errors import ConfigError
from crewgauge.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    ranges,
    slice_by_bytes,
)

# The standard pre-tokenization patterns for byte-level BPE and for BPE with end-of-word suffixes.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Size limits for one slice of text, the per-worker cache, and the input to one tokenizer call.
TEXT_SLICE_BYTES = 4 << 20
_MEMORY_BYTES = 40 << 20
_CALL_BYTES = 128 << 10

# Tokenizer steps that split at every segment boundary, and steps that never use context across one.
_SUPPORTED_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

# Both patterns start a pre-token at the last space or newline before a word, and end one after that newline
# and between a letter and punctuation. The UTF-8 lead bytes omitted below can start a whitespace character.
_LETTERS = list(string.ascii_letters.encode())
_WORD_STARTS = [
    *_LETTERS,
    *string.digits.encode(),
    *b'"([|=',
    *range(0xC3, 0xE1),
    *range(0xE4, 0xF5),
]
_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_SPLIT_TABLE = np.zeros((256, 256), np.uint8)
_SPLIT_TABLE[ord(" "), _WORD_STARTS] = _CUT_BEFORE
_SPLIT_TABLE[ord("\n"), _WORD_STARTS] = _CUT_BEFORE | _CUT_BETWEEN
_SPLIT_TABLE[np.ix_(_LETTERS, list(b" \n.,;:!?#$%&*)"))] = _CUT_BETWEEN


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigError(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files."
        )
    return os.path.join(folder, name)


class SegmentEncoder:
    """Caching encoder backed by a function from segments to token ids. If ``cut`` is false, texts are not split."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        cut: bool,
        memory: int = _MEMORY_BYTES,
    ):
        self._encode = encode
        self._cut = cut
        self._memory = memory
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.float32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = (
            find_segment_boundaries(data, text_offsets)
            if self._cut
            else np.unique(text_offsets)
        )
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        ids, offsets = flatten_lists(self._ids_of(dict_encoded.dictionary))
        indices = dict_encoded.indices.to_numpy()
        lengths = np.diff(offsets)[indices]
        return (
            ids[ranges(offsets[indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        matches = pc.index_in(self._segments, value_set=segments)
        hits = pc.indices_nonzero(matches.is_valid()).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))
        self._learn(segments.take(misses))
        self._uses[cache_indices] += 1
        token_ids = self._ids.take(cache_indices)
        while self._segments.nbytes + self._ids.nbytes > self._memory:
            self._forget()
        return token_ids

    def _learn(self, segments: pa.Array) -> None:
        id_arrays = [self._ids]
        for row_slice in slice_by_bytes(segments, _CALL_BYTES):
            encoded = self._encode(segments[row_slice].cast(pa.string()).to_pylist())
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            id_arrays.append(
                to_list_array(
                    ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
                )
            )
        self._ids = pa.concat_arrays(id_arrays)
        self._segments = pa.concat_arrays([self._segments, segments])
        self._uses = np.concatenate([self._uses, np.zeros(len(segments), np.float32)])

    def _forget(self) -> None:
        """Evict the least frequently used quarter of the cache and decay the remaining usage counts."""
        retained = np.sort(np.argsort(-self._uses)[: len(self._uses) * 3 // 4])
        self._segments, self._ids, self._uses = (
            self._segments.take(retained),
            self._ids.take(retained),
            self._uses[retained] * 0.75,
        )


def find_segment_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the segment boundaries in concatenated UTF-8 texts."""
    split_flags = np.zeros(len(data) + 1, np.uint8)
    split_flags[:-2] = _SPLIT_TABLE.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    split_flags[text_offsets - 1] = 0
    is_boundary = (split_flags & _CUT_BEFORE).view(bool)
    is_boundary[1:] |= split_flags[:-1] >= _CUT_BETWEEN
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> SegmentEncoder:
    """Return the worker's cached encoder for a ``tokenizers`` JSON definition.

    The encoder does not add special tokens, truncate or pad. Any tokenizer is supported, but texts are
    segmented only if its steps are known to make that safe.
    """
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    return SegmentEncoder(encode, cut=supports_segmentation(json.loads(definition)))


def supports_segmentation(config: dict) -> bool:
    """Return whether this tokenizer is known to produce the same ids when a text is encoded segment by segment."""
    steps = [
        *_get_stage_steps(config["normalizer"], "normalizers"),
        *_get_stage_steps(config["pre_tokenizer"], "pretokenizers"),
    ]

    def matches_any(step: dict, supported_steps: Sequence[dict]) -> bool:
        return any(required.items() <= step.items() for required in supported_steps)

    def is_segmentation_safe(token: dict) -> bool:
        padded_token = np.frombuffer(f" {token['content']}a".encode(), np.uint8)
        is_split = (
            len(find_segment_boundaries(padded_token, np.array([0, len(padded_token)])))
            > 2
        )
        return not (
            is_split or token["single_word"] or token["lstrip"] or token["rstrip"]
        )

    return (
        any(matches_any(step, _SUPPORTED_PRE_TOKENIZERS) for step in steps)
        and all(
            matches_any(step, _SUPPORTED_PRE_TOKENIZERS + _SUPPORTED_NORMALIZERS)
            for step in steps
        )
        and all(map(is_segmentation_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
