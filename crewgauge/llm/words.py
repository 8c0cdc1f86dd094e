"""Tokenize batches of texts and encode their words and word n-grams as integer arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewgauge.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class TokenizedWords:
    """Tokens split on ASCII whitespace. ``codes`` index into ``vocabulary``; ``bounds`` are per-text offsets."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        token_counts = pc.list_value_length(tokens).fill_null(0).to_numpy()
        return cls(
            encoded.indices.to_numpy(),
            lengths_to_offsets(token_counts),
            encoded.dictionary,
        )


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of non-negative 32-bit integers as zero-based ids, one per distinct pair."""
    return (
        pa.array((first.astype(np.int64) << 32) | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def factorize_windows(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Encode the windows of ``width`` codes beginning at ``starts`` as ids, one per distinct window."""
    window_ids = codes[starts]
    for offset in range(1, width):
        window_ids = factorize_pairs(window_ids, codes[starts + offset])
    return window_ids
