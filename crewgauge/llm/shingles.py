"""Word shingles for a batch of texts: hashes for candidate filtering and collision-free IDs for verification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crewgauge.llm.batches import lengths_to_offsets, ranges
from crewgauge.llm.words import TokenizedWords, factorize_windows

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    hashes = (hashes ^ hashes >> 30) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ hashes >> 27) * _MIX_MULTIPLIERS[1]
    return hashes ^ hashes >> 31


def build_shingle_hash_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes and the row offsets. Hashes are stable across batches."""
    codes, starts, offsets, vocabulary = _build_shingle_windows(texts, width)
    words = [*vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )[codes]
    n_windows = max(len(codes) - width + 1, 0)
    hashes = word_hashes[:n_windows].copy()
    for step in range(1, width):
        hashes *= _MIX_MULTIPLIERS[0]
        hashes ^= hashes >> 29
        hashes += word_hashes[step : step + n_windows]
    return deduplicate_within_rows(hashes[starts], offsets)


def build_shingle_id_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle IDs and the row offsets. IDs match if and only if the shingles do."""
    codes, starts, offsets, _ = _build_shingle_windows(texts, width)
    return deduplicate_within_rows(
        factorize_windows(codes, starts, width).copy(), offsets
    )


def deduplicate_within_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row in place and return the deduplicated values with their new row offsets."""
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def _build_shingle_windows(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the word codes, each shingle's start index in them, the per-text shingle offsets and the vocabulary.

    A text with 1 to ``width - 1`` words is padded with an out-of-vocabulary code so that it yields one shingle.
    """
    words = TokenizedWords.of(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    codes = np.insert(
        words.codes, np.repeat(words.bounds[1:], padding), len(words.vocabulary)
    )
    n_shingles = np.maximum(n_words + padding - width + 1, 0)
    return (
        codes,
        ranges(lengths_to_offsets(n_words + padding)[:-1], n_shingles),
        lengths_to_offsets(n_shingles),
        words.vocabulary,
    )
