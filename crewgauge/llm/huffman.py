"""Canonical, length-limited Huffman codes for token ids, with vectorized encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from crewgauge.errors import ConfigError

# Bounds the decoding table, which has an entry for every bit pattern of the maximum code length.
MAX_CODE_LENGTH = 24

_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ConfigError(
            f"{len(used_ids)} ids need a length limit that fits them, up to {MAX_CODE_LENGTH}; got {max_length}."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids]

    # Each level merges the leaves (ids) with packages (pairs) from the level below. Only a leaf mask is stored.
    leaf_masks, merged = [], weights[:0]
    for _ in range(max_length):
        entries = np.concatenate([weights, merged[:-1:2] + merged[1::2]])
        order = np.argsort(entries, kind="stable")
        merged = entries[order]
        leaf_masks.append(order < len(weights))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass(frozen=True, eq=False)
class HuffmanCode:
    """A canonical Huffman code defined by per-id code lengths. Codes are assigned in order of length, then id."""

    lengths: np.ndarray

    def encode(self, ids: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the MSB-first bitstream and the bit offset of every ``block``-th id."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths, dtype=np.uint64)
        offsets = ends - lengths
        # Each code fits in the 64-bit window at the 32-bit word where it starts, and code starts never skip a word.
        shifted_codes = self._codes[ids] >> (offsets & 31)
        word_indices = offsets >> 5
        windows = np.add.reduceat(
            shifted_codes,
            np.concatenate(
                [[0], np.flatnonzero(word_indices[1:] != word_indices[:-1]) + 1]
            ),
        )
        stream = np.zeros(len(windows) + 1, np.uint64)
        stream[:-1] = windows >> 32
        stream[1:] |= windows & 0xFFFFFFFF
        return (
            stream.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8],
            offsets[::block],
        )

    def decode(
        self, encoded: bytes, block_offsets: np.ndarray, block: int, count: int
    ) -> np.ndarray:
        """Decode the first ``count`` ids from the blocks at the given bit offsets, in lockstep using a lookup table."""
        steps = min(block, count)
        padding_bytes = -len(encoded) % 4 + 4 * (steps * self._longest // 32 + 2)
        stream = np.frombuffer(encoded + bytes(padding_bytes), ">u4").astype(np.uint64)
        windows = stream[:-1] << 32 | stream[1:]
        offsets = block_offsets.astype(np.uint64)
        entries = np.empty((steps, len(offsets)), np.uint32)
        for step in range(steps):
            lookahead = (
                windows[(offsets >> 5).view(np.int64)]
                << (offsets & 31)
                >> (64 - self._longest)
            )
            entries[step] = self._table[lookahead.view(np.int64)]
            offsets += entries[step] & ((1 << _LENGTH_BITS) - 1)
        return entries.T.ravel()[:count] >> _LENGTH_BITS

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def _order(self) -> np.ndarray:
        return np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        increments = np.uint64(1) << (64 - self.lengths[self._order].astype(np.uint64))
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._order[1:]] = np.cumsum(increments[:-1])
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, which maps each lookahead bit pattern to the next id and its code length."""
        lengths = self.lengths[self._order].astype(np.int64)
        return np.repeat(
            self._order << _LENGTH_BITS | lengths, 1 << (self._longest - lengths)
        ).astype(np.uint32)
