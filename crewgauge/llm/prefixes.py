"""Prefix filtering with token combinations (the k-wise signatures of Wang et al., SIGMOD 2016).

Every set sorts its tokens in the same global order, rarest first. A set can be missing only a bounded number of
a similar set's tokens, so their prefixes must overlap. However, a frequent token would generate many candidate
pairs. For high-frequency classes, the prefix is therefore extended until similar sets must share k tokens, and
the much more selective k-token combinations are indexed instead.

Each class is hashed into buckets, and combinations are formed within a bucket. The bucket count grows with the
set size, which keeps the signature count linear in that size. Given n tokens in a bucket, a set that shares no
combination is missing at least n - k + 1 of them. The prefix ends once this total exceeds what a match allows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crewgauge.errors import ConfigError
from crewgauge.llm.batches import ranges
from crewgauge.llm.shingles import mix_hashes

UNIQUE_LEVEL = 0

_LEVELS_PER_DOUBLING = 4


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one-byte levels on a log scale. Only a count of 1 maps to ``UNIQUE_LEVEL``."""
    return np.ceil(_LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.uint8)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria for two texts: a Jaccard similarity of at least ``percent`` over ``width``-word shingles.

    ``class_limits`` are the document frequencies above which shingles are indexed in pairs, triples and so
    on. They affect performance only, not results.
    """

    percent: int = 80
    width: int = 5
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.width < 1
            or min(self.class_limits, default=1) < 1
        ):
            raise ConfigError(
                "percent must lie in 1..100, and the width and the class limits be positive."
            )

    def holds(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * union_size

    def slack(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum number of tokens in a set of this size that a matching set may be missing."""
        return size * (100 - self.percent) // 100

    def signatures(self, tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the signatures of a set. Similar sets are guaranteed to share at least one."""
        order = np.lexsort((tokens, levels))
        tokens, levels = tokens[order], levels[order]
        # Matching sets must use the same buckets, so generate signatures for each size scale a match may have.
        scales = range(
            (len(tokens) - self.slack(len(tokens))).bit_length() - 1,
            len(tokens).bit_length(),
        )
        parts = [
            self._sign(tokens, levels, n_buckets)
            for n_buckets in {self._cells(1 << scale) for scale in scales}
        ]
        return np.unique(np.concatenate(parts)).view(np.int64)

    def _cells(self, size: int) -> int:
        """Return the buckets per class (possibly 0), capped so sets at least this large have a long enough prefix."""
        bucket_overhead = sum(range(len(self.class_limits) + 1))
        return min(
            max(self.slack(size) // 2, 1),
            (size - self.slack(size) - 1) // max(bucket_overhead, 1),
        )

    def _sign(
        self, tokens: np.ndarray, levels: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        limits = frequency_levels(np.sort(self.class_limits if n_buckets else ()))
        arity = np.searchsorted(limits, levels) + 1
        bucket = arity * n_buckets + (tokens % max(n_buckets, 1)).astype(np.int64)
        bucket_order = np.argsort(bucket, kind="stable")
        rank_in_bucket = np.arange(len(bucket)) - np.searchsorted(
            bucket[bucket_order], bucket[bucket_order]
        )
        last_index = np.sort(bucket_order[rank_in_bucket >= arity[bucket_order] - 1])[
            self.slack(len(tokens))
        ]

        prefix = bucket_order[
            (bucket_order <= last_index) & (levels[bucket_order] != UNIQUE_LEVEL)
        ]
        tokens = tokens[prefix]
        arity = arity[prefix]
        ends = np.searchsorted(bucket[prefix], bucket[prefix], "right")
        hashes = tokens
        cursors = np.arange(len(prefix))
        signatures = []
        for k in range(1, len(limits) + 2):
            is_complete = arity[cursors] == k
            signatures.append(hashes[is_complete])
            hashes = hashes[~is_complete]
            cursors = cursors[~is_complete]
            n_extensions = ends[cursors] - cursors - 1
            cursors = ranges(cursors + 1, n_extensions)
            hashes = np.repeat(mix_hashes(hashes), n_extensions) + tokens[cursors]
        return np.concatenate(signatures)
