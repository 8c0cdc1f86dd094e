"""Count shingle frequencies across a corpus and use them to build prefix signatures for each text.

Texts are hash-partitioned into bundles of a few megabytes, and shingles into hash ranges. A bundle sends each
range one packed row with its distinct shingles and their counts, and receives a one-byte frequency level per
shingle. Each shingle therefore costs about five bytes of shuffle, and a frequent one is sent once per bundle.

Within a range, shingles are identified by a 32-bit key. A range holds a few million keys at any corpus size, so
collisions are rare. A collision only overestimates the frequency of both shingles and causes no false negatives.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.llm.batches import (
    ROW_BYTES,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
)
from crewgauge.llm.corpus import (
    IDENTITY_TYPE,
    document_text,
    add_package_to_worker_path,
    identity,
)
from crewgauge.llm.prefixes import UNIQUE_LEVEL, SimilarityConfig, frequency_levels
from crewgauge.llm.shingles import build_shingle_hash_sets
from crewgauge.operators.skew import hot_keys, shuffle_partitions

_BUNDLE_BYTES = 3 << 20
_BUNDLES_PER_RANGE = 4

# Node ID layout, from high to low bits: text rarity score, bundle ID, index within the bundle.
_BUNDLE_BITS, _PLACE_BITS = 30, 24

_INDEX_SCHEMA = f"identity {IDENTITY_TYPE}, node long, n_shingles long, text string, signatures array<long>"


def build_prefix_index(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``identity``, ``node`` and ``n_shingles`` per row, plus ``text`` and ``signatures`` for candidates.

    Identical texts in a bundle share a node ID, and only the first can be a candidate. A text is pruned if it
    has more unique shingles than a matching text may be missing. Texts with more frequent shingles get smaller
    node IDs, so the smallest node among near-duplicates is representative. Texts without words get a null node.
    """
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    texts = docs.select(identity(), document_text())
    total_bytes = (
        texts.select(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    )
    n_bundles = max(math.ceil(total_bytes / _BUNDLE_BYTES), shuffle_partitions(spark))
    n_ranges = max(n_bundles // _BUNDLES_PER_RANGE, shuffle_partitions(spark))

    # Co-locate duplicates in one bundle, but spread out hot keys that would make it too large.
    partition_key = F.col("identity.text_hash")
    if skewed_keys := hot_keys(texts, partition_key):
        partition_key = F.when(
            partition_key.isin(*skewed_keys), F.xxhash64("identity")
        ).otherwise(partition_key)
    bundled = texts.withColumn("bundle", F.pmod(partition_key, F.lit(n_bundles)))

    def count_keys(rows: pa.Table) -> pa.Table:
        return _Bundle(rows, similarity, n_ranges).tally()

    def build_index_rows(rows: pa.Table, range_levels: pa.Table) -> pa.Table:
        return _Bundle(rows, similarity, n_ranges).sign(range_levels)

    counts = bundled.groupBy("bundle").applyInArrow(
        count_keys, "sender long, range long, keys binary, counts binary"
    )
    levels = counts.groupBy("range").applyInArrow(
        _compute_range_levels, "sender long, range long, levels binary"
    )
    return (
        bundled.groupBy("bundle")
        .cogroup(levels.groupBy("sender"))
        .applyInArrow(build_index_rows, _INDEX_SCHEMA)
    )


class _Bundle:
    """Shingle sets for the distinct texts in a bundle, independent of input row order."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig, n_ranges: int):
        self._rows, self._similarity = rows, similarity
        self._number = rows["bundle"][0].as_py()
        self._texts = rows["text"].unique().sort()
        self._tokens, self._bounds = build_shingle_hash_sets(
            self._texts, similarity.width
        )
        self._keys = (
            self._tokens >> 32
        ) * n_ranges >> 32 << 32 | self._tokens & 0xFFFFFFFF

    def tally(self) -> pa.Table:
        """Return one row per hash range, with its keys and their counts in this bundle."""
        keys, counts = np.unique(self._keys, return_counts=True)
        range_ids, range_sizes = np.unique(keys >> 32, return_counts=True)
        columns = {
            "sender": np.full(len(range_ids), self._number),
            "range": range_ids.astype(np.int64),
            "keys": to_binary_array(
                keys.astype(np.uint32), lengths_to_offsets(range_sizes)
            ),
            "counts": to_binary_array(
                counts.astype(np.uint32), lengths_to_offsets(range_sizes)
            ),
        }
        return pa.table(columns)

    def sign(self, range_levels: pa.Table) -> pa.Table:
        """Build the index rows from the frequency levels, which must follow the key order emitted by ``tally``."""
        levels = flatten_bytes(
            range_levels.sort_by("range")["levels"].combine_chunks()
        )[0]
        levels = levels[np.unique(self._keys, return_inverse=True)[1]]
        sizes = np.diff(self._bounds)
        is_candidate = (sizes > 0) & (
            self._sum_per_text(levels == UNIQUE_LEVEL) <= self._similarity.slack(sizes)
        )
        signatures = [
            (
                self._similarity.signatures(
                    self._tokens[start:stop], levels[start:stop]
                )
                if eligible
                else None
            )
            for eligible, start, stop in zip(
                is_candidate, self._bounds, self._bounds[1:]
            )
        ]
        rarity = 511 - 2 * self._sum_per_text(levels) // np.maximum(sizes, 1)
        node_ids = (rarity << _BUNDLE_BITS | self._number) << _PLACE_BITS | np.arange(
            len(sizes)
        )

        text_indices = pc.index_in(self._rows["text"], self._texts).to_numpy()
        is_representative = np.zeros(len(text_indices), bool)
        is_representative[np.unique(text_indices, return_index=True)[1]] = is_candidate
        candidate_indices = pa.array(text_indices, mask=~is_representative)
        columns = {
            "identity": self._rows["identity"].cast(
                pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
            ),
            "node": pa.array(node_ids, mask=sizes == 0).take(text_indices),
            "n_shingles": sizes[text_indices],
            "text": self._texts.take(candidate_indices),
            "signatures": pa.array(signatures, pa.list_(pa.int64())).take(
                candidate_indices
            ),
        }
        return pa.table(columns)

    def _sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self._bounds])


def _compute_range_levels(tallies: pa.Table) -> pa.Table:
    """Sum the partial counts in a hash range and return the frequency levels of each bundle's keys."""
    keys, byte_offsets = flatten_bytes(tallies["keys"].combine_chunks())
    counts = flatten_bytes(tallies["counts"].combine_chunks())[0].view(np.uint32)
    key_indices = np.unique(keys.view(np.uint32), return_inverse=True)[1]
    levels = frequency_levels(np.bincount(key_indices, counts))[key_indices]
    return tallies.select(["sender", "range"]).append_column(
        "levels", to_binary_array(levels, byte_offsets // 4)
    )
