"""Candidate pair verification within a tile: a bounded set of texts with their signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from crewgauge.llm.batches import (
    lengths_to_offsets,
    flatten_lists,
    offsets_to_row_indices,
    ranges,
)
from crewgauge.llm.prefixes import SimilarityConfig
from crewgauge.llm.shingles import build_shingle_id_sets


class Tile:
    """Rows from one or two blocks, with columns ``node``, ``block``, ``text`` and ``signatures``.

    Texts that share a signature form a candidate pair. With two blocks, only cross-block pairs are considered.
    Shingles are compared by their words, not by hashes.
    """

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self._similarity = similarity
        self._nodes = rows["node"].to_numpy()
        self._blocks = rows["block"].to_numpy()
        self._shingles, self._bounds = build_shingle_id_sets(
            rows["text"].combine_chunks(), similarity.width
        )
        self._sizes = np.diff(self._bounds)
        self._marks = np.zeros(int(self._shingles.max()) + 1, bool)
        self._signatures, self._signature_bounds = flatten_lists(
            rows["signatures"].combine_chunks()
        )

    def all_links(self) -> pa.Table:
        """Return every matching pair as ``node``, ``partner`` and their ``shared`` shingle count."""
        edges = [np.empty((3, 0), np.int64)]
        for text_index, candidates in self._candidates():
            matches, overlaps = self._verify(text_index, candidates)
            edges.append(
                [
                    np.full(len(matches), self._nodes[text_index]),
                    self._nodes[matches],
                    overlaps,
                ]
            )
        return pa.table(
            list(np.concatenate(edges, axis=1)), names=["node", "partner", "shared"]
        )

    def joining_links(self, labels: np.ndarray) -> pa.Table:
        """Return edges that merge labels connected by a matching pair. Skips pairs already in the same component."""
        unique_labels, label_indices = np.unique(labels, return_inverse=True)
        roots = np.arange(len(unique_labels))
        for text_index, candidates in self._candidates():
            # Check one representative per component first, so one comparison can merge a near-duplicate cluster.
            representatives = candidates[
                np.unique(roots[label_indices[candidates]], return_index=True)[1]
            ]
            for batch in (
                representatives,
                np.setdiff1d(candidates, representatives, assume_unique=True),
            ):
                current_root = roots[label_indices[text_index]]
                matches, _ = self._verify(
                    text_index, batch[roots[label_indices[batch]] != current_root]
                )
                if len(matches):
                    roots_to_merge = np.append(
                        roots[label_indices[matches]], current_root
                    )
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        relabeled = np.flatnonzero(roots != np.arange(len(unique_labels)))
        return pa.table(
            {"node": unique_labels[relabeled], "root": unique_labels[roots[relabeled]]}
        )

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's index with the indices of its earlier candidates, skipping texts that have none."""
        order = np.argsort(self._signatures, kind="stable")
        postings = offsets_to_row_indices(self._signature_bounds)[order]
        positions = np.argsort(order)
        list_starts = np.searchsorted(self._signatures[order], self._signatures[order])[
            positions
        ]
        cross_block_only = self._blocks.min() != self._blocks.max()
        for text_index, (start, stop) in enumerate(
            zip(self._signature_bounds, self._signature_bounds[1:])
        ):
            mask = np.zeros(text_index, bool)
            mask[
                postings[
                    ranges(
                        list_starts[start:stop],
                        positions[start:stop] - list_starts[start:stop],
                    )
                ]
            ] = True
            if cross_block_only:
                mask &= self._blocks[:text_index] != self._blocks[text_index]
            if mask.any():
                yield text_index, np.flatnonzero(mask)

    def _verify(
        self, text_index: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the Jaccard threshold for the text, and their shared shingle counts."""
        size = self._sizes[text_index]
        candidate_sizes = self._sizes[candidates]
        length_mask = self._similarity.holds(
            np.minimum(size, candidate_sizes), np.maximum(size, candidate_sizes)
        )
        candidates = candidates[length_mask]
        candidate_sizes = candidate_sizes[length_mask]
        if not len(candidates):
            return candidates, candidate_sizes
        probe_shingles = self._shingles[
            self._bounds[text_index] : self._bounds[text_index + 1]
        ]
        self._marks[probe_shingles] = True
        hits = self._marks[
            self._shingles[ranges(self._bounds[candidates], candidate_sizes)]
        ]
        self._marks[probe_shingles] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(candidate_sizes)[:-1], dtype=np.int64
        )
        is_match = self._similarity.holds(overlaps, size + candidate_sizes - overlaps)
        return candidates[is_match], overlaps[is_match]
