"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

1. Compute signatures from each text's extended prefix. Similar texts always share at least one.
2. Cluster texts by shared signatures and assign the clusters to blocks of bounded size. A large cluster is
   split across blocks, and its most representative text, the hub, is replicated to each of them.
3. Verify candidates within each block. This resolves groups of very similar texts of any size in linear time.
4. Compare texts that still share a signature across different components and blocks in a tile for that
   pair of blocks. Candidates are never capped, so no match is missed.

Candidate pairs are never materialized as rows; they exist only inside the task that verifies them.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from crewgauge.llm.components import connected_components
from crewgauge.llm.corpus import filter_by_identity, salted_lookup_join, store
from crewgauge.llm.prefix_index import build_prefix_index
from crewgauge.llm.prefixes import SimilarityConfig
from crewgauge.llm.tiles import Tile
from crewgauge.operators.lineage import materialize
from crewgauge.operators.skew import shuffle_partitions
from crewgauge.workspace import scratch_folder

BLOCK_SHINGLES = 1 << 18

# Fixed overhead added to each text's shingle count, which bounds the number of texts in a block.
_TEXT_WEIGHT = 128


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``kept`` and ``identity`` per row.

    Texts are compared as sets of word shingles, with A-Z lowercased; a text shorter than the shingle size is
    one shingle. ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.

    A text that is null or has no words has no shingles and forms a singleton component. Null ids are ordered
    last. Repeated rows get the same result. If different texts share the smallest id, only one is kept.
    Other columns are ignored. Empty input gives empty output.
    """
    with scratch_folder(docs.sparkSession) as scratch_path:
        index = store(build_prefix_index(docs, similarity), scratch_path)
        roots = _find_components(index, similarity, block_shingles)
        doc_nodes = index.select("node", "identity", "n_shingles")
        labelled = materialize(
            _with_component_labels(doc_nodes.filter("node IS NOT NULL"), roots)
        ).frame
        singletons = materialize(doc_nodes.filter("node IS NULL")).frame
    canonical_identity = F.min(F.struct(F.col("identity.doc_id").isNull(), "identity"))[
        "identity"
    ]
    components = labelled.groupBy("label").agg(
        canonical_identity.alias("first"), F.count("*").alias("component_size")
    )
    return (
        salted_lookup_join(labelled, components, ["label"])
        .unionByName(
            singletons.selectExpr("*", "identity AS first", "1L AS component_size"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "identity.doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "component_size",
            "identity = first AS kept",
            "identity",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per near-duplicate component, with all its columns unchanged."""
    return filter_by_identity(
        docs, find_near_duplicates(docs, similarity).filter("kept")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of similar texts, and the mapping from documents to nodes.

    Pairs have ``node``, ``partner`` and their ``shared`` shingle count. The mapping has ``doc_id``, ``node`` and
    ``n_shingles``; documents with the same node are duplicates and are not expanded into pairs. The pair count
    is quadratic in near-duplicate group size, so prefer ``find_near_duplicates`` if only the groups are needed.
    """
    index = store(build_prefix_index(docs, similarity))
    block_assignments = _place(index, block_shingles).withColumn("label", F.col("node"))
    tile_assignments = block_assignments.selectExpr(
        "block AS low", "block AS high", "node"
    ).union(_find_cross_block_candidates(index, block_assignments))

    def verify_candidates(table: pa.Table) -> pa.Table:
        return Tile(table, similarity).all_links()

    pairs = _group_by_tile(
        tile_assignments.join(block_assignments, "node"), index
    ).applyInArrow(verify_candidates, "node long, partner long, shared long")
    return pairs, index.select("identity.doc_id", "node", "n_shingles")


def _find_components(
    index: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""

    def verify_candidates(table: pa.Table) -> pa.Table:
        return Tile(table, similarity).joining_links(table["label"].to_numpy())

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        return _group_by_tile(tile_assignments, index).applyInArrow(
            verify_candidates, "node long, root long"
        )

    block_assignments = _place(index, block_shingles)
    block_members = block_assignments.selectExpr(
        "block", "explode(array(node, hub)) AS node"
    ).distinct()
    roots = connected_components(
        find_edges(
            block_members.selectExpr(
                "*", "block AS low", "block AS high", "node AS label"
            )
        )
    )

    labelled = materialize(_with_component_labels(block_assignments, roots)).frame
    cross_block_candidates = materialize(_find_cross_block_candidates(index, labelled))
    if not cross_block_candidates.rows:
        return roots
    return connected_components(
        find_edges(cross_block_candidates.frame.join(labelled, "node")).union(roots)
    )


def _place(index: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a ``hub`` and a ``block`` to each candidate ``node``."""
    postings = _build_postings(index)
    shared_signatures = (
        postings.groupBy("signature")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    anchors = (
        salted_lookup_join(postings, shared_signatures.drop("n"), ["signature"])
        .groupBy("node")
        .agg(F.min("anchor"))
    )
    members = _with_component_labels(
        index.filter("signatures IS NOT NULL"), connected_components(anchors)
    )
    members = members.selectExpr(
        "node", "label AS hub", f"n_shingles + {_TEXT_WEIGHT} AS weight"
    )
    members = materialize(members, weight=F.sum("weight"))

    # Size blocks to be half full on average, leaving headroom for uneven hash distribution.
    min_blocks = math.ceil(2 * (members.metrics["weight"] or 0) / block_shingles)
    num_blocks = max(min_blocks, shuffle_partitions(index.sparkSession))
    blocks_per_hub = members.frame.groupBy("hub").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("span")
    )
    block = (
        F.pmod(F.xxhash64("hub"), F.lit(num_blocks))
        + F.pmod(F.xxhash64("node"), "span")
    ) % num_blocks
    return materialize(
        salted_lookup_join(members.frame, blocks_per_hub, ["hub"]).select(
            "node", "hub", block.alias("block")
        )
    ).frame


def _find_cross_block_candidates(index: DataFrame, labelled: DataFrame) -> DataFrame:
    """For each block pair (``low``, ``high``), find each ``node`` that shares a signature across blocks and labels.

    Every such pair of nodes includes one outside the signature's majority label, flagged as ``stray``. Only blocks
    with these minority nodes are paired with other blocks, so a large component with a few outliers stays cheap.
    """
    postings = _build_postings(index)
    multi_label_signatures = (
        postings.join(labelled, "node")
        .groupBy("signature", "label")
        .count()
        .groupBy("signature")
        .agg(F.max_by("label", "count").alias("majority"), F.count("*").alias("labels"))
        .filter("labels > 1")
    )
    block_postings = (
        salted_lookup_join(
            postings, materialize(multi_label_signatures).frame, ["signature"]
        )
        .join(labelled, "node")
        .groupBy(
            "signature", "block", (F.col("label") != F.col("majority")).alias("stray")
        )
        .agg(F.collect_list("node").alias("nodes"))
    )
    block_postings = materialize(block_postings).frame
    minority_postings = block_postings.filter("stray").selectExpr(
        "signature", "block AS stray_block", "nodes AS stray_nodes"
    )
    return (
        salted_lookup_join(block_postings, minority_postings, ["signature"])
        .filter("IF(stray, block < stray_block, block != stray_block)")
        .groupBy(
            F.least("block", "stray_block").alias("low"),
            F.greatest("block", "stray_block").alias("high"),
        )
        .agg(
            F.array_distinct(
                F.flatten(F.collect_list(F.concat("nodes", "stray_nodes")))
            ).alias("nodes")
        )
        .select("low", "high", F.explode("nodes").alias("node"))
    )


def _group_by_tile(tile_assignments: DataFrame, index: DataFrame) -> GroupedData:
    candidates = index.filter("signatures IS NOT NULL").select(
        "node", "text", "signatures"
    )
    return tile_assignments.join(candidates, "node").groupBy("low", "high")


def _build_postings(index: DataFrame) -> DataFrame:
    return index.select("node", F.explode("signatures").alias("signature"))


def _with_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("label", F.coalesce("root", "node"))
        .drop("root")
    )
