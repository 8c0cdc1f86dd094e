"""Exact deduplication that avoids partition skew when one text dominates a corpus.

Duplicates are aggregated in three stages: within each input partition, within salted digest groups, and
across salts. Every stage groups by the full text as well as its digest, so a hash collision never merges
different texts. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.llm.corpus import (
    document_text,
    identity,
    filter_by_identity,
    salted_lookup_join,
)
from crewgauge.operators.lineage import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Unnormalized whitespace that can remain after replacing line feeds and double spaces with single spaces.
_RARE_WHITESPACE = ("  ", "\t", "\v", "\f", "\r")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as a lowercase hex string."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``identity`` for each input row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null is
    treated as empty. The smallest id in each group is kept, with nulls ordered last. Repeated rows all count
    toward ``group_size`` and get the same result. Other columns are ignored. Empty input gives empty output.
    """
    hashed = _normalize_whitespace(docs).select(
        "identity",
        "identity.doc_id",
        "content",
        digest(F.col("content")).alias("digest"),
    )

    # A digest with no collision is sufficient as the join key, so retain the text only for colliding digests.
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = (
        aggregate_duplicates(hashed, salts)
        .withColumn("contested", F.when(has_collision, F.col("content")))
        .drop("content")
    )
    groups = materialize(groups, collisions=F.count("contested"))
    if groups.metrics["collisions"]:
        members = salted_lookup_join(hashed, groups.frame, ["digest"]).filter(
            "contested IS NULL OR contested = content"
        )
    else:
        members = salted_lookup_join(
            materialize(hashed.drop("content")).frame, groups.frame, ["digest"]
        )

    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "identity"
    )


def aggregate_duplicates(df: DataFrame, salts: int) -> DataFrame:
    """Group by ``digest`` and ``content``, returning the minimum ``doc_id`` as ``keep_id`` and the ``group_size``.

    The salt is constant within an input partition, so map-side partial aggregation deduplicates locally:
    a partition shuffles each distinct text once. A salted group then receives a text from at most one
    in ``salts`` partitions, and the final aggregation receives at most ``salts`` rows per text.
    """
    salted = df.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    partial_aggregates = salted.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return (
        partial_aggregates.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 256) -> DataFrame:
    """Return exactly one row per duplicate group, with all its columns unchanged."""
    # Rows that share the smallest id in their group may still differ in whitespace.
    kept_groups = (
        find_exact_duplicates(docs, salts).filter("kept").groupBy("digest", "doc_id")
    )
    canonical_identity = F.struct(
        "doc_id", F.min("identity.text_hash").alias("text_hash")
    )
    return filter_by_identity(
        docs, kept_groups.agg(canonical_identity.alias("identity"))
    )


def _normalize_whitespace(docs: DataFrame) -> DataFrame:
    """Return each row's ``identity`` and ``content``, its text with whitespace runs collapsed to one space.

    Literal replacements handle line and paragraph breaks at a tenth of the regex's cost. The regex handles the rest.
    """
    single_line = F.replace(document_text(), F.lit("\n"), F.lit(" "))
    preprocessed = docs.select(
        identity(), F.replace(single_line, F.lit("  "), F.lit(" ")).alias("text")
    )
    text = F.col("text")
    normalized_text = F.when(
        reduce(or_, map(text.contains, _RARE_WHITESPACE)),
        F.regexp_replace(text, _WHITESPACE_PATTERN, " "),
    )
    return preprocessed.select(
        "identity", normalized_text.otherwise(text).alias("content")
    )
