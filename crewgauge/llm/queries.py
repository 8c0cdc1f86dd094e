"""Predefined queries that run the corpus operators on a folder containing ``documents`` and ``pages``.

Each query applies one operator to a whole table and returns compact output, with digests in place of texts
and token IDs, so that runs or implementations can be compared. Where the result can be expressed in SQL,
the constant next to the function holds the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.llm.byte_bpe import round_trip
from crewgauge.llm.corpus import document_text, new_scratch_path
from crewgauge.llm.credentials import DETECTORS, scan_secrets
from crewgauge.llm.exact_dedup import find_exact_duplicates, sha256
from crewgauge.llm.jaccard import find_near_duplicates
from crewgauge.llm.packing import pack_documents
from crewgauge.llm.quality import assess_quality
from crewgauge.llm.sharding import shuffle_into_shards
from crewgauge.llm.token_counts import count_tokens
from crewgauge.llm.token_files import read_token_files, write_token_files
from crewgauge.llm.tokenizing import get_tokenizer_path
from crewgauge.llm.warc_reader import read_archives, resolve_revisits
from crewgauge.llm.warc_writer import PAGE_ID_FIELD, write_archives
from crewgauge.operators.lineage import materialize
from crewgauge.sources.extracts import read_extract

DOCUMENTS = "documents"
PAGES = "pages"

# Vocabulary files in the directory given by TOKENIZER_DIR.
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SHARDS = 40
SHARD_ROW_OVERHEAD_BYTES = 16
TOKEN_FILE_END_ID = 2
PACKING_END_ID = 1
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024


def query_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each record, with revisits resolved."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_extract(spark, folder, PAGES), archive_dir)
    records = read_archives(spark, archive_dir).select(
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha256(F.col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(
        materialize(records).frame, "page_id", *payload_cols
    ).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN first_id = page_id OR strlen(payload) < 100 THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN first_id END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id FROM pages)
"""


def query_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    groups = find_exact_duplicates(read_extract(spark, folder, DOCUMENTS))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""


def query_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts for each strong secret kind, a digest of the strong spans, and all spans.

    A strong span covers its whole match, so an assignment span starts at the keyword.
    """
    kinds = F.lit([detector.kind for detector in DETECTORS])

    def normalize_span(span: Column) -> Column:
        start = (
            F.when(span.strong, span.match_start).otherwise(span.start).alias("start")
        )
        rank = F.array_position(kinds, span.kind).alias("rank")
        return F.struct(
            start, rank, *(span[name].alias(name) for name in ("end", "kind", "strong"))
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = scan_secrets(read_extract(spark, folder, DOCUMENTS))
    return scanned.withColumn(
        "spans", F.sort_array(F.transform("spans", normalize_span))
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha256(format_spans(F.filter("spans", lambda span: span.strong))).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def query_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token IDs and decoded text."""
    return round_trip(
        read_extract(spark, folder, DOCUMENTS), get_tokenizer_path(BYTE_RANKS)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def query_shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 40 shards balanced by row count."""
    content = document_text().cast("binary")
    return shuffle_into_shards(
        read_extract(spark, folder, DOCUMENTS).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.length(content).cast("long") + SHARD_ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def query_token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token IDs to Huffman-coded files, read them back and summarize each document."""
    token_dir = new_scratch_path(spark, "tokens")
    docs = read_extract(spark, folder, DOCUMENTS)
    write_token_files(
        docs, token_dir, get_tokenizer_path(WORD_TOKENIZER), TOKEN_FILE_END_ID
    )
    tokens_df = read_token_files(spark, token_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def query_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking texts at 80%+ Jaccard similarity on five-word shingles."""
    components = find_near_duplicates(read_extract(spark, folder, DOCUMENTS))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def query_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and adaptive fences."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = assess_quality(read_extract(spark, folder, DOCUMENTS))
    return results.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def query_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document chunks and their positions in packed 2048-token sequences."""
    docs = read_extract(spark, folder, DOCUMENTS)
    chunks = pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def query_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds 1024 tokens."""
    counted = count_tokens(
        read_extract(spark, folder, DOCUMENTS), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
