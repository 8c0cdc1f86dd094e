"""Corpus pipeline: filter, deduplicate and redact raw documents, then pack them into training sequences.

Each stage takes ``(spark, docs, folder)`` and processes the full output of the previous stage. All but the
last preserve the document schema. Each result is written as Parquet to a shared folder and read back,
so losing an executor recomputes at most the current stage.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from crewgauge.llm.corpus import new_scratch_path, store
from crewgauge.llm.credentials import redact_secrets
from crewgauge.llm.exact_dedup import drop_exact_duplicates
from crewgauge.llm.jaccard import drop_near_duplicates
from crewgauge.llm.packing import pack_documents
from crewgauge.llm.quality import filter_by_quality
from crewgauge.llm.queries import (
    BYTE_TOKENIZER,
    DOCUMENTS,
    PACKING_END_ID,
    SEQUENCE_TOKENS,
)
from crewgauge.llm.tokenizing import get_tokenizer_path
from crewgauge.session import build_session
from crewgauge.sources.extracts import read_extract


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or an outlier for its language and source."""
    return filter_by_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id per cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets and their linked parts with a marker. No rows are dropped, and clean rows are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document chunk, with token ids and sequence position. Empty text yields only the EOS id."""
    return pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``folder``. Empty input produces an empty result.

    Each stage's output is saved under its name in ``output_dir``, which defaults to a new shared scratch path.
    """
    docs = read_extract(spark, folder, DOCUMENTS)
    output_dir = output_dir or new_scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("folder", help="where documents.parquet is")
    parser.add_argument(
        "results", help="a new shared folder for the table of each stage"
    )
    options = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, options.folder, options.results)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{options.results}/{name}').count()} rows")


if __name__ == "__main__":
    main()
