from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from crewgauge.llm import queries, sketches
from crewgauge.llm.quality import assess_quality, filter_by_quality
from tests.builders import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_doc_id,
    documents,
    random_text,
    sample_texts,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(spark, sample_folder):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\nx\n x\n \n \nx\r\nx",
        "a b",
        "c a b c",
        random_text(300_000, 1, vocabulary=200),
    ]
    texts += sample_texts(sample_folder).values()
    expected = {
        doc_id: compute_base_metrics(text or "") for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_doc_id(assess_quality(documents(spark, texts)), *BASE_METRIC_COLUMNS)
        == expected
    )


def test_predictions_match_labels(spark, large_folder):
    predictions = collect_by_doc_id(
        queries.query_document_quality(spark, large_folder).filter("NOT base_failed"),
        "kept",
    )
    labels = [
        row
        for row in pq.read_table(f"{large_folder}/labels.parquet").to_pylist()
        if row["doc_id"] in predictions
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]] == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > 0.99
        )


def test_thresholds_are_computed_per_language_and_source(spark, no_broadcasts):
    def make_symbol_heavy_text(seed):
        return random_text(100, seed).replace(" ", " * ", 40)

    rows = [(random_text(100, seed), "en", "news") for seed in range(400)]
    rows += [(make_symbol_heavy_text(seed), "en", "forum") for seed in range(60)]
    rows += [(make_symbol_heavy_text(seed), "xx", f"tiny{seed}") for seed in range(60)]
    probes = [
        ("en", "news"),
        ("en", "forum"),
        ("en", "tiny"),
        ("xx", "news"),
        (None, None),
    ]
    texts, langs, sources = zip(
        *rows, *((make_symbol_heavy_text(99), *probe) for probe in probes)
    )
    kept_by_id = collect_by_doc_id(
        assess_quality(documents(spark, texts, lang=langs, source=sources)), "kept"
    )
    assert all(kept_by_id[doc_id] for doc_id in range(len(rows)))
    assert [kept_by_id[len(rows) + probe] for probe in range(len(probes))] == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    df = spark.range(20_000).selectExpr(
        "id % 7 AS part", "0 AS whole", "IF(id % 10 = 0, 0, exp(id / 2000)) AS value"
    )
    merged_df = sketches.merge(
        sketches.build_sketches(df, ["whole", "part"], "value"), ["whole"]
    )
    assert sorted(merged_df.collect()) == sorted(
        sketches.build_sketches(df, ["whole"], "value").collect()
    )
    estimated = sketches.estimate_quantiles(
        merged_df, ["whole"], low=0.05, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(df.toArrow()["value"], [0.05, 0.5, 0.99], method="inverted_cdf")
    assert estimated[2:] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


def test_filter_preserves_duplicate_rows_and_all_columns(spark):
    texts = [
        random_text(80, 1),
        random_text(80, 1),
        random_text(80, 2),
        None,
        "short",
        random_text(80, 3).replace(" ", "### "),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, None, 4, 5, 6]),
        "kept",
        "n_words",
        "counts",
        "corpus",
    )
    expected = docs_df.filter("doc_id IS NULL OR doc_id = 1").collect()
    assert sorted(filter_by_quality(docs_df).collect(), key=str) == sorted(
        expected, key=str
    )


def test_empty_input(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []
    assert assess_quality(documents(spark, [])).collect() == []


def test_threshold_join_avoids_nested_loop_and_metric_recomputation(spark):
    plan = get_physical_plan(filter_by_quality(documents(spark, [random_text(60, 1)])))
    assert "NestedLoop" not in plan
    assert plan.count("ArrowEvalPython") == 1
