"""Quality filtering with thresholds that adapt to each language and source.

Signal distributions vary: German words are longer than English ones, and a programming forum has more symbols
than a newspaper. Each signal therefore gets a quantile sketch per language and source. Outlier thresholds
(Tukey fences) are derived from the interquartile range (IQR) and joined back onto the documents. Unlike a
percentile cutoff, a fence rejects nothing in a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewgauge.functions.names import find_field
from crewgauge.llm import sketches
from crewgauge.llm.batches import (
    flatten_bytes,
    offsets_to_row_indices,
    ranges,
    release_memory,
    slice_by_bytes,
)
from crewgauge.llm.corpus import (
    document_id,
    document_text,
    add_package_to_worker_path,
    unpack_row,
    pack_row,
)
from crewgauge.llm.words import TokenizedWords, factorize_pairs, factorize_windows
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_SLICE_BYTES = 1 << 20
_SKETCH_KEYS = ("lang", "source", "signal")
_GROUPING_LEVELS = {"of_source": ["lang", "source"], "of_language": ["lang"]}


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, checked for high outliers and, if ``two_sided``, for low outliers too.

    ``least_spread`` is a lower bound on the IQR. It applies, for example, when nearly all documents in a
    group have the value 0.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two global base rules and the adaptive fences.

    Fences lie ``spreads`` times the IQR beyond the quartiles. A source with fewer than ``min_documents`` in a
    language falls back to the language's fences, and a language below that minimum to the corpus-wide fences.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    min_documents: int = 50
    signals: tuple[QualitySignal, ...] = (
        QualitySignal(
            "word_length", "word_chars", "n_words", least_spread=0.5, two_sided=True
        ),
        QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.05),
        QualitySignal("repeated_lines", "n_dup_lines", "n_lines", least_spread=0.15),
        QualitySignal(
            "repeated_words", "n_repeat_words", "n_words", least_spread=0.125
        ),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``COUNT_COLUMNS``, ``base_failed``, ``outliers`` and ``kept`` per row.

    ``outliers`` lists the signals outside their fences; the bounds are inclusive. Null and empty texts have no
    words and fail the base rules. A null or missing language or source is treated as an empty string.
    Duplicate rows are each counted and get the same result. Empty input returns an empty DataFrame.
    """
    metrics_df = materialize(measure(docs, rules, document_id())).frame
    return apply_fences(metrics_df, sketch_signals(metrics_df, rules), rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns.

    Metrics are computed twice, once for the sketches and once for filtering, to avoid shuffling the texts.
    """
    sketches_df = sketch_signals(measure(docs, rules), rules)
    return unpack_row(
        apply_fences(measure(docs, rules, pack_row()), sketches_df, rules).filter(
            "kept"
        )
    )


def measure(docs: DataFrame, rules: QualityRules, *passthrough: Column) -> DataFrame:
    """Return the passthrough columns, ``lang``, ``source``, ``COUNT_COLUMNS`` and ``base_failed`` per row."""
    add_package_to_worker_path(docs.sparkSession)
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in downstream filters.
    count_udf = F.arrow_udf(_count_batches, schema).asNondeterministic()
    group_cols = [
        F.coalesce(
            (
                F.col(name).cast("string")
                if find_field(docs.schema, name)
                else F.lit(None)
            ),
            F.lit(""),
        ).alias(name)
        for name in ("lang", "source")
    ]
    counted = docs.select(
        *passthrough, *group_cols, count_udf(document_text()).alias("counts")
    ).select("*", "counts.*")
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return counted.drop("counts").withColumn("base_failed", base_failed)


def sketch_signals(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from documents that pass the base rules."""
    values = [
        F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
        for signal in rules.signals
    ]
    signals_df = metrics_df.filter("NOT base_failed").select(
        "lang", "source", F.inline(F.array(*values))
    )
    return sketches.build_sketches(signals_df, _SKETCH_KEYS, "value")


def apply_fences(
    metrics_df: DataFrame, sketches_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add ``outliers`` and ``kept``. The sketches may be loaded from storage or be a union of several sets."""
    has_multiple_values = {key: F.min(key) != F.max(key) for key in ("lang", "source")}
    merged = materialize(
        sketches.merge(sketches_df, _SKETCH_KEYS), **has_multiple_values
    )
    # Skip redundant levels: a single source has its language's fences, and a single language has the corpus's.
    levels = {
        level: keys
        for level, keys in _GROUPING_LEVELS.items()
        if merged.metrics[keys[-1]]
    }
    df = metrics_df
    for level, keys in levels.items():
        fences_df = fences(merged.frame, keys, rules, rules.min_documents)
        df = join_lookup(df, fences_df.withColumnRenamed("fences", level), keys)
    df = df.withColumn(
        "of_corpus", materialize(fences(merged.frame, [], rules)).frame.scalar()
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        fence = F.coalesce(*levels, "of_corpus")[signal.name]
        too_low = (signal.value < fence["low"]) & F.lit(signal.two_sided)
        return F.when(too_low | (signal.value > fence["high"]), signal.name)

    df = df.select(
        *metrics_df.columns,
        F.array_compact(F.array(*map(flag_outlier, rules.signals))).alias("outliers"),
    )
    return df.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def fences(
    sketches_df: DataFrame, keys: list[str], rules: QualityRules, min_documents: int = 1
) -> DataFrame:
    """Return a ``fences`` map from signal to ``low`` and ``high`` for each group with at least ``min_documents``."""
    quartiles = sketches.estimate_quantiles(
        sketches_df, [*keys, "signal"], lower=0.25, upper=0.75
    )
    min_iqr = F.create_map(
        *(
            F.lit(part)
            for signal in rules.signals
            for part in (signal.name, signal.least_spread)
        )
    )
    margin = rules.spreads * F.greatest(
        F.col("upper") - F.col("lower"), min_iqr[F.col("signal")]
    )
    fence = F.struct(
        (F.col("lower") - margin).alias("low"), (F.col("upper") + margin).alias("high")
    )
    return (
        quartiles.filter(F.col("count") >= min_documents)
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", fence))).alias(
                "fences"
            )
        )
    )


def _count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.concat_arrays(
            [
                _compute_text_counts(texts[rows])
                for rows in slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )
    release_memory()


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = TokenizedWords.of(texts)
    text_indices = offsets_to_row_indices(words.bounds)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    data, byte_offsets = flatten_bytes(texts)
    counts = (
        np.diff(words.bounds),
        np.bincount(text_indices, word_lengths, len(texts)),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), byte_offsets)),
        *_count_lines(texts),
        np.bincount(
            text_indices[_in_repeated_window(words, text_indices)], minlength=len(texts)
        ),
    )
    return pa.StructArray.from_arrays(
        [count.astype(np.int64) for count in counts], COUNT_COLUMNS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    codes = lines.flatten().filter(is_nonblank).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        np.unique((text_indices << 32) | codes) >> 32, minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedWords, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - REPEAT_WINDOW + 1, 0)
    )
    ngram_ids = factorize_pairs(
        text_indices[starts], factorize_windows(words.codes, starts, REPEAT_WINDOW)
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
