"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "two  spaces,   three\n\n\nlines \n and a tail  ",
    "it's we're I'll they'd've 'tis ' 're 'r 'l 'v ''s x'sa 'S",
    "Ünïcödé ßß é è à 日本語のテキスト、句読点。 Ελληνικά ΟΔΟΣ İstanbul e\u0301 \u0301x \n\u0301",
    "👩\u200d👩\u200d👧 emoji😀😀 𝔘𝔫𝔦 ٣٤٥ ½ 1234567 3.14 a1b2",
    "no\u00a0break\u00a0 em\u2003 space \u2003x \u3000 next\u0085line \x1c\x1d\x1e\x1f nul\x00byte \ufeff",
    "<|endoftext|>a  <|endoftext|> b<|endof <<|endoftext|><|endoftext|>'s <|startoftext|>c <|endoftext|",
    "newer letters \u088f\u0c5c a\U000323b0b \U00011de0 1\U00011de01",
    "a" * 3000 + " " * 700 + "=" * 900 + "\n" * 301 + "ab" * 700,
    "<unk> ▁ </w> Ġ Ċ",
]


def random_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random words of about five letters, with about twelve words per line."""
    rng = random.Random(seed)
    syllables = "th an er on re in ed nd ha at en es of or nt ea ti st".split()

    def build_word(index: int) -> str:
        return syllables[index % 18] + (
            build_word(index // 18 - 1) if index >= 18 else ""
        )

    return "".join(
        build_word(rng.randrange(vocabulary)) + rng.choice(" " * 11 + "\n")
        for _ in range(num_words)
    ).strip()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids=None,
    partitions: int = 3,
    **columns,
) -> DataFrame:
    """Create a DataFrame of documents. Ids are sequential from 0 unless ``ids`` is given."""
    texts = list(texts)
    arrays = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    arrays |= {
        name: pa.array(values, None if any(values) else pa.string())
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(partitions)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return docs.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*names, "row", "identity", "_salt", "odd.name")
        ),
    )


def sample_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect one or more columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def generate_adversarial_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short texts from the characters most likely to expose tokenizer bugs."""
    fragments = [
        *"abst'revlmd  \n\t.,#(<|=1éßà日😀\u00a0\u2003\u0301",
        "<|endoftext|>",
        "ing",
        " the",
        "\n\n",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def encode_with_reference_tokenizer(
    tokenizer_path: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
