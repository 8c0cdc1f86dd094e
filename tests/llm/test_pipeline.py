import pyarrow as pa

import corpus_pipeline
from crewgauge.llm.corpus import store
from crewgauge.llm.queries import BYTE_TOKENIZER
from crewgauge.llm.tokenizing import get_tokenizer_path
from tests.builders import write_extracts
from tests.llm.samples import (
    documents,
    encode_with_reference_tokenizer,
    random_text,
    with_conflicting_columns,
)

# Fake credential for testing.
SECRET = 'password = "made-up-value"'


def test_each_stage_removes_only_targeted_content(spark):
    clean_texts = {doc_id: random_text(200, doc_id) for doc_id in range(30)} | {
        30: random_text(60_000, 30)
    }
    dirty_texts = {
        40: None,
        41: "too short",
        42: random_text(200, 42).replace(" ", "### "),
        50: clean_texts[1].replace(" ", "  "),
        60: clean_texts[2] + " and a little more",
        70: f"{random_text(200, 70)} {SECRET}",
    }
    ids, texts = zip(*clean_texts.items(), *dirty_texts.items(), (3, clean_texts[3]))
    nulls = [None] * len(ids)
    docs = with_conflicting_columns(
        documents(spark, texts, ids, lang=nulls, source=nulls),
        "kept",
        "spans",
        "node",
        "start",
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())

    extra_ids_by_stage = [[3, 50, 60, 70], [60, 70], [70], [70]]
    assert [sorted(row.doc_id for row in rows) for rows in stage_outputs[:4]] == [
        sorted([*clean_texts, *extra_ids]) for extra_ids in extra_ids_by_stage
    ]
    expected_texts = clean_texts | {
        70: f'{random_text(200, 70)} password = "[REDACTED]"'
    }
    assert {row.doc_id: row.text for row in stage_outputs[3]} == expected_texts
    token_counts = [
        len(ids) + 1
        for ids in encode_with_reference_tokenizer(
            get_tokenizer_path(BYTE_TOKENIZER), expected_texts.values()
        )
    ]
    assert {row.doc_id: row.doc_tokens for row in stage_outputs[4]} == dict(
        zip(expected_texts, token_counts)
    )


def test_empty_table_produces_no_pieces(spark, tmp_path):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    assert (
        corpus_pipeline.run(
            spark, write_extracts(tmp_path, {"documents": schema.empty_table()})
        ).collect()
        == []
    )
