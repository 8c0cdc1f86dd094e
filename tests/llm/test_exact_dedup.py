import hashlib
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from crewgauge.llm import queries
from crewgauge.llm.exact_dedup import (
    aggregate_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_conflicting_columns,
)


def colliding(content):
    return F.length(content) % 2


def test_sample_matches_sql(spark, sample_folder):
    assert_matches_sql(
        queries.query_exact_duplicates(spark, sample_folder),
        queries.EXACT_COPIES_SQL,
        sample_folder,
    )


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_groups_by_content_regardless_of_hash_collisions(spark, no_broadcasts, digest):
    long_text = random_text(200_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t b",
        "a\nb",
        " a b",
        "A b",
        "a b",
        long_text,
        long_text + "x",
        long_text,
        *["hot"] * 400,
    ]
    contents = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    expected = {
        i: (contents.index(c), contents.count(c), contents.index(c) == i)
        for i, c in enumerate(contents)
    }
    actual_df = find_exact_duplicates(
        documents(spark, texts, partitions=7), salts=3, digest=digest
    )
    assert collect_by_doc_id(actual_df, "keep_id", "group_size", "kept") == expected


def test_whitespace_runs_collapse_to_single_space(spark):
    texts = ["".join(chars) for chars in product("é \t\n\v\f\r\u00a0", repeat=4)]
    digests = [
        hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()).hexdigest()
        for text in texts
    ]
    assert collect_by_doc_id(
        find_exact_duplicates(documents(spark, texts)), "digest"
    ) == dict(enumerate(digests))


def test_partial_aggregation_runs_before_salted_shuffle(spark):
    df = spark.range(100).selectExpr(
        "id AS doc_id", "string(id % 2) AS content", "id % 2 AS digest"
    )
    plan_steps = re.findall(
        r"Exchange hashpartitioning\(digest#\d+L?, (salt)?|(partial_min\(doc_id)",
        get_physical_plan(aggregate_duplicates(df, 4)),
    )
    assert plan_steps == [("", ""), ("salt", ""), ("", "partial_min(doc_id")]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark,
        ["x", "x", "x", "y", "z", "z"],
        ids=[1, 1, None, 1, None, None],
        note=list("abcdef"),
    )
    row_counts = Counter(
        map(
            tuple,
            find_exact_duplicates(docs)
            .select("doc_id", "keep_id", "group_size", "kept")
            .collect(),
        )
    )
    assert row_counts == {
        (1, 1, 3, True): 2,
        (None, 1, 3, False): 1,
        (1, 1, 1, True): 1,
        (None, None, 2, True): 2,
    }
    assert sorted(
        (row.text, row.doc_id) for row in drop_exact_duplicates(docs).collect()
    ) == [("x", 1), ("y", 1), ("z", None)]


def test_deduplicates_whitespace_variants_with_same_id(spark):
    assert (
        drop_exact_duplicates(
            documents(spark, ["a b", "a  b", None, ""], ids=[1, 1, 2, 2])
        ).count()
        == 2
    )


def test_deduplication_preserves_all_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [None, "", "a  b", "a b"]),
        "content",
        "digest",
        "kept",
        "turn",
        "salt",
    )
    assert sorted(drop_exact_duplicates(docs).collect()) == sorted(
        docs.filter("doc_id IN (0, 2)").collect()
    )


def test_retained_rows_are_shuffled_once(spark, no_broadcasts):
    plan = get_physical_plan(
        drop_exact_duplicates(
            spark.range(9).selectExpr("id AS doc_id", "string(id % 2) AS text")
        )
    )
    assert plan.partition("Range (")[0].count("Exchange") == 1


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
