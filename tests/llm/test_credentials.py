"""Tests for secret scanning and redaction. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

from crewgauge.llm import queries
from crewgauge.llm.credentials import DETECTORS, ENDPOINT, redact_secrets, scan_secrets
from tests.builders import get_physical_plan, settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    sample_texts,
    with_conflicting_columns,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_VALUE = "madeUpValue0/madeUpValue1+madeUpValue2xy"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_CONFIDENCE_RULES = (
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 8),
    ("access", re.compile("(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile("([0-9a-f]+)"), 32),
)


def find_high_confidence_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in HIGH_CONFIDENCE_RULES
        for match in pattern.finditer(text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, texts, **options):
    spans = collect_by_doc_id(scan_secrets(documents(spark, texts), **options), "spans")
    return [
        [(span.kind, text[span.start : span.end]) for span in spans[i]]
        for i, text in enumerate(texts)
    ]


def test_sample_matches_brute_force(spark, sample_folder):
    def summarise_spans(spans):
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in HIGH_CONFIDENCE_RULES
        ]
        return *counts, hashlib.sha256(serialised.encode()).hexdigest()

    expected = {
        doc_id: summarise_spans(find_high_confidence_spans(text, group=0))
        for doc_id, text in sample_texts(sample_folder).items()
    }
    assert (
        collect_by_doc_id(
            queries.query_secret_spans(spark, sample_folder),
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
        )
        == expected
    )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        f'😀 token = "{FAKE_HEX_TOKEN}"': (
            "assign:2:43,hex:11:43",
            "assign:2:43,hex:11:43",
        ),
        f"{FAKE_ACCESS_KEY_ID} my_API_KEY:12345678": (
            "access:0:20,assign:24:40",
            "access:0:20,assign:24:40",
        ),
        "user=token=12345678": ("assign:5:19", "assign:5:19,account:5:10"),
        "password = 1234567": ("", ""),
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (hashlib.sha256(high_confidence.encode()).hexdigest(), spans)
        for high_confidence, spans in cases.values()
    ]
    assert collect_by_doc_id(
        queries.query_secret_spans(spark, str(tmp_path)), "base_sha256", "spans"
    ) == dict(enumerate(expected))


def test_high_confidence_spans_match_brute_force_on_random_fragments(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "PassWord",
        "toKen",
        "=",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n\n",
        "😀é",
        "abc",
        "AKIA",
    ]
    fragments += [
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:15],
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:31],
        "token=",
        "secret: ",
        "user=bob",
        "https://h.example",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    texts.append(random_text(100_000, 1) + f" é token={FAKE_HEX_TOKEN}" * 5000)
    spans = collect_by_doc_id(scan_secrets(documents(spark, texts)), "spans")
    for doc_id, text in enumerate(texts):
        assert [
            (s.kind, s.start, s.end) for s in spans[doc_id] if s.strong
        ] == find_high_confidence_spans(text)


def test_low_confidence_matches_require_complementary_match(spark):
    unpaired = [
        "user = alice",
        "pwd = tiger",
        FAKE_SECRET_VALUE,
        "user=alice at https://db.example",
        f"pwd=tiger {FAKE_SECRET_VALUE}",
    ]
    paired = [
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_VALUE}",
        "host=db.example\nuser=alice\npwd=tiger",
        "mysql://bob:p4ss@db.example:3306/x",
    ]
    assert collect_findings(spark, unpaired + paired) == [
        *[[]] * len(unpaired),
        [("access", FAKE_ACCESS_KEY_ID), ("opaque", FAKE_SECRET_VALUE)],
        [("endpoint", "db.example"), ("account", "alice"), ("password", "tiger")],
        [("url_password", "p4ss"), ("endpoint", "db.example:3306")],
    ]


def test_minimum_length_values_are_detected_at_every_offset(spark):
    short_secret = FAKE_SECRET_VALUE[:20]
    prefixes = [
        "",
        *(
            f"{('😀 ab ' * 9)[:offset]}{delimiter}"
            for offset in range(40)
            for delimiter in " \t\n\v\f\r\"'"
        ),
    ]
    cases = {
        FAKE_HEX_TOKEN: [("hex", FAKE_HEX_TOKEN)],
        FAKE_HEX_TOKEN[:31]: [],
        f"{short_secret} user=bob": [("opaque", short_secret), ("account", "bob")],
        f"{short_secret[:19]} user=bob": [],
        f"user=bob {short_secret} {short_secret}": [
            ("account", "bob"),
            ("opaque", short_secret),
            ("opaque", short_secret),
        ],
    }
    assert collect_findings(
        spark, [prefix + case for prefix in prefixes for case in cases]
    ) == [*cases.values()] * len(prefixes)


def test_reports_nothing_without_secret_detectors(spark):
    endpoint_detectors = [
        detector for detector in DETECTORS if detector.role == ENDPOINT
    ]
    assert collect_findings(
        spark, ["host=db.example pwd=tiger"], detectors=endpoint_detectors
    ) == [[]]


def test_pairing_is_limited_by_scope_and_max_distance(spark):
    texts = [
        f"user=alice{separator}pwd=tiger"
        for separator in ("\n\n", "\n \r\n", "\n[other]\n", " " * 17, " " * 16, "\n")
    ]
    assert [len(findings) for findings in collect_findings(spark, texts, reach=20)] == [
        0,
        0,
        0,
        0,
        2,
        2,
    ]


def test_spans_include_offsets_of_paired_spans(spark):
    spans = collect_by_doc_id(
        scan_secrets(documents(spark, ["user=alice password=longenough host=db"])),
        "spans",
    )[0]
    assert [(s.kind, s.partners) for s in spans] == [
        ("account", [20]),
        ("assign", [5, 36]),
        ("endpoint", [20]),
    ]


def test_redaction_preserves_all_rows_and_columns(spark):
    texts = [
        f'😀 token = "{FAKE_HEX_TOKEN}" é',
        f"{FAKE_HEX_TOKEN} and secret=x{FAKE_HEX_TOKEN}-{FAKE_ACCESS_KEY_ID}.y",
        "clean",
        None,
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID,
        "same id",
    ]
    expected_texts = [
        '😀 token = "#" é',
        "# and secret=#",
        "clean",
        None,
        "#",
        "#",
        "same id",
    ]
    expected_lengths = [15, 14, 99, 99, 1, 1, 99]
    ids = [0, 1, 2, 3, None, None, None]
    conflicting_columns = ("spans", "cleaned", "start")
    docs = with_conflicting_columns(
        documents(spark, texts, ids, n_chars=[99] * 7), *conflicting_columns
    )
    expected_df = with_conflicting_columns(
        documents(spark, expected_texts, ids, n_chars=expected_lengths),
        *conflicting_columns,
    )
    redacted_df = redact_secrets(docs, marker="#")
    assert redacted_df.dtypes == docs.dtypes
    assert sorted(redacted_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_handles_empty_input(spark):
    assert redact_secrets(documents(spark, [])).collect() == []


def test_sparse_findings_are_redacted_without_shuffling_texts(spark):
    docs = spark.range(9).selectExpr(
        "id AS doc_id", "IF(id = 0, 'token = made-up-value', 'clean') AS text"
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(redact_secrets(docs))


def test_heavily_duplicated_row_does_not_skew_partitions(spark, no_broadcasts):
    ids_df = spark.range(16_000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS doc_id"
    )
    docs = ids_df.selectExpr(
        "doc_id", "IF(doc_id IS NULL, 'token = made-up-value', 'clean') AS text"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = (
            scan_secrets(docs)
            .selectExpr("spark_partition_id() AS task", "size(spans) AS spans")
            .collect()
        )
    assert Counter(row.spans for row in rows) == {0: 8000, 1: 8000}
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
