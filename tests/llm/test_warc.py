import gzip

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from crewgauge.errors import WriteRefused
from crewgauge.llm import queries
from crewgauge.llm.warc_reader import read_archives
from crewgauge.llm.warc_writer import write_archives
from tests.builders import frame, collect_sorted_rows, write_extracts
from tests.comparison import assert_matches_sql
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def record(payload, length=None):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n  over lines\r\ncontent-length: %d\r\n\r\n"
    return header % (len(payload) if length is None else length) + payload + b"\r\n\r\n"


def test_sample_matches_sql(spark, sample_folder):
    assert_matches_sql(
        queries.query_warc_round_trip(spark, sample_folder),
        queries.ARCHIVED_PAGES_SQL,
        sample_folder,
    )


def test_edge_case_and_duplicate_payloads_match_sql(spark, no_broadcasts, tmp_path):
    html = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        record(b"quoted" * 20).decode(),
        random_text(500_000, 1),
    ] * 2 + ["hot" * 40] * 300
    urls = [None, "", "http://a.example/é \r\n\r\nWARC/1.1\r\n"] * len(html)
    table = pa.table(
        {"page_id": range(len(html), 0, -1), "url": urls[: len(html)], "html": html}
    )
    folder = write_extracts(tmp_path, {"pages": table})
    assert_matches_sql(
        queries.query_warc_round_trip(spark, folder), queries.ARCHIVED_PAGES_SQL, folder
    )


@pytest.mark.parametrize("split_bytes", [150, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    def wrap_in_gzip(content):
        return gzip.compress(content, compresslevel=0)

    # Synthetic payloads: an embedded archive, a fake record that chains into a real one, and invalid content lengths.
    payloads = [
        record(b"a") * 9,
        record(b"joins the chain")[:-4],
        b"",
        record(b"b", 10**15),
        wrap_in_gzip(record(b"c")) * 4,
        b"z",
    ]
    folder = tmp_path / "two words é"
    folder.mkdir()
    (folder / "plain 100%.warc").write_bytes(b"".join(map(record, payloads)))
    (folder / "zipped.warc.gz").write_bytes(
        b"".join(wrap_in_gzip(record(payload)) for payload in payloads)
    )
    records = (
        read_archives(spark, str(folder), split_bytes)
        .orderBy("uri", "offset")
        .collect()
    )
    assert [row.payload for row in records] == payloads * 2
    assert {(row.record_type, row.url, row.fields["x-note"]) for row in records} == {
        ("resource", None, "folded over lines")
    }


def test_corrupt_record_raises_in_strict_mode_and_stops_reading_otherwise(
    spark, tmp_path
):
    # Deliberately corrupt: the second record is shorter than its declared content length.
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(b"cut short", 500) + record(b"unreachable")
    )
    with pytest.raises(
        PythonException, match=f"no whole record starts at byte {len(record(b'whole'))}"
    ):
        read_archives(spark, str(tmp_path)).collect()
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path), 100, strict=False), "payload"
    ) == [(b"whole",)]


def test_uncompressed_archives_preserve_duplicate_and_null_id_rows(spark, tmp_path):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        (1, "u", "same"),
        (1, "u", "same"),
        (None, "a b", "same"),
        (None, None, None),
    )
    write_archives(
        with_conflicting_columns(pages_df, "digest", "payload", "size"),
        str(tmp_path),
        min_revisit_bytes=4,
        gzip_level=None,
    )
    assert all(
        path.read_bytes().startswith(b"WARC/1.1\r\nWARC-Type: re")
        for path in tmp_path.iterdir()
    )
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "url", "record_type", "payload"
    ) == [
        ("a%20b", "revisit", b""),
        ("about:blank", "response", b""),
        *[("u", "response", b"same")] * 2,
    ]
    with pytest.raises(WriteRefused):
        write_archives(pages_df, str(tmp_path))


def test_empty_input(spark, tmp_path):
    write_archives(frame(spark, PAGES_SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []
