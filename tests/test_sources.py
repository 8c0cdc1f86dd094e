import csv

import pytest

from crewgauge import InputRejected, conform
from crewgauge.errors import InvalidHeaderError
from crewgauge.operators.conform import resolve_physical_names, restore_names
from crewgauge.operators.scoring import mobility_table, with_flight_risk
from crewgauge.operators.snapshots import filter_recent_history
from crewgauge.plans.staging import load_upload, stage_star
from crewgauge.schema import ColumnKind
from crewgauge.sources.extracts import UPLOAD_LINES, read_extract, register_extracts
from crewgauge.sources.star import (
    RAW_FACT_COLUMNS,
    STAR_TABLES,
    StarSchema,
    star_join_sql,
)
from crewgauge.sources.uploads import validate_headers, parse_lines, read_lines
from tests.builders import day, frame, collect_rows, settings, collect_sorted_rows

AS_OF = day("2026-12-26")


def test_column_mapping_ignores_case_and_allows_spaces_dots_and_backticks(spark):
    source_df = frame(
        spark, "a int, b string, c string", (1, "2024-01-31", " 7 ")
    ).toDF("Emp. Id", "As `of`", "WAGE")
    mapping = {
        "employee_id": "emp. id",
        "snapshot_date": "As `of`",
        "compensation_amount": "Wage",
    }
    assert collect_rows(conform(source_df, mapping), *mapping) == [
        (1, day("2024-01-31"), 7.0)
    ]


def test_unparseable_strings_are_cast_to_null(spark):
    source_df = frame(
        spark,
        "employee_id int, snapshot_date string, headcount string",
        (1, "soon", "Y"),
    )
    assert collect_rows(conform(source_df), "snapshot_date", "headcount") == [
        (None, None)
    ]


def test_missing_column_defaults_to_zero_and_null_uses_formula_default(spark):
    null_score_df = frame(
        spark,
        "employee_id int, snapshot_date date, engagement_score double",
        (1, None, None),
    )
    missing_column_df = conform(null_score_df.drop("engagement_score"))
    assert collect_rows(
        with_flight_risk(conform(null_score_df)), "flight_risk_score"
    ) == [(15,)]
    assert collect_rows(with_flight_risk(missing_column_df), "flight_risk_score") == [
        (30,)
    ]
    assert collect_rows(mobility_table(missing_column_df), "recommended_role") == [
        ("0.0",)
    ]


def test_id_and_date_columns_are_required(spark):
    with pytest.raises(InputRejected, match="Emp, snapshot_date"):
        conform(spark.range(1), {"employee_id": "Emp"})


def test_source_column_mapped_to_two_logical_columns_is_restored_once(spark):
    source_df = frame(spark, "Promos string", ("2",))
    mapping = {"promotions": "promos", "velocity": "PROMOS"}
    conformed_df = conform(
        source_df, mapping, dict.fromkeys(mapping, ColumnKind.MEASURE)
    )
    assert collect_rows(conformed_df) == [(2.0, 2.0)]
    assert restore_names(
        conformed_df, resolve_physical_names(source_df.schema, mapping, mapping)
    ).columns == ["Promos"]


def test_history_filter_includes_start_date_and_has_no_upper_bound(spark):
    dates_df = frame(
        spark,
        "snapshot_date date",
        *zip([None, *map(day, ["2025-12-30", "2025-12-31", "2999-01-01"])]),
    )
    assert collect_rows(filter_recent_history(dates_df, AS_OF)) == [
        (day("2025-12-31"),),
        (day("2999-01-01"),),
    ]
    assert collect_rows(filter_recent_history(dates_df, days=0)) == [
        (day("2999-01-01"),)
    ]


def test_employee_dimension_is_optional_in_star_join(spark, awkward_folder):
    register_extracts(spark, awkward_folder, *STAR_TABLES)
    with_dim_df = spark.sql(star_join_sql())
    without_dim_df = spark.sql(star_join_sql(employees=None))
    assert without_dim_df.count() < with_dim_df.count()
    assert set(without_dim_df.collect()) == set(with_dim_df.collect())


def test_staging_creates_schema_and_overwrites_existing_tables(spark, awkward_folder):
    star = StarSchema.from_extracts(spark, awkward_folder)
    stage_star(star._replace(jobs=spark.range(3)), "staged_star", day("2000-01-01"))
    tables = stage_star(star, "staged_star", AS_OF)
    assert collect_sorted_rows(spark.table(tables["dim_job"])) == collect_sorted_rows(
        star.jobs
    )
    expected_df = star.workforce.filter("snapshot_date >= DATE '2025-12-31'")
    assert collect_sorted_rows(
        spark.table(tables["fact_workforce_snapshot"])
    ) == collect_sorted_rows(expected_df)


def test_parsed_fields_match_python_csv_reader(spark, awkward_folder):
    parsed_df = parse_lines(
        read_extract(spark, awkward_folder, UPLOAD_LINES), day("2000-01-01")
    )
    loaded_rows = collect_rows(
        parsed_df.filter("status = 'loaded'"), "line_text", *RAW_FACT_COLUMNS
    )
    assert len(loaded_rows) > 100
    for line, _, _, *text_fields, _ in loaded_rows:
        assert text_fields == [
            field or None for field in next(csv.reader([line]))[2:-1]
        ]


def test_long_quoted_field_is_not_truncated(spark):
    title = 'a "b", ' * 30_000
    line = "1,2026-01-31" + "," * 14 + '"' + title.replace('"', '""') + '"' + "," * 6
    parsed_df = parse_lines(
        frame(spark, "line_no int, line_text string", (2, line)), day("2000-01-01")
    )
    assert collect_rows(parsed_df, "position_title") == [(title,)]


def test_upload_is_split_into_fact_and_quarantine_tables(spark, workspace, tmp_path):
    # Synthetic lines: valid, truncated, invalid ID, invalid date and outside the retention window.
    padding = "," * 20
    lines = [
        "header",
        f"7,2026-01-31{padding}legacy",
        "7,2026",
        f"TBD,2026-01-31{padding}",
        f"7,2026-02-30{padding}",
    ]
    (tmp_path / "january.csv").write_text("\n".join([*lines, f"7,2025-12-30{padding}"]))
    for _ in range(2):
        load_upload(
            read_lines(spark, str(tmp_path)), workspace.schema, AS_OF, load_id="january"
        )

    assert collect_rows(spark.table(workspace.table("fact_workforce_snapshot"))) == [
        (7, day("2026-01-31"), *[None] * 20)
    ]
    quarantine_df = spark.table(workspace.table("upload_quarantine")).filter(
        "file_name LIKE '%/january.csv'"
    )
    assert collect_sorted_rows(quarantine_df, "line_no", "reason", "line_text") == [
        (3, "malformed", lines[2]),
        (4, "bad_id", lines[3]),
        (5, "bad_date", lines[4]),
    ]


def test_header_validation_ignores_case_and_quotes_but_enforces_order(spark):
    def build_header_df(names):
        return frame(
            spark,
            "file_name string, line_no int, line_text string",
            ("a.csv", 1, ",".join(names)),
        )

    validate_headers(build_header_df(f'"{name.upper()}"' for name in RAW_FACT_COLUMNS))
    with pytest.raises(InvalidHeaderError, match="a.csv"):
        validate_headers(build_header_df(sorted(RAW_FACT_COLUMNS)))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{number}\r\n" for number in range(1, 2001))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = collect_rows(read_lines(spark, str(tmp_path)), "line_no", "line_text")
    assert len(lines) == 4000
    assert all(str(number) == text for number, text in lines)
