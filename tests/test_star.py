"""Tests for star schema joins and reports, using a small dataset with hand-calculated expected results."""

import pytest

from crewgauge import ConfigError, InputRejected
from crewgauge.sources.star import (
    StarSchema,
    audit_star_join,
    join_star,
    join_star_as_of,
    reconcile_payroll,
)
from tests.builders import day, frame, collect_sorted_rows

FIRST, EARLY, LAST, NEXT = map(
    day, ["2026-01-01", "2026-01-30", "2026-01-31", "2026-02-01"]
)
KEY = "employee_id int, snapshot_date date"


@pytest.fixture(scope="module")
def star(spark):
    facts = [
        (1, LAST, "100", "G1", "Own", 7),
        (2, LAST, "200", "G2", "Own", 8),
        (3, LAST, "N/A", "G3", "Own", None),
    ]
    pay = [
        (1, LAST, 90, "G1"),
        (1, LAST, 110, "G9"),
        (2, EARLY, 201, "G2"),
        (4, LAST, 400, "G4"),
        (None, LAST, 1, "G"),
    ]
    versions = [
        (1, FIRST, 6, "Male"),
        (1, FIRST, 5, "Female"),
        (1, NEXT, 9, "Female"),
        (2, NEXT, 1, "Male"),
    ]
    return StarSchema(
        frame(
            spark,
            f"{KEY}, wage string, gs string, employee_function string, job_code int",
            *facts,
            (None,) * 6,
        ),
        frame(
            spark,
            f"{KEY}, base_pay_amount int, supervisory_current_position_pay_grade string",
            *pay,
        ),
        frame(spark, f"{KEY}, manager_id int, gender string", *versions),
        frame(spark, "id int, job_family string", (7, "Sales"), (7, "Data"), (8, None)),
    )


def test_audit_reports_join_fan_out(star):
    assert collect_sorted_rows(audit_star_join(star)) == [
        (None, 1, 1, 0, 1, 1, 1, 1),
        (FIRST, 3, 14, 1, 12, 2, 1, 1),
    ]
    assert collect_sorted_rows(join_star(star).groupBy("employee_id").count()) == [
        (None, 1),
        (1, 12),
        (2, 1),
        (3, 1),
    ]


def test_as_of_join_deduplicates_matches_and_falls_back_to_fact_values(star):
    columns = (
        "employee_id",
        "version_date",
        "manager_id",
        "gender",
        "compensation_amount",
        "pay_band",
        "job_family",
    )
    assert collect_sorted_rows(join_star_as_of(star), *columns) == [
        (None,) * 7,
        (1, FIRST, 5, "Female", 110, "G1", "Data"),
        (2, None, None, None, 200, "G2", "Own"),
        (3, None, None, None, None, "G3", "Own"),
    ]


def test_reconciliation_matches_payroll_row_dated_one_day_early(star):
    assert reconcile_payroll(star).first().asDict() == {
        "snapshot_month": FIRST,
        "in_both": 2,
        "not_on_payroll": 1,
        "only_on_payroll": 1,
        "pay_differs": 1,
        "band_differs": 1,
        "net_pay_gap": 11,
    }


@pytest.mark.parametrize("join", [join_star, join_star_as_of, audit_star_join])
def test_mapping_supports_custom_column_names(star, join):
    aliases = {
        "employee_id": "Employee Id",
        "snapshot_date": "Snapshot Date",
        "manager_id": "Reports.To",
    }
    renamed = star._replace(
        employees=star.employees.withColumnsRenamed(aliases),
        jobs=star.jobs.toDF("Key", "ID"),
    )
    mapping = {
        "dim_employee": {name: alias.upper() for name, alias in aliases.items()},
        "dim_job": {"ID": "key", "job_family": "id"},
    }
    assert collect_sorted_rows(join(renamed.mapped(mapping))) == collect_sorted_rows(
        join(star)
    )


def test_mapping_rejects_unknown_or_missing_columns(star):
    with pytest.raises(ConfigError, match="employe_id"):
        star.mapped({"dim_employee": {"employe_id": "employee_id"}})
    with pytest.raises(InputRejected, match="Employee Id"):
        star.mapped({"dim_employee": {"employee_id": "Employee Id"}})
