"""Synthetic extracts for a small employer, covering the edge cases that their column types allow.

The data is skewed: a third of the snapshots share the placeholder id 0, and one row is heavily duplicated.
Every column has nulls, duplicate keys have conflicting values, months are missing, and the manager
hierarchy contains cycles. All names and all corrupted text are invented for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from decimal import Decimal

import pyarrow as pa

from crewgauge.schema import RAW_ATTRIBUTE_NAMES, ColumnKind
from crewgauge.sources.star import RAW_FACT_COLUMNS

CURATED_SCHEMA = pa.schema(
    {
        "employee_id": pa.int64(),
        "snapshot_date": pa.date32(),
        "tenure_months": pa.int32(),
        "salary_change_pct": pa.decimal128(5, 1),
        "promotion_count_12m": pa.int32(),
        "performance_rating": pa.decimal128(2, 1),
        "manager_changes_12m": pa.int32(),
        "internal_moves_12m": pa.int32(),
        "absence_days_90d": pa.decimal128(4, 1),
        "engagement_score": pa.decimal128(4, 1),
        "location": pa.string(),
        "job_family": pa.string(),
        "top_performer_flag": pa.int32(),
        "critical_role_flag": pa.int32(),
        "leadership_pipeline_flag": pa.int32(),
        "current_role": pa.string(),
        "headcount": pa.decimal128(3, 2),
        "diversity_ratio": pa.decimal128(5, 4),
        "compensation_amount": pa.decimal128(12, 2),
        "pay_band": pa.string(),
        "business_unit": pa.string(),
        "hiring_velocity_score": pa.decimal128(4, 1),
    }
)
FEED_SCHEMA = pa.schema(
    [
        ("change_id", pa.int64()),
        ("extracted_at", pa.timestamp("us", "UTC")),
        *CURATED_SCHEMA,
    ]
)

EMPLOYEE_IDS = [-7, *range(1, 24), 2**62]
HISTORY_MONTHS = [
    (2024, 4),
    (2024, 5),
    (2024, 6),
    (2024, 7),
    (2025, 8),
    (2025, 9),
    (2025, 11),
    (2025, 12),
]
HISTORY_MONTHS += [(2026, month) for month in range(1, 5)]
FEED_MONTHS = [(2026, month) for month in (3, 4, 5, 7)]

# The last two units and roles sort one way by code point and the other way in UTF-16.
UNITS = [
    "Sales",
    "Sales",
    "sales",
    "Sales ",
    "",
    " ",
    "R&D / Labs: 50%",
    "Études, Sud",
    "a=b",
    "007",
    "Ｚ",
    "𝐀",
]
ROLES = [
    "Clerk",
    "clerk",
    "Clerk ",
    "",
    'Desk "A", North',
    "Analyst",
    "Lead",
    "Chief",
    "note " * 400,
    "Ｚ",
    "𝐀",
]
BANDS = ["A", "A", "A", "B", "a", "A ", "", "FLAT", "UNPAID"]
NON_NUMERIC_STRINGS = ["", " ", "N/A", "Y", "true", "12%", "3,5", "1e", "-", "١٢"]
NON_NUMERIC_STRINGS += ["NaN", "Infinity", "1d", "2f", "0x1p3", "\t4"]
ALTERNATE_NUMBER_FORMATS = [" 12 ", "+2.5", ".5", "1.", "4.5E1", "-0"]
BAD_LINES = [
    "",
    ",",
    '"open',
    "," * 21,
    "," * 22,
    '1,2026-01-31,a"b' + "," * 19,
    '1,2026-01-31,"a"b' + "," * 19,
]


def generate_edge_case_extracts(seed: int = 0) -> dict[str, pa.Table]:
    """Generate all eight extracts deterministically from the seed."""
    rng = random.Random(seed)
    curated = [_random_snapshot(rng, HISTORY_MONTHS) for _ in range(900)]
    curated += [curated[0]] * 150 + rng.sample(curated, 40)
    facts = [_random_raw_fact(rng) for _ in range(300)]
    return {
        "employee_curated": pa.Table.from_pylist(
            rng.sample(curated, len(curated)), CURATED_SCHEMA
        ),
        "snapshot_changes": _random_feed(rng),
        "fact_workforce_snapshot": pa.Table.from_pylist(facts + facts[:15]),
        "fact_compensation_snapshot": _table(rng, 200, _random_pay_fact),
        "dim_employee": _table(rng, 55, _random_employee_version),
        "dim_job": _table(rng, 9, _random_job),
        "upload_lines": _random_upload(rng),
        "separations": _table(rng, 40, _random_separation),
    }


def _table(chance: random.Random, num_rows: int, make_row) -> pa.Table:
    rows = [_inject_nulls(chance, make_row(chance)) for _ in range(num_rows)]
    return pa.Table.from_pylist(rows + rows[:3])


def _inject_nulls(chance: random.Random, row: dict) -> dict:
    return {
        name: None if chance.random() < 0.07 else value for name, value in row.items()
    }


def _random_decimal(
    chance: random.Random, low: float, high: float, scale: int = 1
) -> Decimal:
    return round(Decimal(chance.uniform(low, high)), scale)


def _person(chance: random.Random) -> int:
    return 0 if chance.random() < 1 / 3 else chance.choice(EMPLOYEE_IDS)


def _random_date(chance: random.Random, months: list[tuple[int, int]]) -> dt.date:
    return dt.date(*chance.choice(months), chance.choice([28, 28, 28, 1, 15]))


def _random_snapshot(chance: random.Random, months: list[tuple[int, int]]) -> dict:
    employee_id = _person(chance)
    band = chance.choice(BANDS)
    attribute_rng = random.Random(employee_id) if chance.random() < 0.75 else chance
    is_key_employee = employee_id % 3 == 0
    pay = _random_decimal(chance, 40_000, 60_000, 2) * chance.choice(
        [1] * 30 + [0, -1, 2, 10]
    )
    row = {
        "employee_id": employee_id,
        "snapshot_date": _random_date(chance, months),
        "tenure_months": chance.choice([-1, 0, 1, 2, 999, *range(3, 300, 13)]),
        "salary_change_pct": _random_decimal(chance, -20, 40),
        "promotion_count_12m": chance.choice([0, 0, 0, 1, 2]),
        "performance_rating": chance.choice(
            [Decimal("3.5"), Decimal("4.5"), Decimal(9), _random_decimal(chance, 0, 5)]
        ),
        "manager_changes_12m": chance.randrange(4),
        "internal_moves_12m": chance.randrange(2),
        "absence_days_90d": _random_decimal(chance, -1, 14),
        "engagement_score": _random_decimal(chance, -5, 120),
        "location": chance.choice(["North", "north", "South", ""]),
        "job_family": chance.choice(["Data", "Data ", "Legal"]),
        "top_performer_flag": 1 if is_key_employee else chance.choice([0, 0, 1, 2, -1]),
        "critical_role_flag": 1 if is_key_employee else chance.randrange(2),
        "leadership_pipeline_flag": chance.randrange(2),
        "current_role": attribute_rng.choice(ROLES),
        "headcount": Decimal(
            chance.choice(["1", "1", "0.1", "0.6", "0", "-0.2", "1.5"])
        ),
        "diversity_ratio": _random_decimal(chance, -0.05, 1.05, 4),
        "compensation_amount": {"FLAT": Decimal("33333.33"), "UNPAID": None}.get(
            band, pay
        ),
        "pay_band": band,
        "business_unit": attribute_rng.choice(UNITS),
        "hiring_velocity_score": _random_decimal(chance, 0, 190),
    }
    return _inject_nulls(chance, row)


def _random_feed(chance: random.Random) -> pa.Table:
    start = dt.datetime(2026, 5, 25, 23, 30, tzinfo=dt.UTC)
    changes = [
        {"change_id": index - 5, "extracted_at": start + dt.timedelta(hours=index)}
        | _random_snapshot(chance, FEED_MONTHS)
        for index in range(300)
    ]
    delivered = changes + chance.sample(changes, 40) + [changes[17]] * 150
    return pa.Table.from_pylist(chance.sample(delivered, len(delivered)), FEED_SCHEMA)


def _random_raw_fact(chance: random.Random) -> dict:
    snapshot = _random_snapshot(chance, HISTORY_MONTHS[4:])
    row = {
        raw_name.lower(): snapshot[name]
        for name, raw_name in RAW_ATTRIBUTE_NAMES.items()
    }
    for name, kind in RAW_FACT_COLUMNS.items():
        if kind in (ColumnKind.MEASURE, ColumnKind.FLAG) and row[name] is not None:
            row[name] = (
                chance.choice(NON_NUMERIC_STRINGS + ALTERNATE_NUMBER_FORMATS)
                if chance.random() < 0.15
                else str(row[name])
            )
    return row | {"job_code": chance.choice([1, 1, 1, 2, 3, 4, 99, None])}


def _random_pay_fact(chance: random.Random) -> dict:
    return {
        "employee_id": chance.choice([0, 0, *EMPLOYEE_IDS]),
        "snapshot_date": _random_date(chance, HISTORY_MONTHS[4:]),
        "job_level_pay_code": "DAT-L3",
        "base_pay_amount": _random_decimal(chance, 30_000, 90_000, 2),
        "supervisory_current_position_pay_grade": chance.choice(BANDS),
    }


def _random_employee_version(chance: random.Random) -> dict:
    return {
        "employee_id": chance.choice([0, 0, *EMPLOYEE_IDS]),
        "snapshot_date": dt.date(*chance.choice(HISTORY_MONTHS[::4]), 28),
        "email_address": "someone@example.com",
        "first_name": "Made",
        "last_name": "Up",
        "gender": chance.choice(
            [
                "Female",
                "Male",
                "Female",
                "Male",
                " female",
                "MALE ",
                "",
                "Unknown",
                "Non-binary",
            ]
        ),
        "ethnicity": chance.choice(["Group A", "group a ", "Group B", " "]),
        "manager_id": chance.choice([*EMPLOYEE_IDS[:9], 500]),
    }


def _random_job(chance: random.Random) -> dict:
    return {
        "id": chance.randrange(1, 5),
        "job_profile": chance.choice(ROLES),
        "job_function": "Corporate",
        "job_family": chance.choice(["Finance", "finance", "People", ""]),
        "compensation_grade": "G07",
    }


def _random_separation(chance: random.Random) -> dict:
    return {
        "employee_id": _person(chance),
        "separation_date": _random_date(chance, HISTORY_MONTHS)
        + dt.timedelta(chance.choice([0, 1, 30, 31, 60, 90, 91])),
        "reason": "Resignation",
    }


def _random_upload(chance: random.Random) -> pa.Table:
    lines = [",".join(RAW_FACT_COLUMNS), *BAD_LINES]
    edge_case_values = {
        "employee_id": [
            "TBD",
            "4.0E9",
            "-1",
            " 1",
            "007",
            str(2**63),
            str(2**63 - 1),
            "١٢",
            "1\n",
        ],
        "snapshot_date": [
            "31/01/2026",
            "2026-02-30",
            "2026-1-31",
            "2026-01-31 ",
            "2025-12-30",
            "2025-12-31",
        ],
        "job_code": ["legacy", "+1"],
        "position_title": [
            " padded ",
            "#hash",
            "back\\slash\\",
            '""',
            "two\nlines",
            "carriage\rreturn",
            "null",
        ],
    }
    for _ in range(200):
        row = _random_raw_fact(chance) | {
            name: chance.choice(values)
            for name, values in edge_case_values.items()
            if chance.random() < 0.2
        }
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=chance.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row.values())
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return pa.table(
        {
            "line_id": range(len(lines)),
            "file_name": ["upload.csv"] * len(lines),
            "line_no": pa.array(range(1, len(lines) + 1), pa.int32()),
            "line_text": lines,
        }
    )
