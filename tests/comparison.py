"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Health scores are rounded from a sum of means, so a tie can round either way in the last decimal place.
ROUNDING_TOLERANCES = dict.fromkeys(
    ("workforce_health_score", "health_score", "previous_score"), 0.0100001
)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB, with each extract in the folder registered as a view."""
    with duckdb.connect() as connection:
        for extract in Path(folder).glob("*.parquet"):
            files = extract / "*.parquet" if extract.is_dir() else extract
            connection.execute(f"CREATE VIEW {extract.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, folder: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(sql, folder).columns)))


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, folder))


def assert_same_table(
    actual: pa.Table,
    expected: pa.Table,
    tolerances: Mapping[str, float] = ROUNDING_TOLERANCES,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"the columns differ:\n{schemas[0]}\n{schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerances.get(field.name, 1e-9),
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | (actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy())
            )
        )
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {field.name}:\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_keys = {
        f.name: pc.round(table[f.name], 6)
        for f in table.schema
        if f.name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
