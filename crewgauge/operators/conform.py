"""Conform source data to the logical workforce schema, and restore source column names in results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from crewgauge.errors import InputRejected
from crewgauge.functions.names import find_field, quoted
from crewgauge.functions.numeric import parse_number_sql
from crewgauge.schema import WORKFORCE_COLUMNS, ColumnKind


def resolve_physical_names(
    schema: StructType, mapping: Mapping[str, str], logical_names: Iterable[str]
) -> dict[str, str]:
    """Resolve logical column names to physical names in the source's casing. Unmapped names map to themselves."""
    mapped_names = {name: mapping.get(name, name) for name in logical_names}
    return {
        name: field.name if (field := find_field(schema, mapped)) else mapped
        for name, mapped in mapped_names.items()
    }


def conform(
    source_df: DataFrame,
    mapping: Mapping[str, str] | None = None,
    columns: Mapping[str, ColumnKind] = WORKFORCE_COLUMNS,
) -> DataFrame:
    """Select and cast ``columns`` in a single projection, using a logical-to-physical name mapping.

    Matching is case-insensitive, and one source column may back several logical columns. Unparseable
    numbers and dates become null instead of raising. Missing columns default to zero, which scoring
    treats differently from null; only key and date columns are required.
    """
    return source_df.selectExpr(
        *build_conform_sql(source_df.schema, mapping or {}, columns)
    )


def build_conform_sql(
    schema: StructType, mapping: Mapping[str, str], columns: Mapping[str, ColumnKind]
) -> list[str]:
    """Build the SQL select expressions for ``conform``."""
    physical_names = resolve_physical_names(schema, mapping, columns)
    source_fields = {name: find_field(schema, physical_names[name]) for name in columns}
    required_cols = [
        name
        for name, kind in columns.items()
        if kind in (ColumnKind.KEY, ColumnKind.DATE)
    ]
    if missing_cols := {
        physical_names[name] for name in required_cols if source_fields[name] is None
    }:
        raise InputRejected(missing_cols)
    return [
        f"{_build_cast_sql(source_fields[name], kind)} AS {quoted(name)}"
        for name, kind in columns.items()
    ]


def restore_names(result_df: DataFrame, physical_names: Mapping[str, str]) -> DataFrame:
    """Rename pass-through columns to their source names. A shared source column appears once."""
    return result_df.selectExpr(
        *build_restore_names_sql(result_df.columns, physical_names)
    )


def build_restore_names_sql(
    columns: Iterable[str], physical_names: Mapping[str, str]
) -> list[str]:
    """Build the SQL select expressions for ``restore_names``."""
    physical_to_logical: dict[str, str] = {}
    for name in columns:
        physical_to_logical.setdefault(physical_names.get(name, name), name)
    return [
        f"{quoted(old)} AS {quoted(new)}" for new, old in physical_to_logical.items()
    ]


def _build_cast_sql(field: StructField | None, kind: ColumnKind) -> str:
    if field is None:
        return "'0.0'" if kind is ColumnKind.LABEL else "CAST(0 AS DOUBLE)"
    column = quoted(field.name)
    if kind is ColumnKind.DATE:
        return f"TRY_CAST({column} AS DATE)"
    if kind in (ColumnKind.MEASURE, ColumnKind.FLAG) and isinstance(
        field.dataType, StringType
    ):
        return parse_number_sql(column)
    return f"TRY_CAST({column} AS DOUBLE)" if kind is ColumnKind.MEASURE else column
