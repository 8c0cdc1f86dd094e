"""Helpers for source column names, which may contain spaces, dots and mixed case."""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def find_field(schema: StructType, name: str) -> StructField | None:
    """Find a field by exact name, falling back to a case-insensitive match. Return ``None`` if not found."""
    if name in schema.names:
        return schema[name]
    return next((field for field in schema if field.name.lower() == name.lower()), None)
