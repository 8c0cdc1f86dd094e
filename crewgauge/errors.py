"""Exceptions that callers can catch and handle."""

from __future__ import annotations

from collections.abc import Iterable


class ConfigError(ValueError):
    """A job configuration or scoring rule set is incomplete or inconsistent."""


class InputRejected(ValueError):
    """The source failed validation, so nothing was written."""

    def __init__(self, missing_columns: Iterable[str] = (), null_id_rows: int = 0):
        self.missing_columns = sorted(missing_columns)
        self.null_id_rows = null_id_rows
        reasons = []
        if self.missing_columns:
            reasons.append(f"it lacks the columns {', '.join(self.missing_columns)}")
        if null_id_rows:
            reasons.append(f"{null_id_rows} rows have no employee id")
        super().__init__(f"The source was rejected: {' and '.join(reasons)}.")


class InvalidHeaderError(ValueError):
    """An uploaded file does not start with the expected header, so its fields cannot be mapped to columns."""


class WriteRefused(ValueError):
    """A write was rejected before it modified the table."""


class OutputMismatchError(RuntimeError):
    """Post-write verification found that a table does not match the rows the run wrote."""


class ConvergenceError(RuntimeError):
    """A model's solver stopped before converging."""
