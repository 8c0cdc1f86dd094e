"""Deduplicate conflicting versions of a record in the employee dimension.

Ties are broken by the requested attributes in the order given, ascending with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.operators.snapshots import first_per_key
from crewgauge.schema import DATE, EMPLOYEE_ID, SNAPSHOT_KEY


def daily_versions(employees_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one version per employee and date for an as-of join. Versions with a null date are dropped."""
    selected_df = employees_df.select(*SNAPSHOT_KEY, *attributes)
    return first_per_key(
        selected_df, SNAPSHOT_KEY, [*map(F.asc_nulls_last, attributes)]
    )


def latest_versions(employees_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the latest attributes for each employee. A version with a null date is treated as the oldest."""
    order_by = [F.desc_nulls_last(DATE), *map(F.asc_nulls_last, attributes)]
    return first_per_key(employees_df, [EMPLOYEE_ID], order_by).select(
        EMPLOYEE_ID, *attributes
    )
