"""Numeric expressions that are deterministic regardless of partitioning or ANSI mode."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Spark's cast also accepts "NaN", "Infinity", "1d" and hexadecimal, which are typos in HR data.
_NON_DECIMAL_PATTERN = "[^0-9 .eE+-]"

_MICROS_PER_UNIT = 1e6


def parse_number_sql(expr: str) -> str:
    """Return SQL that casts a string expression to a double, or to null if it is not a decimal number."""
    return (
        f"IF({expr} RLIKE '{_NON_DECIMAL_PATTERN}', NULL, TRY_CAST({expr} AS DOUBLE))"
    )


def as_double(col_name: str, if_null: float | None = None) -> Column:
    """Cast a numeric or boolean column to double, optionally replacing nulls with ``if_null``."""
    value = F.col(col_name).try_cast("double")
    return value if if_null is None else F.coalesce(value, F.lit(float(if_null)))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right. Order affects the least significant bit, and therefore rounding ties."""
    return reduce(operator.add, terms)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null becomes ``low``; NaN sorts as the largest double and becomes ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a double exactly as ``F.round`` does (1.005 becomes 1.01), but several times faster.

    ``F.round`` formats each value as a string and parses it as a BigDecimal, which costs more than the rest
    of a score calculation. A value formats as a tie exactly when it is the nearest double to that tie, so
    comparing against that double gives the same result. Values too large for this fall back to ``F.round``.
    """
    scale = 10.0**decimals
    magnitude = F.abs(value)
    scaled_floor = F.rint(magnitude * scale - 0.5)
    scaled_rounded = scaled_floor + (magnitude >= (scaled_floor + 0.5) / scale).cast(
        "double"
    )
    rounded = (
        F.signum(value) * scaled_rounded / scale + 0.0
    )  # Adding zero normalizes -0.0 to 0.0
    return F.when(magnitude < 1e13 / scale, rounded).otherwise(F.round(value, decimals))


def stable_sum(value: Column, over: WindowSpec | None = None) -> Column:
    """Sum doubles so that values with up to six decimal places add up exactly, regardless of order.

    Whole micro-units (millionths) are summed separately from the remainders. For example, 500 values of 0.1
    sum to 50 rather than 49.999..., which would change how a forecast rounds. Totals above nine billion have
    only ordinary double precision.
    """
    micros, remainder = _split_sum(value, over)
    return micros / _MICROS_PER_UNIT + remainder


def stable_mean(value: Column, over: WindowSpec | None = None) -> Column:
    """Return the mean of the non-null values with the precision of ``stable_sum``, or null if there are none."""
    micros, remainder = _split_sum(value, over)
    count = F.count(value) if over is None else F.count(value).over(over)
    return F.try_divide(micros, count * _MICROS_PER_UNIT) + F.try_divide(
        remainder, count
    )


def _split_sum(value: Column, over: WindowSpec | None) -> list[Column]:
    micros = F.rint(value * _MICROS_PER_UNIT)
    sums = [
        F.sum(micros),
        F.sum(F.nanvl(value - micros / _MICROS_PER_UNIT, F.lit(0.0))),
    ]
    return sums if over is None else [total.over(over) for total in sums]
