"""Estimate an employee's expected pay from pay band, job family, location, tenure and performance rating.

Log pay is fitted by least squares, with a slope per numeric feature and a fixed effect per category. The
design matrix is rank-deficient, but the fitted values are still unique.

Spark aggregates the normal equations in one pass. They are sparse, with one entry per pair of co-occurring
categories regardless of row count, and are solved with the conjugate gradient method.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.errors import ConfigError, ConvergenceError
from crewgauge.functions.numeric import sum_columns, as_double
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize
from crewgauge.operators.snapshots import drop_nulls
from crewgauge.rules import DEFAULT_RULES

NUMERIC_FEATURES = ("tenure_months", "performance_rating")
CATEGORICAL_FEATURES = ("pay_band", "job_family", "location")

# Size limit for the normal equations collected to the driver. High-cardinality features can exceed it.
MAX_EQUATION_BYTES = 512 * 1024 * 1024

# Convergence tolerances, relative to log pay. At the exact solution, each category's mean residual is 0.
_ACCEPTED_RESIDUAL, _ROUNDING_NOISE = 1e-11, 1e-14

_TARGET = "_log_pay"


def with_expected_pay(
    df: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
    pay_col: str = DEFAULT_RULES.pay.compensation_col,
    max_iterations: int = 20_000,
) -> DataFrame:
    """Add ``expected_pay`` and ``pay_ratio``, keeping only rows with positive pay and non-null numeric features.

    Null is treated as its own category. At least one categorical column is required, as its effects absorb
    the intercept. Raises ``ConvergenceError`` if the fit does not satisfy the normal equations.
    """
    pay = as_double(pay_col)
    # Prefix with the column index to avoid collisions across columns and to give nulls a non-null join key.
    join_keys = {
        f"_key_{index}": F.concat_ws("=", F.lit(index), name)
        for index, name in enumerate(categorical_cols)
    }
    valid = materialize(
        drop_nulls(df, *numeric_cols)
        .filter(pay > 0)
        .withColumns({_TARGET: F.log(pay), **join_keys})
    )
    products = materialize(
        _compute_cross_products(valid.frame, numeric_cols, list(join_keys))
    )
    if sum(products.column_bytes.values()) > MAX_EQUATION_BYTES:
        raise ConfigError(
            f"The labels {', '.join(categorical_cols)} have too many values to fit an effect for each."
        )

    terms, coefficients = _solve_normal_equations(
        products.frame.toArrow(), numeric_cols, valid.rows, max_iterations
    )
    effects = materialize(
        df.sparkSession.createDataFrame(
            pa.table({"term": terms, "effect": coefficients})
        )
    )
    fitted = valid.frame
    for key in join_keys:
        fitted = join_lookup(
            fitted, effects.select(**{key: "term", f"{key}_effect": "effect"}), [key]
        )
    linear_terms = [
        as_double(name) * float(slope)
        for name, slope in zip(numeric_cols, coefficients)
    ]
    expected = F.exp(
        sum_columns([*linear_terms, *(F.col(f"{key}_effect") for key in join_keys)])
    )
    return fitted.select(
        *df.columns, expected.alias("expected_pay"), (pay / expected).alias("pay_ratio")
    )


def _compute_cross_products(
    df: DataFrame, numeric_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute the non-zero upper-triangular entries of [X y]'[X y], pre-aggregating by category combination."""
    terms = [(F.col(key), F.lit(1.0)) for key in keys] + [
        (F.lit(n), as_double(n)) for n in (*numeric_cols, _TARGET)
    ]
    entries = [
        F.struct(
            left.alias("one"),
            right.alias("other"),
            F.sum(left_value * right_value).alias("total"),
        )
        for (left, left_value), (right, right_value) in combinations_with_replacement(
            terms, 2
        )
    ]
    partial_sums = df.groupBy(*keys).agg(F.array(*entries).alias("entries"))
    return (
        partial_sums.select(F.inline("entries"))
        .groupBy("one", "other")
        .agg(F.sum("total").alias("total"))
    )


def _solve_normal_equations(
    products: pa.Table, numeric_cols: Sequence[str], row_count: int, max_iterations: int
) -> tuple[pa.Array, np.ndarray]:
    """Solve the normal equations and return the terms (numeric features first) and their coefficients."""
    terms = pa.chunked_array(
        [[*numeric_cols, _TARGET], *products["one"].chunks], pa.string()
    ).unique()
    left, right = (
        pc.index_in(products[side], terms).to_numpy() for side in ("one", "other")
    )
    entries = products["total"].to_numpy() / np.where(left == right, 2, 1)
    target_mask = np.arange(len(terms)) == len(numeric_cols)

    def matvec(vector: np.ndarray) -> np.ndarray:
        partials = (
            np.bincount(row, entries * vector[col], len(terms))
            for row, col in ((left, right), (right, left))
        )
        return np.where(target_mask, 0.0, sum(partials))

    diagonal = np.bincount(left, 2 * entries * (left == right), len(terms))
    diagonal = np.where(diagonal > 0, diagonal, 1.0)
    rows_per_term = np.where(
        np.arange(len(terms)) <= len(numeric_cols), max(row_count, 1), diagonal
    )
    scale = np.sqrt(
        diagonal * rows_per_term * diagonal[target_mask] / max(row_count, 1)
    )
    return terms, _solve_conjugate_gradient(
        matvec, matvec(target_mask), diagonal, scale, max_iterations
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    scale: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by Jacobi-preconditioned conjugate gradient, with residuals relative to ``scale``.

    On a singular system, rounding error causes divergence after convergence, so the best iterate is returned.
    """
    best_solution = solution = direction = np.zeros(len(rhs))
    residual = rhs
    min_error = np.inf
    prev_rho = np.inf
    for _ in range(max_iter):
        error = np.abs(residual / scale).max()
        if error < min_error:
            best_solution, min_error = solution, error
        if not error > _ROUNDING_NOISE or min_error < _ACCEPTED_RESIDUAL < error / 1000:
            break
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        prev_rho = rho
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    if (
        not (error := np.abs((rhs - matvec(best_solution)) / scale).max())
        <= _ACCEPTED_RESIDUAL
    ):
        raise ConvergenceError(
            f"The fit of expected pay stopped with a relative residual of {error:.1e}."
        )
    return best_solution
