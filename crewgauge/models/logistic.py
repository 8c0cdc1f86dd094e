"""Fit attrition weights to observed exits, for comparison with the manually configured weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.errors import ConvergenceError
from crewgauge.functions.literals import create_literal_df
from crewgauge.functions.numeric import as_double
from crewgauge.models.cases import FEATURES, LEFT
from crewgauge.workspace import scratch_copy


def fit_weights(
    cases: DataFrame,
    features: Sequence[str] = FEATURES,
    l2_penalty: float = 0.0005,
    max_iterations: int = 300,
) -> DataFrame:
    """Fit a logistic regression and return its unstandardized coefficients, one row per ``term``.

    Minimises the mean log loss plus ``l2_penalty`` times the squared weights; the intercept is not penalised.
    Null features are filled with 0, as in the risk score. The weights are null if only one class is present.
    Raises ``ConvergenceError`` if the fit reaches ``max_iterations``.
    """
    inputs = cases.select(
        F.col(LEFT).cast("double").alias("label"),
        *(as_double(f, 0).alias(f) for f in features),
    )
    weights = [None] * (len(features) + 1)
    with scratch_copy(inputs) as train_df:
        case_count, leaver_count = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if 0 < leaver_count < case_count:
            # MLlib halves its L2 term, so double the penalty.
            estimator = LogisticRegression(
                regParam=2 * l2_penalty, standardization=False, maxIter=max_iterations
            )
            model = estimator.fit(
                train_df.select(
                    "label", array_to_vector(F.array(*features)).alias("features")
                )
            )
            if model.summary.totalIterations >= max_iterations:
                raise ConvergenceError(
                    f"The attrition weights had not settled after {max_iterations} iterations."
                )
            weights = [*map(float, model.coefficients), model.intercept]
    terms = [
        (term, weight, case_count, leaver_count)
        for term, weight in zip([*features, "intercept"], weights)
    ]
    return create_literal_df(
        cases.sparkSession,
        terms,
        "term string, weight double, cases bigint, leavers bigint",
    )
