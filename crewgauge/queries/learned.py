"""Queries backed by models trained on the extracts. They are evaluated on accuracy, so they have no SQL equivalent.

The boosted model is persisted in the ``workspace``. Pass the same workspace again to load it instead of retraining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.models.boosted import PROBABILITY, AttritionModel, train_leave_model
from crewgauge.models.cases import FEATURES, HORIZON_DAYS, LEFT, build_attrition_cases
from crewgauge.models.expected_pay import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    with_expected_pay,
)
from crewgauge.models.logistic import fit_weights
from crewgauge.models.next_role import predict_moves
from crewgauge.models.shapley import explain_predictions
from crewgauge.operators.careers import role_moves
from crewgauge.operators.snapshots import filter_latest_month
from crewgauge.schema import DATE, SNAPSHOT_KEY
from crewgauge.sinks.tables import write_table
from crewgauge.sources.extracts import SEPARATIONS, read_extract, read_workforce
from crewgauge.workspace import Workspace

# Models are trained on data known before this date and applied to data on or after it.
HOLDOUT_START = dt.date(2026, 1, 1)


def attrition_weights_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the eight attrition weights by logistic regression on observed exits."""
    return fit_weights(_load_attrition_cases(spark, folder))


def attrition_boosted_model(
    spark: SparkSession,
    folder: str,
    holdout_start: dt.date = HOLDOUT_START,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Predict each holdout snapshot's 90-day exit probability with boosted trees trained on earlier snapshots."""
    model, holdout_df = _get_model_and_holdout(spark, folder, holdout_start, workspace)
    return model.predict(holdout_df).select(*SNAPSHOT_KEY, LEFT, PROBABILITY)


def attrition_model_explanations(
    spark: SparkSession,
    folder: str,
    holdout_start: dt.date = HOLDOUT_START,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Decompose each boosted model prediction into base log odds plus a Shapley value per feature."""
    return explain_predictions(
        *_get_model_and_holdout(spark, folder, holdout_start, workspace)
    ).drop(LEFT, *FEATURES)


def expected_pay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest month's pay with the pay predicted from band, job family, site, tenure and rating."""
    latest_df = filter_latest_month(read_workforce(spark, folder))
    input_df = latest_df.select(
        *SNAPSHOT_KEY, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "compensation_amount"
    )
    return with_expected_pay(input_df).select(
        *SNAPSHOT_KEY, "pay_band", "compensation_amount", "expected_pay", "pay_ratio"
    )


def next_role_model(
    spark: SparkSession, folder: str, holdout_start: dt.date = HOLDOUT_START
) -> DataFrame:
    """Return each holdout role change with the top three next roles predicted from earlier transitions."""
    return predict_moves(role_moves(read_workforce(spark, folder)), holdout_start)


def _load_attrition_cases(spark: SparkSession, folder: str) -> DataFrame:
    return build_attrition_cases(
        read_workforce(spark, folder), read_extract(spark, folder, SEPARATIONS)
    )


def load_or_train_leave_model(
    workspace: Workspace,
    spark: SparkSession,
    folder: str,
    holdout_start: dt.date = HOLDOUT_START,
) -> AttritionModel:
    """Load the boosted model from the workspace. If it is missing, train and save it and log the tuning results."""
    # Training ends with the last month whose labels were all known before the holdout began.
    training_cutoff = (holdout_start - dt.timedelta(HORIZON_DAYS)).replace(
        day=1
    ) - dt.timedelta(1)
    path = workspace.path(f"models/leave_until_{training_cutoff}")
    if not AttritionModel.is_saved(spark, path):
        model = train_leave_model(_load_attrition_cases(spark, folder), training_cutoff)
        tuning_df = model.tuning_record(spark).withColumn(
            "trained_until", F.lit(training_cutoff)
        )
        write_table(tuning_df, workspace.table("model_tuning"), "append")
        model.save(spark, path)
    return AttritionModel.load(spark, path)


def _get_model_and_holdout(
    spark: SparkSession,
    folder: str,
    holdout_start: dt.date,
    workspace: Workspace | None,
) -> tuple[AttritionModel, DataFrame]:
    """Return the trained model and its holdout set."""
    model = load_or_train_leave_model(
        workspace or Workspace.create(spark, "model"), spark, folder, holdout_start
    )
    return model, _load_attrition_cases(spark, folder).filter(
        F.col(DATE) >= holdout_start
    )
