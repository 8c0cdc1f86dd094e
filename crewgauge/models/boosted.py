"""Gradient-boosted trees for attrition probability, tuned and trained without temporal leakage.

Features are discretised into quantile bins, and cases with the same bins and label are aggregated into one
weighted row. Boosting then iterates over those rows, whose count is bounded by the bin combinations,
instead of over every snapshot.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewgauge.concurrency import run_concurrently
from crewgauge.functions.literals import create_literal_df
from crewgauge.models.cases import FEATURES, HORIZON_DAYS, LEFT
from crewgauge.operators.lineage import materialize
from crewgauge.operators.ranks import quantile_cuts
from crewgauge.operators.snapshots import drop_nulls
from crewgauge.schema import DATE
from crewgauge.workspace import scratch_copy

PROBABILITY, BINS = "leave_probability", "bins"

# Minimum fraction of cases per leaf, to avoid overfitting to a few employees.
_SMALLEST_LEAF = 0.005


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters: maximum tree depth, number of trees and learning rate."""

    depth: int
    trees: int
    step_size: float


# Each candidate takes about thirty passes over the data: many shallow trees, or fewer deep ones.
CANDIDATES = (
    BoostingParams(2, 15, 0.8),
    BoostingParams(3, 10, 0.8),
    BoostingParams(4, 8, 0.8),
)


@dataclass(frozen=True)
class AttritionModel:
    """A trained attrition model. With single-class training data, it has no booster and predicts ``base_rate``."""

    cuts: Mapping[str, Sequence[float]]
    booster: GBTClassificationModel | None
    base_rate: float
    chosen: BoostingParams
    validation_loss: Mapping[BoostingParams, float | None]

    def predict(self, cases: DataFrame) -> DataFrame:
        """Score each case, adding the ``bins`` and ``leave_probability`` columns."""
        binned_df = cases.withColumn(BINS, F.array(*_bin_features(self.cuts)))
        if self.booster is None:
            return binned_df.withColumn(PROBABILITY, F.lit(self.base_rate))
        return _with_probability(binned_df, self.booster)

    def tuning_record(self, spark: SparkSession) -> DataFrame:
        """Return each candidate's hyperparameters, its validation log loss and whether it was selected."""
        trials = [
            (*astuple(params), loss, params == self.chosen)
            for params, loss in self.validation_loss.items()
        ]
        schema = "depth int, trees int, step_size double, validation_log_loss double, chosen boolean"
        return create_literal_df(spark, trials, schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder on any file system accessible to Spark."""
        metadata = {
            "cuts": self.cuts,
            "booster": self.booster and f"booster_{uuid.uuid4().hex[:12]}",
            "base_rate": self.base_rate,
            "chosen": astuple(self.chosen),
            "trials": [
                (astuple(params), loss) for params, loss in self.validation_loss.items()
            ],
        }
        if self.booster is not None:
            self.booster.save(f"{folder}/{metadata['booster']}")
        create_literal_df(spark, [(json.dumps(metadata),)], "value string").write.text(
            f"{folder}/about"
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the metadata path exists; ``save`` writes it last."""
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/about")
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> AttritionModel:
        """Load a saved model to score or explain new months without retraining."""
        metadata = json.loads(spark.read.text(f"{folder}/about").first().value)
        booster = (
            GBTClassificationModel.load(f"{folder}/{metadata['booster']}")
            if metadata["booster"]
            else None
        )
        losses = {BoostingParams(*params): loss for params, loss in metadata["trials"]}
        return cls(
            metadata["cuts"],
            booster,
            metadata["base_rate"],
            BoostingParams(*metadata["chosen"]),
            losses,
        )


def train_leave_model(
    cases: DataFrame,
    cutoff_date: dt.date,
    features: Sequence[str] = FEATURES,
    candidates: Sequence[BoostingParams] = CANDIDATES,
    validation_days: int = 180,
    bins: int = 10,
) -> AttritionModel:
    """Train on cases dated on or before ``cutoff_date``, using the candidate with the lowest validation loss.

    Candidates are evaluated on the last ``validation_days``. To prevent label leakage, they are fitted on
    cases whose outcome was known before that window began. For short histories, the validation window and
    the gap before it are each capped at a quarter of the date range. With a single date, the first
    candidate is used.
    """
    with scratch_copy(
        cases.filter(F.col(DATE) <= cutoff_date).select(DATE, LEFT, *features)
    ) as training_df:
        cuts = _compute_bin_edges(training_df, features, bins)
        label_and_split_cols = [
            F.col(LEFT).cast("double").alias("label"),
            *_time_split_flags(training_df, validation_days),
        ]
        weighted_df = _deduplicate_with_weights(
            training_df.select(*label_and_split_cols, *_bin_features(cuts)),
            max(bins, 2),
        )
        weight = F.col("weight")
        cells = materialize(
            weighted_df.select(
                "label", "late", "early", weight, F.array(*features).alias(BINS)
            ),
            base_rate=F.sum(weight * F.col("label")) / F.sum(weight),
            comparable=F.bool_or("late") & F.bool_or("early"),
        )

    base_rate = cells.metrics["base_rate"] or 0.0
    best_params = candidates[0]
    losses = dict.fromkeys(candidates)
    if base_rate in (0.0, 1.0):
        return AttritionModel(cuts, None, base_rate, best_params, losses)
    if cells.metrics["comparable"]:
        trials = {
            params: partial(_compute_validation_loss, cells.frame, params)
            for params in candidates
        }
        losses = run_concurrently(cases.sparkSession, trials)
        best_params = min(candidates, key=losses.get)
    return AttritionModel(
        cuts, _fit_booster(cells.frame, best_params), base_rate, best_params, losses
    )


def _time_split_flags(training_df: DataFrame, validation_days: int) -> list[Column]:
    """Return boolean columns marking the validation (``late``) and training (``early``) splits for tuning."""
    date_range = training_df.select(
        F.struct(F.min(DATE).alias("first"), F.max(DATE).alias("last"))
    ).scalar()
    age_days = F.datediff(date_range["last"], DATE)
    max_window_days = F.datediff(date_range["last"], date_range["first"]) / 4
    holdout_days, gap_days = (
        F.least(F.lit(days), max_window_days)
        for days in (validation_days, HORIZON_DAYS)
    )
    return [
        (age_days < holdout_days).alias("late"),
        (age_days >= holdout_days + gap_days).alias("early"),
    ]


def _compute_bin_edges(
    training_df: DataFrame, features: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute bin edges from exact quantiles; approximate quantiles would make the model depend on row order."""
    values_df = drop_nulls(
        training_df.unpivot([], list(features), "feature", "value"), "value"
    )
    histogram_df = values_df.groupBy("feature", "value").count()
    edges_by_feature = dict(
        quantile_cuts(histogram_df, ["feature"], "value", "count", bins).collect()
    )
    return {name: sorted(set(edges_by_feature.get(name, ()))) for name in features}


def _bin_features(cuts: Mapping[str, Sequence[float]]) -> list[Column]:
    """Map each feature to its bin index: the number of edges below its value, or -1 for null."""
    binned_cols = []
    for name, edges in cuts.items():
        value = F.col(name)
        bin_expr = F.when(value.isNull(), -1)
        for bin_index, edge in enumerate(edges):
            bin_expr = bin_expr.when(value <= edge, bin_index)
        binned_cols.append(bin_expr.otherwise(len(edges)).alias(name))
    return binned_cols


def _deduplicate_with_weights(binned_df: DataFrame, num_levels: int) -> DataFrame:
    """Deduplicate rows, adding their counts as ``weight``. Values must be integers in ``[-1, num_levels)``.

    Each task holds every distinct row of its input in memory, at eight bytes per column. To reduce memory
    use, the columns are bit-packed into as few longs as possible for grouping and unpacked afterwards.
    """
    bit_width = num_levels.bit_length()
    packed_cols, unpacked_cols = {}, []
    for index, field in enumerate(binned_df.schema):
        word_index, slot = divmod(index, 63 // bit_width)
        name = f"_packed_{word_index}"
        shift = slot * bit_width
        packed_cols[name] = packed_cols.get(name, 0) + F.shiftleft(
            F.col(field.name).cast("long") + 1, shift
        )
        value = F.shiftright(name, shift).bitwiseAND(2**bit_width - 1) - 1
        unpacked_cols.append(value.cast(field.dataType).alias(field.name))
    counts_df = (
        binned_df.withColumns(packed_cols)
        .groupBy(*packed_cols)
        .agg(F.count("*").alias("weight"))
    )
    return counts_df.select(*unpacked_cols, "weight")


def _with_feature_vector(binned_df: DataFrame) -> DataFrame:
    return binned_df.withColumn(
        "features", array_to_vector(F.col(BINS).cast("array<double>"))
    )


def _fit_booster(cells: DataFrame, settings: BoostingParams) -> GBTClassificationModel:
    classifier = GBTClassifier(
        maxDepth=settings.depth,
        maxIter=settings.trees,
        stepSize=settings.step_size,
        weightCol="weight",
        minWeightFractionPerNode=_SMALLEST_LEAF,
        seed=0,
    )
    return classifier.fit(_with_feature_vector(cells))


def _with_probability(
    binned_df: DataFrame, booster: GBTClassificationModel
) -> DataFrame:
    scored_df = booster.transform(_with_feature_vector(binned_df))
    return scored_df.select(
        *binned_df.columns, vector_to_array(F.col("probability"))[1].alias(PROBABILITY)
    )


def _compute_validation_loss(cells: DataFrame, settings: BoostingParams) -> float:
    scored_df = _with_probability(
        cells.filter("late"), _fit_booster(cells.filter("early"), settings)
    )
    likelihood = F.when(F.col("label") == 1, F.col(PROBABILITY)).otherwise(
        1 - F.col(PROBABILITY)
    )
    log_loss = -F.log(F.greatest(likelihood, F.lit(1e-15)))
    return scored_df.agg(F.sum(log_loss * F.col("weight")) / F.sum("weight")).first()[0]
