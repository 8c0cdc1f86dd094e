"""Exact Shapley contributions for the boosted attrition model.

Computes path-dependent Tree SHAP values (Lundberg, Erion and Lee, 2018) in log odds. A leaf depends only
on the few features on its path, and only on whether each falls within the leaf's range. Its contributions
are therefore precomputed for every bitmask of matched ranges, and explaining a case takes one lookup per
leaf. The lookup tables are comparable in size to the model and are serialized to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crewgauge.models.boosted import BINS, AttritionModel
from crewgauge.workspace import scratch_folder


class Range(NamedTuple):
    """A feature's interval ``above < bin <= up_to`` on a leaf's path, and the fraction of training cases it covers."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's additive log-odds value and the ranges on its decision path, keyed by feature index."""

    log_odds: float
    ranges: Mapping[int, Range]


def explain_predictions(model: AttritionModel, cases: DataFrame) -> DataFrame:
    """Add ``leave_probability``, ``base_log_odds`` and a ``<feature>_contribution`` for each feature.

    The base value and the contributions sum to the predicted log odds. For a model trained on a single
    class the log odds are undefined, so the base value is null and the contributions are 0.
    """
    output_cols = [f"{feature}_contribution" for feature in model.cuts]
    leaves = read_leaves(cases.sparkSession, model.booster) if model.booster else []
    base_value = sum(
        leaf.log_odds * math.prod(bounds.share for bounds in leaf.ranges.values())
        for leaf in leaves
    )
    lookups = [
        (
            [
                (feature, bounds.above, bounds.up_to)
                for feature, bounds in leaf.ranges.items()
            ],
            _build_contribution_table(leaf),
        )
        for leaf in leaves
    ]

    @F.pandas_udf(", ".join(f"{name} double" for name in output_cols))
    def compute_contributions(*features: pd.Series) -> pd.DataFrame:
        bins = [feature.to_numpy() for feature in features]
        totals = np.zeros((len(bins), len(bins[0])))
        for ranges, table in lookups:
            bitmask = sum(
                ((bins[f] > low) & (bins[f] <= high)) << bit
                for bit, (f, low, high) in enumerate(ranges)
            )
            for (feature, _, _), values_by_bitmask in zip(ranges, table):
                totals[feature] += values_by_bitmask[bitmask]
        return pd.DataFrame(dict(zip(output_cols, totals)))

    contributions = compute_contributions(
        *(F.col(BINS)[index] for index in range(len(output_cols)))
    )
    explained = model.predict(cases).withColumns(
        {
            "base_log_odds": F.lit(base_value if leaves else None).cast("double"),
            "_parts": contributions,
        }
    )
    return explained.select("*", "_parts.*").drop(BINS, "_parts")


def read_leaves(spark: SparkSession, booster: GBTClassificationModel) -> list[Leaf]:
    """Return all leaves of the ensemble. PySpark only exposes tree nodes through a saved model."""
    with scratch_folder(spark) as folder:
        booster.save(folder)
        nodes = {
            (row.treeID, row.nodeData.id): row.nodeData
            for row in spark.read.parquet(f"{folder}/data").collect()
        }

    def iter_leaves(
        tree_id: int, node: Row, weight: float, ranges: dict[int, Range]
    ) -> Iterator[Leaf]:
        if node.leftChild < 0:
            yield Leaf(
                2 * weight * node.prediction, ranges
            )  # MLlib's margin is half the log odds
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, fraction = ranges.get(feature, Range())
        child_bounds = {
            node.leftChild: (low, min(high, threshold)),
            node.rightChild: (max(low, threshold), high),
        }
        for child_id, bounds in child_bounds.items():
            child = nodes[tree_id, child_id]
            child_range = Range(
                *bounds, fraction * child.impurityStats[0] / node.impurityStats[0]
            )
            yield from iter_leaves(
                tree_id, child, weight, ranges | {feature: child_range}
            )

    trees = enumerate(booster.treeWeights)
    return [
        leaf
        for tree_id, weight in trees
        for leaf in iter_leaves(tree_id, nodes[tree_id, 0], weight, {})
    ]


def _build_contribution_table(leaf: Leaf) -> np.ndarray:
    """Compute the leaf's contribution for each path feature (rows) and each bitmask of matched ranges (columns)."""
    fractions = np.array([bounds.share for bounds in leaf.ranges.values()])
    num_features = len(fractions)
    in_range = np.arange(2**num_features) >> np.arange(num_features)[:, None] & 1
    table = np.zeros(in_range.shape)
    for i in range(num_features):
        other_features = [j for j in range(num_features) if j != i]
        for size in range(num_features):
            for coalition in combinations(other_features, size):
                leaf_prob = math.prod(
                    in_range[j] if j in coalition else fractions[j]
                    for j in other_features
                )
                table[i] += (
                    leaf_prob
                    * (in_range[i] - fractions[i])
                    / (num_features * math.comb(num_features - 1, size))
                )
    return leaf.log_odds * table
