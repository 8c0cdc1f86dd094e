"""Validate the ML models against NumPy solutions, brute-force results and holdout metrics."""

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict
from contextlib import nullcontext

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crewgauge.errors import ConvergenceError
from crewgauge.models import boosted
from crewgauge.models.boosted import AttritionModel, BoostingParams, train_leave_model
from crewgauge.models.cases import FEATURES, build_attrition_cases
from crewgauge.models.expected_pay import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    with_expected_pay,
)
from crewgauge.models.logistic import fit_weights
from crewgauge.models.next_role import predict_moves
from crewgauge.models.shapley import explain_predictions, read_leaves
from crewgauge.operators import skew
from crewgauge.operators.lineage import materialize
from crewgauge.queries import learned, streams
from crewgauge.queries.careers import ROLE_MOVES_SQL
from crewgauge.sources.extracts import (
    CURATED,
    SEPARATIONS,
    read_extract,
    read_workforce,
)
from tests.awkward import generate_edge_case_extracts
from tests.builders import (
    day,
    fail,
    frame,
    get_physical_plan,
    collect_rows,
    settings,
    collect_sorted_rows,
    write_extracts,
)
from tests.comparison import run_sql, sql_rows

CASES_SQL = f"""
    SELECT employee_id, snapshot_date,
           EXISTS (SELECT 1 FROM separations AS s
                   WHERE s.employee_id = e.employee_id AND separation_date - snapshot_date BETWEEN 1 AND 90),
           {", ".join(f"coalesce(avg({feature}), 0)" for feature in FEATURES)}
    FROM employee_curated AS e WHERE employee_id IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY employee_id, snapshot_date
"""
LAST_CHANGES_SQL = """
    SELECT employee_id, snapshot_date, max(change_id) AS change_id,
           EXISTS (SELECT 1 FROM separations AS s
                   WHERE s.employee_id = c.employee_id AND separation_date - snapshot_date BETWEEN 1 AND 90) AS left_90d
    FROM snapshot_changes AS c WHERE employee_id IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY employee_id, snapshot_date
"""
HOLDOUT_DATE = day("2026-01-01")
TOY_FEATURES = ["a", "b", "c", "unused"]


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_logistic_weights_minimize_regularized_loss(spark, folder):
    cases = np.array([(*row[2:], 1.0) for row in sql_rows(CASES_SQL, folder)])
    labels, design = cases[:, 0], cases[:, 1:]
    penalty = np.diag([0.0005] * len(FEATURES) + [0.0])

    def compute_loss(weights):
        return (
            np.mean(np.logaddexp(0, design @ weights) - labels * (design @ weights))
            + weights @ penalty @ weights
        )

    optimal_weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ optimal_weights))
        hessian = (design.T * probs * (1 - probs)) @ design / len(labels) + 2 * penalty
        optimal_weights -= np.linalg.solve(
            hessian,
            design.T @ (probs - labels) / len(labels) + 2 * penalty @ optimal_weights,
        )

    terms, weights, case_counts, leaver_counts = zip(
        *collect_rows(learned.attrition_weights_fit(spark, folder))
    )
    assert (terms, set(case_counts), set(leaver_counts)) == (
        (*FEATURES, "intercept"),
        {len(labels)},
        {labels.sum()},
    )
    assert compute_loss(np.array(weights)) <= compute_loss(optimal_weights) * 1.0001


def test_single_class_yields_null_weights_and_constant_probability(spark):
    cases_df = frame(
        spark,
        "snapshot_date date, a double, left_90d boolean",
        (HOLDOUT_DATE, 1.0, True),
        (HOLDOUT_DATE, None, True),
    )
    assert collect_rows(fit_weights(cases_df, ["a"])) == [
        ("a", None, 2, 2),
        ("intercept", None, 2, 2),
    ]
    explained_df = explain_predictions(
        train_leave_model(cases_df, HOLDOUT_DATE, ["a"]), cases_df
    )
    assert (
        collect_rows(
            explained_df, "leave_probability", "base_log_odds", "a_contribution"
        )
        == [(1, None, 0)] * 2
    )


@pytest.mark.parametrize(
    ("extracts", "least_auc"), [("sample_folder", 0.65), ("large_folder", 0.73)]
)
def test_boosted_model_meets_auc_and_calibration_targets_on_holdout(
    spark, workspace, request, monkeypatch, extracts, least_auc
):
    folder = request.getfixturevalue(extracts)
    scored_pdf = learned.attrition_boosted_model(
        spark, folder, workspace=workspace
    ).toPandas()
    expected = sorted(
        row[:3] for row in sql_rows(CASES_SQL, folder) if row[1] >= HOLDOUT_DATE
    )
    assert (
        sorted(
            zip(scored_pdf.employee_id, scored_pdf.snapshot_date, scored_pdf.left_90d)
        )
        == expected
    )

    assert compute_auc(scored_pdf) >= least_auc
    assert scored_pdf.leave_probability.between(0, 1).all()
    assert scored_pdf.leave_probability.mean() == pytest.approx(
        scored_pdf.left_90d.mean(), abs=0.02
    )
    tuning_rows = collect_sorted_rows(
        spark.table(workspace.table("model_tuning")), "validation_log_loss", "chosen"
    )
    assert [chosen for _, chosen in tuning_rows] == [True, False, False]

    monkeypatch.setattr(learned, "train_leave_model", fail)
    assert learned.attrition_model_explanations(
        spark, folder, workspace=workspace
    ).count() == len(scored_pdf)
    assert_model_scores_change_feed(
        streams.attrition_model_serving(spark, folder, workspace), folder, least_auc
    )


def assert_model_scores_change_feed(predictions_df, folder, min_auc):
    """Assert that the saved model scores the latest change per key and reaches ``min_auc`` on labeled months."""
    changes_pdf = run_sql(LAST_CHANGES_SQL, folder).to_pandas()
    scored_pdf = changes_pdf.merge(
        predictions_df.toPandas(), how="outer", validate="1:1"
    )
    assert (
        len(scored_pdf) == len(changes_pdf)
        and scored_pdf.leave_probability.between(0, 1).all()
    )
    holdout_pdf = scored_pdf[
        scored_pdf.snapshot_date.between(HOLDOUT_DATE, day("2026-09-30"))
    ]
    assert compute_auc(holdout_pdf) >= min_auc
    assert holdout_pdf.leave_probability.mean() == pytest.approx(
        holdout_pdf.left_90d.mean(), abs=0.02
    )


def compute_auc(scored_pdf):
    positives = scored_pdf.left_90d.sum()
    negatives = (~scored_pdf.left_90d).sum()
    u_statistic = (
        scored_pdf.leave_probability.rank()[scored_pdf.left_90d].sum()
        - positives * (positives + 1) / 2
    )
    return u_statistic / (positives * negatives)


def test_future_separations_do_not_leak_into_predictions(spark, awkward_folder):
    workforce_df = read_workforce(spark, awkward_folder)
    separations_df = read_extract(spark, awkward_folder, SEPARATIONS)

    def fit_predict(label_source_df):
        cases_df = build_attrition_cases(workforce_df, label_source_df)
        model = train_leave_model(
            cases_df, day("2025-09-30"), candidates=[BoostingParams(2, 3, 0.5)]
        )
        return [
            row.leave_probability
            for row in model.predict(cases_df)
            .orderBy("employee_id", "snapshot_date")
            .collect()
        ]

    assert fit_predict(separations_df) == pytest.approx(
        fit_predict(separations_df.where(F.col("separation_date") < HOLDOUT_DATE))
    )


@pytest.fixture
def crowded_folder(spark, tmp_path, monkeypatch):
    """Extracts for 20,000 employees with one training and one holdout case each, too many for 2 shuffle partitions."""
    employee_ids = [10**9 + i // 2 for i in range(40_000)]
    snapshots = pa.table(
        {
            "employee_id": employee_ids,
            "snapshot_date": [day("2025-06-30"), HOLDOUT_DATE] * 20_000,
        }
    )
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 4000)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield write_extracts(
            tmp_path, generate_edge_case_extracts() | {CURATED: snapshots}
        )


@pytest.fixture
def thinly_spread_folder(spark, crowded_folder, no_broadcasts):
    """The same extracts with enough shuffle partitions, each so small that AQE would coalesce them all."""
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield crowded_folder


def assert_task_sizes_bounded(cases_df):
    partition_sizes = Counter(collect_rows(cases_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 4000


def test_scoring_partition_sizes_are_bounded(spark, crowded_folder):
    assert_task_sizes_bounded(learned.attrition_boosted_model(spark, crowded_folder))


def test_scoring_partitions_are_not_over_coalesced(spark, thinly_spread_folder):
    assert_task_sizes_bounded(
        learned.attrition_boosted_model(spark, thinly_spread_folder)
    )


def test_separations_are_not_broadcast(spark, awkward_folder):
    cases_df = build_attrition_cases(
        read_workforce(spark, awkward_folder),
        read_extract(spark, awkward_folder, SEPARATIONS),
    )
    assert any(row.left_90d for row in cases_df.collect())
    assert "BroadcastExchange" not in get_physical_plan(cases_df)


def test_explanation_partition_sizes_are_bounded(spark, crowded_folder):
    assert_task_sizes_bounded(
        learned.attrition_model_explanations(spark, crowded_folder)
    )


def test_explanation_partitions_are_not_over_coalesced(spark, thinly_spread_folder):
    assert_task_sizes_bounded(
        learned.attrition_model_explanations(spark, thinly_spread_folder)
    )


def test_serving_model_training_partition_sizes_are_bounded(
    spark, crowded_folder, monkeypatch
):
    captured_dfs = []

    def train_spy(cases_df, until):
        captured_dfs.append(cases_df.where(F.col("snapshot_date") <= until))
        return train_leave_model(cases_df, until)

    monkeypatch.setattr(learned, "train_leave_model", train_spy)
    streams.attrition_model_serving(spark, crowded_folder)
    (training_df,) = captured_dfs
    assert_task_sizes_bounded(training_df)


def test_serving_model_training_partitions_are_not_over_coalesced(
    spark, thinly_spread_folder, monkeypatch
):
    captured_dfs = []

    def train_spy(cases_df, until):
        captured_dfs.append(cases_df.where(F.col("snapshot_date") <= until))
        return train_leave_model(cases_df, until)

    monkeypatch.setattr(learned, "train_leave_model", train_spy)
    streams.attrition_model_serving(spark, thinly_spread_folder)
    (training_df,) = captured_dfs
    # Select the label so the separations join is not pruned; that join must not coalesce the partitions either.
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            training_df.select(F.spark_partition_id(), "left_90d")
        )
    )
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 4000


@pytest.mark.parametrize(("features", "bins", "numbers"), [(8, 10, 1), (20, 16, 2)])
def test_binned_cases_are_aggregated_losslessly_on_packed_key(
    spark, monkeypatch, features, bins, numbers
):
    rng = random.Random(3)
    feature_names = [f"f{i}" for i in range(features)]
    captured_dfs = []
    feature_vectors = [
        [rng.choice([None, *range(40)]) for _ in feature_names] for _ in range(60)
    ]
    early_date = HOLDOUT_DATE - dt.timedelta(400)
    rows = [
        (
            rng.choice([early_date, HOLDOUT_DATE]),
            rng.random() < 0.3,
            *rng.choice(feature_vectors),
        )
        for _ in range(600)
    ]
    cases_df = frame(
        spark,
        f"snapshot_date date, left_90d boolean, {', '.join(f'{n} double' for n in feature_names)}",
        *rows,
    )

    def materialize_spy(df, **metrics):
        captured_dfs.append(df)
        return materialize(df, **metrics)

    monkeypatch.setattr(boosted, "materialize", materialize_spy)
    monkeypatch.setattr(boosted, "scratch_copy", nullcontext)
    model = train_leave_model(
        cases_df, HOLDOUT_DATE, feature_names, [BoostingParams(1, 1, 0.3)], bins=bins
    )
    (aggregated_df,) = captured_dfs
    binned_rows = collect_rows(
        model.predict(cases_df), "left_90d", "snapshot_date", "bins"
    )
    group_counts = Counter(
        (label, date == HOLDOUT_DATE, date == early_date, tuple(bin_ids))
        for label, date, bin_ids in binned_rows
    )
    expected = sorted(
        (*flags, list(bin_ids), count)
        for (*flags, bin_ids), count in group_counts.items()
    )
    assert (
        collect_sorted_rows(aggregated_df, "label", "late", "early", "bins", "weight")
        == expected
    )
    (shuffle_key,) = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(aggregated_df)
    )
    assert len(shuffle_key.split(", ")) == numbers


@pytest.fixture(scope="module")
def toy_model(spark):
    """A model and its synthetic training data, in which a and b interact and a null c is predictive."""
    rng = random.Random(6)
    cases = []
    for i in range(1500):
        a = rng.random()
        b = rng.random()
        c = rng.choice([None, 0.0, 1.0])
        label = rng.random() < 0.1 + 0.6 * (a > 0.5) * (0.3 < b < 0.8) + 0.2 * (
            c is None
        )
        cases.append((HOLDOUT_DATE - dt.timedelta(i % 600), a, b, c, None, label))
    schema = "snapshot_date date, a double, b double, c double, unused double, left_90d boolean"
    cases = frame(spark, schema, *cases)
    return (
        train_leave_model(
            cases,
            HOLDOUT_DATE,
            TOY_FEATURES,
            [BoostingParams(1, 2, 0.3), BoostingParams(4, 3, 0.3)],
        ),
        cases,
    )


def test_tuning_selects_deeper_trees_to_capture_feature_interaction(toy_model):
    assert toy_model[0].chosen.depth == 4


def test_tuning_runs_on_short_history(toy_model):
    recent_df = toy_model[1].where(
        F.col("snapshot_date") > HOLDOUT_DATE - dt.timedelta(100)
    )
    model = train_leave_model(
        recent_df, HOLDOUT_DATE, TOY_FEATURES, [BoostingParams(1, 1, 0.3)]
    )
    assert None not in model.validation_loss.values()


def test_save_and_load_preserves_predictions(spark, workspace, toy_model):
    model, cases_df = toy_model
    model.save(spark, workspace.path("model"))
    loaded_model = AttritionModel.load(spark, workspace.path("model"))
    assert collect_rows(loaded_model.predict(cases_df)) == collect_rows(
        model.predict(cases_df)
    )
    assert collect_rows(loaded_model.tuning_record(spark)) == collect_rows(
        model.tuning_record(spark)
    )


def test_contributions_match_shapley_values_and_sum_to_prediction(spark, toy_model):
    model, cases_df = toy_model
    leaves = read_leaves(spark, model.booster)
    feature_ids = range(len(TOY_FEATURES))

    def expected_log_odds(bins, coalition):
        return sum(
            leaf.log_odds
            * math.prod(
                r.above < bins[f] <= r.up_to if f in coalition else r.share
                for f, r in leaf.ranges.items()
            )
            for leaf in leaves
        )

    for (bins,), row in zip(
        collect_rows(model.predict(cases_df), "bins")[:25],
        explain_predictions(model, cases_df).collect(),
    ):
        shapley_values = [0.0] * len(feature_ids)
        for permutation in itertools.permutations(feature_ids):
            for i, feature_id in enumerate(permutation):
                marginal = expected_log_odds(
                    bins, permutation[: i + 1]
                ) - expected_log_odds(bins, permutation[:i])
                shapley_values[feature_id] += marginal / math.factorial(
                    len(feature_ids)
                )
        contributions = [row[f"{feature}_contribution"] for feature in TOY_FEATURES]
        assert contributions == pytest.approx(shapley_values)
        assert 1 / (
            1 + math.exp(-row.base_log_odds - sum(contributions))
        ) == pytest.approx(row.leave_probability)


def assert_least_squares_fit(fitted_pdf):
    design = pd.get_dummies(
        fitted_pdf[[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]],
        columns=list(CATEGORICAL_FEATURES),
        dummy_na=True,
    ).to_numpy(float)
    expected = np.exp(
        design
        @ np.linalg.lstsq(design, np.log(fitted_pdf.compensation_amount), rcond=None)[0]
    )
    assert fitted_pdf.expected_pay.to_numpy() == pytest.approx(expected, rel=1e-9)
    assert fitted_pdf.pay_ratio.to_numpy() == pytest.approx(
        fitted_pdf.compensation_amount / expected, rel=1e-9
    )


def test_expected_pay_matches_dense_least_squares_fit(spark, folder):
    workforce_df = read_workforce(spark, folder).where(
        "snapshot_date >= DATE '2026-04-01'"
    )
    fitted_pdf = with_expected_pay(workforce_df).toPandas()
    assert (
        len(fitted_pdf)
        == workforce_df.dropna(subset=NUMERIC_FEATURES)
        .where("compensation_amount > 0")
        .count()
    )
    assert_least_squares_fit(fitted_pdf)


def test_expected_pay_stays_accurate_with_high_cardinality_sites(spark):
    rng = random.Random(8)

    def make_employee(band, site):
        measures = rng.randrange(300), rng.uniform(1, 5), rng.lognormvariate(11, 0.4)
        return band, f"family {rng.randrange(12)}", f"site {site}", *measures

    employees = [
        make_employee("alone", 0),
        *(make_employee(f"band {rng.randrange(40)}", i % 2100) for i in range(4400)),
    ]
    categorical_schema = ", ".join(
        f"{feature} string" for feature in CATEGORICAL_FEATURES
    )
    schema = f"{categorical_schema}, tenure_months int, performance_rating double, compensation_amount double"
    fitted_pdf = with_expected_pay(frame(spark, schema, *employees)).toPandas()
    assert_least_squares_fit(fitted_pdf)
    assert fitted_pdf.pay_ratio[fitted_pdf.pay_band == "alone"].item() == pytest.approx(
        1, rel=1e-9
    )


def test_fit_raises_if_not_converged_within_max_iterations(spark, awkward_folder):
    workforce_df = read_workforce(spark, awkward_folder)
    with pytest.raises(ConvergenceError):
        with_expected_pay(workforce_df, max_iterations=3)
    with pytest.raises(ConvergenceError):
        fit_weights(
            build_attrition_cases(
                workforce_df, read_extract(spark, awkward_folder, SEPARATIONS)
            ),
            max_iterations=2,
        )


@pytest.mark.parametrize(
    "extracts", ["awkward_folder", "sample_folder", "large_folder"]
)
def test_next_role_predictions_are_valid_and_competitive_with_frequency_baseline(
    spark, request, extracts
):
    folder = request.getfixturevalue(extracts)
    moves = sql_rows(ROLE_MOVES_SQL, folder)
    transition_counts = defaultdict(Counter)
    for _, _, from_role, to_role in (move for move in moves if move[1] < HOLDOUT_DATE):
        transition_counts[from_role][to_role] += 1
    known_roles = {
        role
        for from_role, counts in transition_counts.items()
        for role in (from_role, *counts)
    }

    predictions = collect_sorted_rows(learned.next_role_model(spark, folder))
    assert [row[:4] for row in predictions] == sorted(
        move for move in moves if move[1] >= HOLDOUT_DATE
    )
    hits_over_baseline = 0
    for _, _, from_role, to_role, *top_roles in predictions:
        non_null_roles = [role for role in top_roles if role is not None]
        assert top_roles[: len(non_null_roles)] == non_null_roles
        assert len(set(non_null_roles) & known_roles - {from_role}) == len(
            non_null_roles
        )
        baseline_roles = sorted(
            transition_counts[from_role],
            key=lambda role: (-transition_counts[from_role][role], role),
        )[:3]
        hits_over_baseline += (to_role in non_null_roles) - (to_role in baseline_roles)
    assert hits_over_baseline / len(predictions) >= -0.03


def test_predicts_return_to_recent_role_unless_unseen_in_training(spark):
    moves = [
        (1, "2025-01-31", "A", "B"),
        (1, "2025-02-28", "B", "A"),
        (2, "2025-05-31", "B", "C"),
    ]
    moves += [(3, "2026-01-31", "C", "b "), (3, "2026-02-28", "b ", "C")]
    moves += [(4, "2026-01-31", "New", "A"), (4, "2026-02-28", "A", "New")]
    schema = "employee_id int, move_date date, from_role string, to_role string"
    moves_df = frame(
        spark,
        schema,
        *(
            (employee_id, day(move_date), *roles)
            for employee_id, move_date, *roles in moves
        ),
    )
    predictions_df = predict_moves(
        moves_df.withColumn("held_until", F.date_sub("move_date", 28)), HOLDOUT_DATE
    )
    assert [row[4:] for row in collect_sorted_rows(predictions_df)] == [
        ("A", "B", None),
        ("C", "A", "B"),
        ("A", "B", "C"),
        ("B", "C", None),
    ]
