"""Test boosted trees: split selection, leaf values, early stopping and expanding-window training."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.config import Boosting
from slotcast.models import fitting
from slotcast.models.boosting import fit_boosted_trees
from slotcast.models.ensembles import fit_ensembles
from slotcast.models.examples import TrainingExamples
from slotcast.schemas import LABEL
from slotcast.session import materialize
from tests.support import to_multiset, make_toy_training_set

TWO_FEATURES = Boosting(features=("a", "b"))


def fit(rows: list[tuple], config: Boosting) -> dict:
    weighted_rows = [(*row, weight) for row, weight in to_multiset(rows).items()]
    table = pa.table(
        list(zip(*weighted_rows)), names=["a", "b", LABEL, "held_out", "weight"]
    )
    return fit_boosted_trees(TrainingExamples(table, config), config)


def compute_split_score(residuals: np.ndarray, leaf_ids: np.ndarray) -> float:
    return sum(
        residuals[leaf_ids == n].sum() ** 2 / ((leaf_ids == n).sum() + 3)
        for n in set(leaf_ids)
    )


value = st.one_of(st.none(), st.integers(0, 4))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(value, value, st.integers(0, 9), st.just(False)), min_size=1))
def test_each_level_selects_highest_gain_split(rows):
    (tree,) = fit(rows, replace(TWO_FEATURES, max_rounds=1, depth=3))["trees"]
    features = np.array(
        [[-1 if cell is None else cell for cell in row[:2]] for row in rows]
    )
    residuals = np.array([row[2] for row in rows]) - np.mean([row[2] for row in rows])

    leaf_ids = np.zeros(len(rows), dtype=int)
    for level in range(3):
        splits = [
            leaf_ids + (column > cutoff) * 2**level
            for column in features.T
            for cutoff in range(-1, 5)
        ]
        best_gain = max(
            compute_split_score(residuals, split) for split in splits
        ) - compute_split_score(residuals, leaf_ids)
        if level == len(tree["gains"]):
            assert best_gain < 1e-8
            break
        assert tree["gains"][level] == pytest.approx(best_gain)
        threshold = max(tree["thresholds"][level], -1)
        leaf_ids += (features[:, tree["feature_nos"][level]] > threshold) * 2**level
    for leaf_id, leaf_value in enumerate(tree["leaves"]):
        leaf_residuals = residuals[leaf_ids == leaf_id]
        assert leaf_value == pytest.approx(
            0.05 * leaf_residuals.sum() / (len(leaf_residuals) + 3), abs=1e-10
        )


def test_split_scoring_uses_only_non_empty_leaves(monkeypatch):
    original_einsum, recorded_totals = np.einsum, []

    def einsum_spy(subscripts, residual_sums, regularized_means):
        if residual_sums.shape[1] > 1:
            recorded_totals.append(residual_sums[:, -1])
        return original_einsum(subscripts, residual_sums, regularized_means)

    monkeypatch.setattr(np, "einsum", einsum_spy)
    rows = [(a, 0, label, False) for a, label in enumerate([0, 1, 4, 16, 64])] * 1000
    fit(rows, replace(TWO_FEATURES, max_rounds=1, depth=4))
    assert [len(totals) for totals in recorded_totals[::2]] == [1, 2, 3, 4]
    assert sorted(recorded_totals[-2]) == [-33_000, -13_000, -1_000, 47_000]


def test_distinguishes_null_from_zero():
    rows = [(None, 1, 0, False), (0, 1, 10, False)] * 20
    first_tree = fit(rows, replace(TWO_FEATURES, max_rounds=1))["trees"][0]
    assert list(first_tree["thresholds"]) == [-np.inf]
    assert first_tree["leaves"][0] < 0 < first_tree["leaves"][1]


def test_early_stopping_truncates_to_best_iteration():
    rng = np.random.default_rng(3)
    rows = [
        (a, b, a + noise, index % 4 == 0)
        for index, (a, b, noise) in enumerate(rng.integers(0, 8, (200, 3)).tolist())
    ]
    model = fit(rows, TWO_FEATURES)
    held_out_rmse = [error["held_out_rmse"] for error in model["errors"]]
    assert (
        len(model["trees"]) == np.argmin(held_out_rmse) + 1 == len(held_out_rmse) - 50
    )
    assert fit(rows[::-1], TWO_FEATURES)["errors"] == model["errors"]


def test_config_rejects_non_positive_depth():
    with pytest.raises(ValueError, match="depth"):
        Boosting(depth=0)


def test_expanding_window_models_match_independently_fitted_models(spark, monkeypatch):
    monkeypatch.setattr(fitting, "STEPS_PER_TASK", 3)
    config = Boosting(max_rounds=3, depth=2)
    training_df = make_toy_training_set(spark, "KAAA", "KBBB").selectExpr(
        "*",
        "2 AS first_step",
        "4 AS last_step",
        "fold AS valid_from",
        "fold + 2 AS valid_until",
        "fold AS held_out_until",
    )
    per_step_df = training_df.selectExpr("*", "explode(array(2, 3, 4)) AS step")
    per_step_df = per_step_df.filter("step BETWEEN valid_from AND valid_until")
    per_step_df = per_step_df.selectExpr("*", "1 AS weight", "step = fold AS held_out")
    actual_df = fitting.fit_expanding_window_models(training_df, config)
    expected_df = fitting.fit_models(per_step_df, ["airport", "step"], config).drop(
        "variant"
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_model_is_independent_of_other_airports_and_partitioning(spark):
    config = Boosting(max_rounds=5)
    single_airport_df = make_toy_training_set(spark, "KAAA")
    multi_airport_df = (
        make_toy_training_set(spark, "KBBB", rows=90)
        .union(single_airport_df)
        .repartition(5)
    )
    single_airport_models, multi_airport_models = (
        fit_ensembles(df, config).filter("airport = 'KAAA'").orderBy("fold").collect()
        for df in (single_airport_df, multi_airport_df)
    )
    assert single_airport_models == multi_airport_models
