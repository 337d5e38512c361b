"""Check Shapley values and permutation importance against pure-Python reference implementations."""

import itertools
import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from slotcast.config import Boosting
from slotcast.models.ensembles import fit_ensembles
from slotcast.models.explanations import (
    compute_permutation_errors,
    permute_weighted_column,
)
from slotcast.plans.explaining import explain_test_features, permute_held_out_features
from slotcast.plans.features import TEST_FEATURES
from slotcast.plans.training import MODELS, TRAINING_SET
from slotcast.schemas import FEATURES, LABEL
from tests.support import make_toy_training_set

VARYING_FEATURES = (
    "tfm_arrivals",
    "combined_arrivals",
    "horizon",
    "total_floor_arrivals",
)


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Write the training set, models and test features to a folder. Only four features vary."""
    folder = str(tmp_path_factory.mktemp("explained"))
    exprs = dict.fromkeys(FEATURES, "1") | {
        name: f"{name} % 3" for name in VARYING_FEATURES
    }
    exprs |= {
        "total_floor_arrivals": "nullif(total_floor_arrivals % 2, 1)",
        "split": "'train'",
    }
    exprs |= {
        LABEL: f"{LABEL} % 3 * (horizon % 3) + 4 * (combined_arrivals % 3)",
        "week_no": "0",
    }
    dtypes = TRAINING_SET.columns.items()
    columns = (
        f"CAST({exprs.get(name, name)} AS {dtype}) AS {name}" for name, dtype in dtypes
    )
    train_df = make_toy_training_set(spark, "KAAA", rows=120).selectExpr(*columns)
    train_df = TRAINING_SET.store(train_df, folder)
    models_df = MODELS.store(
        fit_ensembles(train_df, Boosting(max_rounds=6, learning_rate=0.4)), folder
    )
    TEST_FEATURES.write(train_df.filter("hour(bucket_start) = 1"), folder)
    return folder, [row.asDict() for row in train_df.collect()], models_df.collect()


def null_to_neg_inf(value):
    return -math.inf if value is None else value


def predict(model, row):
    prediction = model.base
    for tree in model.trees:
        split_values = (
            null_to_neg_inf(row[model.features[index]]) for index in tree.feature_nos
        )
        split_bits = (
            value > threshold for value, threshold in zip(split_values, tree.thresholds)
        )
        prediction += tree.leaves[
            sum(bit << level for level, bit in enumerate(split_bits))
        ]
    return prediction


def test_shapley_values_equal_mean_marginal_contribution_over_all_permutations(
    spark, saved
):
    folder, rows, models = saved

    def coalition_value(row, coalition):
        fixed = {name: row[name] for name in coalition}
        return fmean(
            fmean(
                predict(model, other | fixed)
                for other in rows
                if other["fold"] != model.fold
            )
            for model in models
        )

    actual = explain_test_features(spark, folder, folder).collect()
    test_rows = [row for row in rows if row["bucket_start"].hour == 1]
    assert len(actual) == 22 * len(test_rows) > 0
    orders = list(itertools.permutations(VARYING_FEATURES))
    coalitions = {frozenset(order[:n]) for order in orders for n in range(5)}
    for row in test_rows:
        coalition_values = {
            coalition: coalition_value(row, coalition) for coalition in coalitions
        }
        expected = dict.fromkeys(FEATURES, 0.0)
        for order, n in itertools.product(orders, range(4)):
            marginal = (
                coalition_values[frozenset(order[: n + 1])]
                - coalition_values[frozenset(order[:n])]
            )
            expected[order[n]] += marginal / len(orders)
        attributions = [r for r in actual if r.bucket_start == row["bucket_start"]]
        assert {r.feature: r.contribution for r in attributions} == pytest.approx(
            expected, abs=1e-9
        )
        assert all(r.feature_value == row[r.feature] for r in attributions)
        assert all(
            r.contribution == 0
            for r in attributions
            if r.feature not in VARYING_FEATURES
        )
        assert attributions[0].base_value == pytest.approx(
            coalition_values[frozenset()]
        )
        assert attributions[0].ensemble_mean == pytest.approx(
            fmean(predict(m, row) for m in models)
        )
        assert attributions[0].ensemble_mean == pytest.approx(
            attributions[0].base_value + sum(expected.values())
        )


def test_weighted_permutation_matches_distribution_of_expanded_rows():
    values = np.array([1.0, 2.0, 3.0])
    weights = np.array([2, 1, 1])
    rng = np.random.default_rng(0)
    row_indices = np.repeat(np.arange(3), weights)
    expanded = np.repeat(values, weights)
    exact = Counter(
        tuple(sorted(zip(row_indices, order)))
        for order in itertools.permutations(expanded)
    )
    samples = (permute_weighted_column(values, weights, rng) for _ in range(4800))
    observed = Counter(
        tuple(sorted(zip(r.repeat(n), v.repeat(n)))) for r, v, n in samples
    )
    assert observed == pytest.approx(
        {outcome: 200 * n for outcome, n in exact.items()}, rel=0.15
    )


def test_permutation_errors_match_python_reference(spark, saved):
    folder, rows, models = saved

    def rmse(model, eval_rows):
        return math.sqrt(
            fmean((predict(model, row) - row[LABEL]) ** 2 for row in eval_rows)
        )

    def permuted_rmse(model, feature):
        names = [*FEATURES, LABEL]
        held_out = (row for row in rows if row["fold"] == model.fold)
        row_counts = Counter(
            tuple(null_to_neg_inf(row[name]) for name in names) for row in held_out
        )
        distinct = sorted(
            row_counts, key=lambda values: (row_counts[values], values[::-1])
        )
        feature_index = FEATURES.index(feature)
        column = np.array(distinct)[:, feature_index]
        weights = np.array([row_counts[v] for v in distinct])
        rng = np.random.default_rng([42, feature_index])
        errors = []
        for _ in range(3):
            row_indices, values, counts = permute_weighted_column(column, weights, rng)
            assert sorted(values.repeat(counts)) == sorted(column.repeat(weights))
            assert np.bincount(row_indices, counts).tolist() == weights.tolist()
            assignments = zip(row_indices.repeat(counts), values.repeat(counts))
            permuted_rows = [
                dict(zip(names, distinct[i])) | {feature: v} for i, v in assignments
            ]
            errors.append(rmse(model, permuted_rows))
        return fmean(errors)

    actual = {
        row.feature: row
        for row in permute_held_out_features(spark, folder, 3).collect()
    }
    baseline = fmean(
        rmse(m, [row for row in rows if row["fold"] == m.fold]) for m in models
    )
    for feature in FEATURES:
        permuted = fmean(permuted_rmse(model, feature) for model in models)
        expected = 120, baseline, permuted, permuted - baseline
        assert actual[feature][2:] == pytest.approx(expected, abs=1e-9)
        assert feature in VARYING_FEATURES or actual[feature].rmse_increase == 0
    assert (
        max(actual, key=lambda feature: actual[feature].rmse_increase)
        == "combined_arrivals"
    )


def test_permutation_errors_are_independent_of_row_order_and_other_airports(
    spark, saved
):
    train_df, models_df = (
        table.read(spark, saved[0]) for table in (TRAINING_SET, MODELS)
    )
    mixed_df = (
        train_df.replace("KAAA", "KBBB")
        .union(train_df)
        .repartition(3)
        .sortWithinPartitions(LABEL)
    )
    expected, actual = (
        sorted(compute_permutation_errors(df, models_df).collect())
        for df in (train_df, mixed_df)
    )
    assert expected == actual
