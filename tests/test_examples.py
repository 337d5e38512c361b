"""Test the histogram sums used to grow trees, and their compute and memory cost."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from slotcast.config import Boosting
from slotcast.models import examples as module
from slotcast.models.boosting import fit_boosted_trees
from slotcast.models.examples import TrainingExamples
from slotcast.models.fitting import predict_per_model
from slotcast.schemas import LABEL

SETTINGS = Boosting(features=("a", "b", "c"), max_rounds=20)


def make_random_rows(count: int = 300) -> pa.Table:
    a, b, c, noise, weight = np.random.default_rng(0).integers(1, 12, (5, count))
    held_out = np.arange(count) % 4 == 0
    return pa.table(
        {
            "a": a,
            "b": b,
            "c": c,
            LABEL: a + noise,
            "weight": weight,
            "held_out": held_out,
        }
    )


@pytest.mark.parametrize("features", [("a",), SETTINGS.features])
def test_left_sums_match_brute_force_at_each_level(features):
    table = make_random_rows()
    examples = TrainingExamples(table, Boosting(features=features))
    bins = examples.bins
    train_pdf = table.to_pandas().query("not held_out")
    left_mask = train_pdf[list(features)].to_numpy()[:, bins.feature] <= bins.threshold
    row_stats = np.array(
        [train_pdf.weight * (train_pdf[LABEL] - examples.mean_label), train_pdf.weight]
    )
    for splits in ([1, bins.count - 3, 1, 5], [8, 2]):
        examples.start_tree()
        leaf_ids = np.zeros(len(train_pdf), int)
        for level, split in enumerate(splits):
            expected = np.stack(
                [row_stats * (leaf_ids == n) @ left_mask for n in range(2**level)],
                axis=1,
            )
            assert examples.left_sums() == pytest.approx(expected, abs=1e-9)
            examples.split(split)
            leaf_ids += ~left_mask[:, split] * 2**level


def test_scans_rows_once_per_level():
    examples = TrainingExamples(make_random_rows(), SETTINGS)
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        model = fit_boosted_trees(examples, SETTINGS)
    assert add_spy.at.call_count == len(model["errors"]) * SETTINGS.depth


def test_row_partitions_are_cached_per_split_within_memory_limit(monkeypatch):
    def fit_and_count_calls() -> tuple[dict, int]:
        with mock.patch.object(
            module, "Division", wraps=module.Division
        ) as division_spy:
            return (
                fit_boosted_trees(
                    TrainingExamples(make_random_rows(), SETTINGS), SETTINGS
                ),
                division_spy.call_count,
            )

    cached_model, cached_calls = fit_and_count_calls()
    monkeypatch.setattr(module, "DIVISION_BYTES", 0)
    uncached_model, uncached_calls = fit_and_count_calls()
    assert cached_calls <= 10 * len(SETTINGS.features)
    assert uncached_calls == SETTINGS.max_rounds * SETTINGS.depth
    np.testing.assert_equal(uncached_model, cached_model)


def make_finely_binned_rows(count: int = 250) -> pa.Table:
    rng = np.random.default_rng(0)
    a, b, c, noise = (rng.permutation(count) for _ in range(4))
    training_columns = {"weight": np.ones(count), "held_out": np.zeros(count, bool)}
    return pa.table({"a": a, "b": b, "c": c, LABEL: a + noise, **training_columns})


@pytest.mark.parametrize("last_split", [10, 240])
def test_splitting_a_level_allocates_no_temporary_copy_of_sums(last_split):
    examples = TrainingExamples(make_finely_binned_rows(), SETTINGS)
    fit_boosted_trees(examples, SETTINGS)
    examples.start_tree()
    for split in (100, 300, 400, 600, 700, last_split):
        parent_sums = examples.left_sums()
        examples.split(split)
    tracemalloc.start()
    try:
        examples.left_sums()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < parent_sums.nbytes / 10


def test_occupied_sums_returns_copy_for_non_empty_leaves():
    examples = TrainingExamples(make_random_rows(), SETTINGS)
    examples.start_tree()
    for split, leaf_ids in ((2, [0]), (5, [0, 1]), (8, [0, 1, 3]), (9, [0, 1, 3, 7])):
        left_sums = examples.left_sums()
        occupied_sums = examples.occupied_sums()
        np.testing.assert_array_equal(occupied_sums, left_sums[:, leaf_ids])
        assert not np.shares_memory(occupied_sums, left_sums)
        examples.split(split)


@pytest.mark.parametrize("depth", [1, 6, 7, 10])
def test_training_leaf_assignments_match_predictions_at_any_depth(depth):
    table = make_finely_binned_rows()
    config = Boosting(SETTINGS.features, max_rounds=3, depth=depth)
    model = fit_boosted_trees(TrainingExamples(table, config), config)
    errors = predict_per_model([model], table)[:, 0] - table[LABEL].to_numpy()
    assert max(len(tree["gains"]) for tree in model["trees"]) == depth
    assert model["errors"][-1]["train_rmse"] == pytest.approx(
        np.sqrt(np.mean(errors**2))
    )
