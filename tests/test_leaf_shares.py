"""Test the per-model leaf shares and per-tree-shape leaf groups used for Shapley values."""

import numpy as np
import pytest

from slotcast.config import Boosting
from slotcast.models import explanations
from slotcast.models.ensembles import fit_ensembles
from slotcast.session import materialize
from tests.support import make_toy_training_set
from tests.test_plans import get_executed_plan


def test_leaf_shares_need_no_join_or_explode(spark):
    train_df = materialize(make_toy_training_set(spark, "KAAA", "KBBB"))
    models_df = materialize(fit_ensembles(train_df, Boosting(max_rounds=2, depth=2)))
    shares_df = explanations.with_leaf_shares(
        models_df, train_df.filter("airport = 'KAAA' OR fold = 1")
    )
    plan = get_executed_plan(shares_df)
    assert "Join" not in plan and "Generate" not in plan
    expected_df = models_df.filter("airport = 'KAAA' OR fold != 1")
    assert sorted(shares_df.drop("shares").collect()) == sorted(expected_df.collect())
    for model in shares_df.collect():
        assert list(map(sum, model.shares)) == pytest.approx([1] * len(model.trees))


def test_leaf_groups_are_cached_by_tree_shape():
    explanations._leaf_groups.cache_clear()
    for first, second in ((3, 8), (9, 2)):
        tree = {
            "feature_nos": np.array([first, second]),
            "leaves": np.array([0.0, 2, 6, 8]),
        }
        used_features, shapley_values = explanations.compute_tree_shapley_values(
            tree, np.full(4, 0.25)
        )
        assert dict(zip(used_features, shapley_values.tolist())) == {
            first: [-1, 1, -1, 1],
            second: [-3, -3, 3, 3],
        }
    assert explanations._leaf_groups.cache_info().misses == 1


def test_tree_without_splits_contributes_nothing():
    tree = {"feature_nos": np.array([], int), "leaves": np.array([0.5])}
    used_features, shapley_values = explanations.compute_tree_shapley_values(
        tree, np.ones(1)
    )
    assert used_features.shape == (0,) and shapley_values.shape == (0, 1)
