"""Test that batched forest evaluation matches evaluating each tree individually."""

import numpy as np
import pytest

from slotcast.models import fitting


@pytest.mark.parametrize("depths", [(), (0,), (3, 0, 7, 1, 7), (9, 2)])
def test_mixed_depth_forest_matches_python_reference(depths, monkeypatch):
    monkeypatch.setattr(fitting, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    candidates = [-np.inf, 0.0, 1.0, 2.0]
    values = rng.choice(candidates, (4, 30))
    trees = [
        {
            "feature_nos": rng.integers(0, 4, depth),
            "thresholds": rng.choice(candidates, depth),
            "leaves": rng.normal(size=2**depth),
        }
        for depth in depths
    ]

    def get_leaf_index(tree, row):
        split_bits = (row[tree["feature_nos"]] > tree["thresholds"]).tolist()
        return sum(bit << level for level, bit in enumerate(split_bits))

    forest = fitting.Forest(trees)
    expected = np.full(30, 0.5)
    for tree, leaf_indices in zip(trees, forest.leaves(values), strict=True):
        assert leaf_indices.tolist() == [get_leaf_index(tree, row) for row in values.T]
        expected += tree["leaves"][leaf_indices]
    assert forest.predict(values, 0.5).tolist() == expected.tolist()
