"""Tests for predicting with multiple models on the same input."""

from unittest import mock

import numpy as np
import pyarrow as pa

from slotcast.models import fitting


def test_feature_matrix_is_built_once_per_feature_list():
    stump = {
        "feature_nos": np.array([0]),
        "thresholds": np.array([1.0]),
        "leaves": [1.0, 2.0],
    }
    models = [
        {"features": features, "base": base_score, "trees": [stump]}
        for features, base_score in (
            (["a", "b"], 0.0),
            (["b", "a"], 10.0),
            (["a", "b"], 20.0),
        )
    ]
    with mock.patch.object(
        fitting, "value_matrix", wraps=fitting.value_matrix
    ) as matrix_spy:
        predictions = fitting.predict_per_model(
            models, pa.table({"a": [None, 5], "b": [5, 0]})
        )
    assert predictions.tolist() == [[1, 12, 21], [2, 11, 22]]
    assert matrix_spy.call_count == 2
