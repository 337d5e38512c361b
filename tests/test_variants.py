"""Tests that hyperparameter variants share a single copy of the training data."""

from slotcast.config import Boosting
from slotcast.models.fitting import fit_models
from slotcast.schemas import COUNTS
from slotcast.session import materialize
from tests.support import make_toy_training_set
from tests.test_plans import get_executed_plan


def test_fits_variants_without_duplicating_rows(spark):
    variants = Boosting(max_rounds=3), Boosting(COUNTS, max_rounds=2, depth=2)
    train_df = make_toy_training_set(spark, "KAAA", "KBBB")
    train_df = materialize(
        train_df.selectExpr("*", "1 AS weight", "fold = 1 AS held_out")
    )
    models_df = fit_models(train_df, ["airport"], *variants)
    assert "Generate" not in get_executed_plan(models_df)
    for variant_id, config in enumerate(variants):
        actual = models_df.filter(f"variant = {variant_id}").drop("variant").collect()
        expected = fit_models(train_df, ["airport"], config).drop("variant").collect()
        assert len(actual) == 2 and sorted(actual) == sorted(expected)
