"""Test that two feature tables are compared without broadcasting either one."""

from slotcast.models.experiments import filter_to_shared_buckets
from slotcast.session import materialize
from tests.support import make_toy_training_set
from tests.test_plans import get_executed_plan


def test_shared_bucket_filter_does_not_broadcast_small_inputs(spark):
    features_df = materialize(make_toy_training_set(spark, "KAAA", "KBBB", rows=20))
    other_df = materialize(make_toy_training_set(spark, "KAAA", "KAAA", rows=8))
    shared_df = filter_to_shared_buckets(features_df, other_df)
    assert "Broadcast" not in get_executed_plan(shared_df)
    assert shared_df.count() == 8
