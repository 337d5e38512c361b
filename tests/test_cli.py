"""Test the CLI commands end to end, chained as a user would run them."""

import pytest

from slotcast.cli import main
from slotcast.plans.features import read_features
from slotcast.plans.refresh import feature_store
from slotcast.plans.training import MODELS
from slotcast.plans.upsert import EstimateStore, upsert_flight_estimates
from tests.support import assert_same_table

FAST_TRAINING_ARGS = "--max-trees 5 --folds 3"


@pytest.fixture
def command(spark, small, tmp_path):
    """Return a CLI runner that expands ``@name`` to a temporary path and ``DATA`` to the data folder."""

    def run(command_line: str) -> None:
        main(
            [
                arg.replace("@", f"{tmp_path}/").replace("DATA", small)
                for arg in command_line.split()
            ]
        )

    run("export template --data DATA --output @template")
    return run


def test_individual_stages_produce_same_submission_as_full_run(command, tmp_path):
    command("export archives --data DATA --output @raw")
    command(
        f"run --archives @raw --template @template --output @run --within-cycle {FAST_TRAINING_ARGS}"
    )
    expected_submission = (tmp_path / "run/forecast/submission.csv").read_text()

    command("ingest --archives @raw --output @landed")
    command(
        "features --data @landed --template @template --output @features --within-cycle"
    )
    command(f"train --features @features --output @trained {FAST_TRAINING_ARGS}")
    command(
        f"retrain --features @features --output @registry {FAST_TRAINING_ARGS} --version 1"
    )
    for model_dir in ("trained", "registry"):
        command(
            f"forecast --models @{model_dir} --features @features --template @template --output @"
        )
        assert (tmp_path / "submission.csv").read_text() == expected_submission


def test_incremental_feature_refresh_matches_full_rebuild(spark, command, tmp_path):
    command("merge --data DATA --output @merged")
    command(
        "features --data @merged --stored-by merge --template @template --output @rebuilt"
    )
    command("refresh --data DATA --output @refreshed")
    refreshed_df = feature_store(spark, f"{tmp_path}/refreshed").read()
    assert_same_table(refreshed_df, read_features(spark, f"{tmp_path}/rebuilt"))


def test_upsert_is_idempotent(spark, command, small, tmp_path):
    for _ in range(2):
        command("upsert --data DATA --output @store")
    expected_df = upsert_flight_estimates(spark, small).drop("change_type")
    assert_same_table(EstimateStore(spark, f"{tmp_path}/store").read(), expected_df)
