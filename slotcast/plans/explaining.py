"""Explain saved ensembles using feature contributions and permutation importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import Dataset
from slotcast.models.ensembles import fit_ensembles
from slotcast.models.explanations import (
    NUM_PERMUTATIONS,
    explain_forecasts,
    compute_permutation_errors,
    with_leaf_shares,
)
from slotcast.operators.folds import assign_folds
from slotcast.plans.features import TEST_FEATURES
from slotcast.plans.retraining import SavedEnsembles
from slotcast.plans.training import MODELS, TRAINING_SET
from slotcast.session import materialize, work_folder
from slotcast.sources.recipes import Recipe


def explain_test_features(
    spark: SparkSession, model_folder: str, feature_folder: str
) -> DataFrame:
    """Compute feature contributions to the saved models' forecast for each stored test bucket."""
    ensembles = SavedEnsembles.load(
        spark, model_folder, Recipe.read(spark, feature_folder).options
    )
    models = with_leaf_shares(
        ensembles.models, TRAINING_SET.read(spark, model_folder), ensembles.folds
    )
    return explain_forecasts(TEST_FEATURES.read(spark, feature_folder), models)


def permute_held_out_features(
    spark: SparkSession, model_folder: str, num_permutations: int = NUM_PERMUTATIONS
) -> DataFrame:
    """Measure the increase in the saved models' held-out error when each feature is permuted."""
    ensembles = SavedEnsembles.load(
        spark, model_folder, Recipe.read(spark, model_folder).options
    )
    return compute_permutation_errors(
        TRAINING_SET.read(spark, model_folder), ensembles.models, num_permutations
    )


def _save_models(features: DataFrame) -> str:
    folder = work_folder(features.sparkSession, "explained")
    MODELS.write(
        fit_ensembles(TRAINING_SET.store(assign_folds(features), folder)), folder
    )
    return folder


def forecast_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ensembles, then attribute each test forecast to the 22 features."""
    features = materialize(Dataset(spark, data_dir).features())
    folder = _save_models(features)
    TEST_FEATURES.write(features.filter("split = 'test'"), folder)
    return explain_test_features(spark, folder, folder)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ensembles, then compute permutation importance on held-out data."""
    folder = _save_models(materialize(Dataset(spark, data_dir).features()))
    return permute_held_out_features(spark, folder)
