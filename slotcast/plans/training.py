"""Stage 3: train, evaluate and save one boosted-tree model per airport and fold.

A model folder contains the ``models`` table (one row per airport and fold, including the feature
order), the recipe used to build the features, and the evaluation reports.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from slotcast.config import (
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_FOLDS,
    Boosting,
    fold_numbers,
)
from slotcast.dataset import Dataset
from slotcast.functions.values import count_true
from slotcast.models.ensembles import (
    get_learning_curves,
    fit_ensembles,
    rank_features,
    score_folds,
)
from slotcast.models.fitting import MODEL_COLUMNS
from slotcast.operators.folds import assign_folds, find_empty_folds
from slotcast.operators.metrics import fold_metrics, mean_over_folds
from slotcast.plans.features import BY_AIRPORT, TRAIN_FEATURES
from slotcast.schemas import BUCKET_KEY, FEATURE_COLUMNS, FEATURES, LABEL
from slotcast.session import materialize, run_concurrently, work_folder
from slotcast.sources.recipes import Recipe
from slotcast.sources.tables import Table

_METRIC_COLUMNS = {
    "n_rows": "bigint",
    "rmse": "double",
    "mae": "double",
    "r2": "double",
}
_RMSE_RANGE_COLUMNS = {"min_rmse": "double", "max_rmse": "double"}

TRAINING_SET = Table(
    "training_set", {**FEATURE_COLUMNS, "week_no": "int", "fold": "int"}
)
MODELS = Table(
    "models",
    {"airport": "string", "fold": "int", **MODEL_COLUMNS},
    partitioned_by=BY_AIRPORT,
    spread_by=BY_AIRPORT,
)
FOLD_METRICS = Table(
    "fold_metrics",
    {"airport": "string", "fold": "int", "subset": "string", **_METRIC_COLUMNS},
)
MEAN_METRICS = Table(
    "mean_metrics",
    {"airport": "string", "subset": "string", **_METRIC_COLUMNS, **_RMSE_RANGE_COLUMNS},
)
SKIPPED_AIRPORTS = Table("skipped_airports", {"airport": "string", "empty_fold": "int"})


def importance_table(num_folds: int = DEFAULT_FOLDS) -> Table:
    """Return the feature importance table definition for ``num_folds`` folds."""
    fold_columns = [f"fold_{fold}" for fold in fold_numbers(num_folds)]
    importance_columns = dict.fromkeys([*fold_columns, "importance"], "double")
    columns = {
        "airport": "string",
        "feature": "string",
        **importance_columns,
        "importance_rank": "int",
    }
    return Table("feature_importance", columns)


def run_training_stage(
    spark: SparkSession,
    feature_folder: str,
    model_folder: str,
    config: Boosting = DEFAULT_BOOSTING_CONFIG,
    num_folds: int = DEFAULT_FOLDS,
) -> None:
    """Train on the stored train features and write the models and their reports.

    The reports cover per-fold and mean error metrics, feature importance, and the airports that
    were skipped because a fold was empty.
    """
    features = TRAIN_FEATURES.read(spark, feature_folder)
    recipe = replace(Recipe.read(spark, feature_folder), folds=num_folds)
    training_set = TRAINING_SET.store(assign_folds(features, num_folds), model_folder)
    with recipe.applying(spark, model_folder):
        models = MODELS.store(
            fit_ensembles(training_set, config, folds=num_folds), model_folder
        )

    def write_metrics() -> None:
        metrics = fold_metrics(score_folds(training_set, models, num_folds))
        MEAN_METRICS.write(
            mean_over_folds(FOLD_METRICS.store(metrics, model_folder)), model_folder
        )

    def write_feature_importance() -> None:
        importance_table(num_folds).write(
            rank_features(models, num_folds), model_folder
        )

    def write_skipped_airports() -> None:
        SKIPPED_AIRPORTS.write(
            find_empty_folds(features, training_set, num_folds), model_folder
        )

    run_concurrently(
        spark, write_metrics, write_feature_importance, write_skipped_airports
    )


def train_on_landed(data: Dataset) -> str:
    """Run the training stage on a dataset's default features and return the model folder."""
    folder = work_folder(data.spark, "training")
    TRAIN_FEATURES.write(data.features().filter("split = 'train'"), folder)
    run_training_stage(data.spark, folder, f"{folder}/models")
    return f"{folder}/models"


def training_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set and return each row's week, fold and number of missing features."""
    training_set = Dataset(spark, data_dir).training_set()
    stored = TRAINING_SET.store(training_set, work_folder(spark, "folds"))
    null_count_expr = count_true([f"{feature} IS NULL" for feature in FEATURES])
    return stored.selectExpr(
        *BUCKET_KEY, "week_no", "fold", f"{null_count_expr} AS missing_features", LABEL
    )


def train_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ensembles, and return each model's training and held-out metrics."""
    return FOLD_METRICS.read(spark, train_on_landed(Dataset(spark, data_dir)))


def _run_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    training_set = Dataset(spark, data_dir).training_set()
    return score_folds(training_set, materialize(fit_ensembles(training_set)))


def cv_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's RMSE, MAE and R squared, averaged over its four folds."""
    return mean_over_folds(fold_metrics(_run_cross_validation(spark, data_dir)))


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold prediction for every labelled bucket."""
    held_out = _run_cross_validation(spark, data_dir).filter("held_out")
    return held_out.select(*BUCKET_KEY, "fold", LABEL, "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's features by mean importance across its four models."""
    return rank_features(fit_ensembles(Dataset(spark, data_dir).training_set()))


def early_stopping_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's errors per boosting iteration, up to early stopping."""
    return get_learning_curves(fit_ensembles(Dataset(spark, data_dir).training_set()))
