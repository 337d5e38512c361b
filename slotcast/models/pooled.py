"""A single ensemble trained on all airports, so that small and new airports also get forecasts.

The training set grows with the number of airports, so it uses MLlib's distributed trees.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from slotcast.config import DEFAULT_BOOSTING_CONFIG, fold_numbers
from slotcast.dataset import Dataset
from slotcast.functions.cycles import CYCLE_SECONDS
from slotcast.functions.times import period_index
from slotcast.schemas import BUCKET_KEY, FEATURES, LABEL
from slotcast.session import materialize, run_concurrently, work_folder
from slotcast.sources.feeds import union_all

# Boosting stops early when the relative improvement in validation error is below validationTol.
TREE_SETTINGS = {
    "maxIter": DEFAULT_BOOSTING_CONFIG.max_rounds,
    "validationTol": 0.001,
    "stepSize": 0.15,
    "maxDepth": 4,
    "minInstancesPerNode": 20,
    "seed": DEFAULT_BOOSTING_CONFIG.seed,
}
ROWS_PER_TASK = 100_000
# Hold out every Nth cycle for early stopping. With six cycles a day, this covers all times of day.
CYCLES_PER_HELD_OUT = 5

# MLlib's trees reject missing values. Features are non-negative, so -1 distinguishes null from 0.
MISSING_VALUE = -1


def fit_pooled(
    df: DataFrame, params: Mapping[str, float] = TREE_SETTINGS
) -> PipelineModel:
    """Fit a pipeline that assembles the features in a fixed order and adds ``prediction``.

    The trees learn the residual between the label and the combined count, which unlike the label
    is comparable across airports of different sizes. ``params`` are passed to ``GBTRegressor``.
    """
    input_columns = [f"{name}_filled" for name in FEATURES]
    fill_exprs = ", ".join(
        f"coalesce({name}, {MISSING_VALUE}) AS {name}_filled" for name in FEATURES
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {fill_exprs} FROM __THIS__"),
        VectorAssembler(inputCols=input_columns, outputCol="features"),
    ]
    is_held_out = (
        f"{period_index('bucket_start', CYCLE_SECONDS)} % {CYCLES_PER_HELD_OUT} = 0"
    )
    n_rows, n_held_out = df.selectExpr("count(*)", f"count_if({is_held_out})").first()
    # If the training or validation set would be empty, use every row for both.
    held_out_expr = (
        is_held_out if 0 < n_held_out < n_rows else "explode(array(false, true))"
    )
    # MLlib samples rows by position to choose splits, so fix the row order for reproducibility.
    repartitioned = df.repartition(math.ceil(n_rows / ROWS_PER_TASK), *BUCKET_KEY)
    examples = repartitioned.sortWithinPartitions(*BUCKET_KEY).selectExpr(
        "*", f"{LABEL} - combined_arrivals AS label", f"{held_out_expr} AS held_out"
    )
    gbt = GBTRegressor(
        predictionCol="correction", validationIndicatorCol="held_out", **params
    )
    gbt = gbt.fit(PipelineModel(feature_stages).transform(examples))
    prediction_stage = SQLTransformer(
        statement="SELECT *, combined_arrivals + correction AS prediction FROM __THIS__"
    )
    return PipelineModel([*feature_stages, gbt, prediction_stage])


def cross_validate_pooled(
    training_set: DataFrame, model_dir: str, params: Mapping[str, float] = TREE_SETTINGS
) -> DataFrame:
    """Fit and save one pooled model per fold, and return the out-of-fold predictions.

    The prediction is null if no other fold has rows.
    """
    non_empty_folds = {
        row.fold for row in training_set.select("fold").distinct().collect()
    }
    columns = [*BUCKET_KEY, "fold", LABEL]

    def fit_and_predict(fold: int) -> DataFrame:
        held_out = training_set.filter(f"fold = {fold}")
        if not non_empty_folds - {fold}:
            return held_out.selectExpr(*columns, "double(NULL) AS prediction")
        model = fit_pooled(training_set.filter(f"fold != {fold}"), params)
        model.write().overwrite().save(f"{model_dir}/pooled_fold_{fold}")
        return model.transform(held_out).selectExpr(*columns, "prediction")

    fold_jobs = (partial(fit_and_predict, fold) for fold in fold_numbers())
    return union_all(run_concurrently(training_set.sparkSession, *fold_jobs))


def pooled_airport_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions from an ensemble trained on all airports."""
    training_set = materialize(Dataset(spark, data_dir).training_set())
    return cross_validate_pooled(training_set, work_folder(spark, "pooled-models"))
