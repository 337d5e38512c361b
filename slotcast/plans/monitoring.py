"""Monitor saved ensembles by comparing their error on new data with their cross-validation error."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.config import DEFAULT_FEATURE_OPTIONS, FeatureOptions
from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.functions.times import calendar_date
from slotcast.functions.values import clip_at_zero
from slotcast.operators.features import feature_names
from slotcast.operators.joins import join_lookup_table
from slotcast.plans.retraining import SavedEnsembles, merged_features
from slotcast.plans.training import MEAN_METRICS, TRAINING_SET, train_on_landed
from slotcast.schemas import LABEL
from slotcast.session import run_concurrently


def score_unseen_days(
    features: DataFrame,
    model_folder: str,
    options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
) -> DataFrame:
    """Compute error metrics per airport and day for labelled buckets after the training cutoff.

    ``model_folder`` is the training stage's output, and ``options`` must be those used to build
    ``features``. Models are not refitted, and features that differ from training are rejected.
    """
    spark = features.sparkSession
    ensembles = SavedEnsembles.load(
        spark, model_folder, options, feature_names(features.columns)
    )
    training_by_airport = TRAINING_SET.read(spark, model_folder).groupBy("airport")
    cv_metrics = MEAN_METRICS.read(spark, model_folder).filter("subset = 'test'")
    training_summary = training_by_airport.agg(
        *exprs("max(bucket_start) AS last_seen")
    ).join(cv_metrics.selectExpr("airport", "rmse AS cv_rmse"), "airport")
    unseen_features = join_lookup_table(
        features, training_summary, ["airport"], "inner"
    ).filter(f"{LABEL} IS NOT NULL AND bucket_start > last_seen")
    return (
        ensembles.predict(unseen_features)
        .selectExpr("*", f"{clip_at_zero('prediction')} AS forecast")
        .groupBy("airport", *exprs(f"{calendar_date('bucket_start')} AS bucket_date"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"sum({LABEL}) AS actual_arrivals",
                "sum(forecast) AS predicted_arrivals",
                f"sqrt(avg(pow(forecast - {LABEL}, 2))) AS rmse",
                f"avg(abs(forecast - {LABEL})) AS mae",
                f"sqrt(avg(pow(combined_arrivals - {LABEL}, 2))) AS count_rmse",
                "max(cv_rmse) AS cv_rmse",
            )
        )
    )


def monitor_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the landed feeds and evaluate the saved models on days delivered afterwards."""
    data = Dataset(spark, data_dir)
    jobs = (partial(merged_features, data), partial(train_on_landed, data))
    return score_unseen_days(*run_concurrently(spark, *jobs))
