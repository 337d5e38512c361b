"""Baseline model: the combined expected count, corrected by its mean error at each horizon.

It is cross-validated on the same folds as the tree models and uses only aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.operators.folds import explode_folds, filter_trainable_airports
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.metrics import fold_metrics, mean_over_folds
from slotcast.operators.submission import zero_without_runway_data
from slotcast.schemas import LABEL
from slotcast.session import materialize

_OFFSET_KEY = ["airport", "horizon", "fold"]


def _compute_offsets(folds_df: DataFrame) -> DataFrame:
    """Compute the mean count error per airport, horizon and fold, excluding held-out rows."""
    offset_expr = (
        f"coalesce(avg(if(held_out, NULL, {LABEL} - combined_arrivals)), 0) AS offset"
    )
    return folds_df.groupBy(*_OFFSET_KEY).agg(F.expr(offset_expr))


def score_baseline_folds(training_df: DataFrame) -> DataFrame:
    """Return each row of a trainable airport once per fold, with that fold's ``prediction``."""
    folds_df = explode_folds(filter_trainable_airports(training_df))
    return join_lookup_table(
        folds_df, _compute_offsets(folds_df), _OFFSET_KEY, "inner"
    ).selectExpr(*folds_df.columns, "combined_arrivals + offset AS prediction")


def predict_baseline(features_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add the mean of the four fold baselines as ``prediction``, dropping untrainable airports."""
    offsets_df = (
        _compute_offsets(explode_folds(filter_trainable_airports(training_df)))
        .groupBy("airport", "horizon")
        .agg(F.expr("avg(offset) AS offset"))
        .groupBy("airport")
        .agg(
            F.expr("map_from_entries(collect_list(struct(horizon, offset))) AS offsets")
        )
    )
    prediction_expr = (
        "combined_arrivals + coalesce(try_element_at(offsets, horizon), 0)"
    )
    return zero_without_runway_data(
        features_df.join(offsets_df, "airport"), prediction_expr
    ).drop("offsets")


def baseline_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline error metrics per airport, fold and subset; fold 0 holds the fold means."""
    scored_df = score_baseline_folds(Dataset(spark, data_dir).training_set())
    metrics_df = materialize(fold_metrics(scored_df))
    means_df = mean_over_folds(metrics_df).selectExpr("*", "0 AS fold")
    return metrics_df.unionByName(means_df.select(metrics_df.columns))
