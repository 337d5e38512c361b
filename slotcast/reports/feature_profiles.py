"""Feature statistics per split and per fold, for inspection before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.operators.folds import summarize_folds
from slotcast.schemas import COUNTS, FEATURES, LABEL


def profile_splits(forecast_counts: DataFrame) -> DataFrame:
    """Compute each expected count's mean and sample standard deviation per airport and split."""
    return (
        forecast_counts.unpivot(["airport", "split"], list(COUNTS), "name", "arrivals")
        .selectExpr("*", "substring_index(name, '_', 1) AS source")
        .groupBy("airport", "split", "source")
        .agg(
            *exprs(
                "count(*) AS n_buckets",
                "avg(arrivals) AS mean_arrivals",
                "stddev_samp(arrivals) AS std_arrivals",
            )
        )
    )


def correlate_with_label(features: DataFrame) -> DataFrame:
    """Compute null count, mean and label correlation per airport and feature on labelled rows.

    The correlation is null if the feature or the label is constant.
    """
    return (
        features.filter(f"{LABEL} IS NOT NULL")
        .unpivot(["airport", LABEL], list(FEATURES), "feature", "value")
        .selectExpr("*", f"if(value IS NULL, NULL, {LABEL}) AS label")
        .groupBy("airport", "feature")
        .agg(
            *exprs(
                "count(value) AS n_rows",
                "count_if(value IS NULL) AS null_rows",
                "avg(value) AS mean_value",
                """if(min(value) < max(value) AND min(label) < max(label),
                      try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label)),
                      NULL) AS correlation""",
            )
        )
    )


def measure_drift(features: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between train and test per airport and feature.

    The distance is computed from counts per distinct value, with nulls sorted first.
    """
    histogram = (
        features.unpivot(["airport", "split"], list(FEATURES), "feature", "value")
        .groupBy("airport", "feature", "value")
        .agg(
            *exprs(
                "count_if(split = 'train') AS train", "count_if(split = 'test') AS test"
            )
        )
    )
    window = "PARTITION BY airport, feature"
    cdfs = histogram.selectExpr(
        "airport",
        "feature",
        "value",
        *(
            f"""try_divide(sum({split}) OVER ({window} ORDER BY value NULLS FIRST),
                           sum({split}) OVER ({window})) AS {split}"""
            for split in ("train", "test")
        ),
    )
    return (
        cdfs.filter("train IS NOT NULL AND test IS NOT NULL")
        .groupBy("airport", "feature")
        .agg(
            *exprs(
                "max(if(value IS NULL, train, 0)) AS train_null_share",
                "max(if(value IS NULL, test, 0)) AS test_null_share",
                "max(abs(train - test)) AS ks_distance",
            )
        )
    )


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and standard deviation of the three expected counts in train and test."""
    return profile_splits(Dataset(spark, data_dir).forecast_counts())


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fold's held-out and training rows and whether its airport is trainable."""
    return summarize_folds(Dataset(spark, data_dir).training_set())


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's null count and correlation with the label in the training data."""
    return correlate_with_label(Dataset(spark, data_dir).features())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's distribution drift between the train and test buckets."""
    return measure_drift(Dataset(spark, data_dir).features())
