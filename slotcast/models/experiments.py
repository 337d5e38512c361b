"""Experiments with the tree models. Each experiment fits all of its models in a single stage."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.config import LEAK_FREE_FEATURE_OPTIONS, DEFAULT_BOOSTING_CONFIG, Boosting
from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.models.baseline import score_baseline_folds
from slotcast.models.ensembles import fit_ensembles, with_best_round, score_folds
from slotcast.models.fitting import apply_models, fit_expanding_window_models
from slotcast.operators.folds import assign_folds, assign_labelled_weeks
from slotcast.schemas import (
    BUCKET_KEY,
    COUNTS,
    LABEL,
    LOOKBACK_FEATURES,
    NEIGHBOUR_FEATURES,
)
from slotcast.session import materialize, run_concurrently

DEPTHS = (4, 7)
LEARNING_RATE_PERCENTS = (5, 10)

# Features excluded from each ablation variant.
DROPPED_FEATURES = {
    "all": (),
    "no_neighbours": NEIGHBOUR_FEATURES,
    "no_estimates": (*NEIGHBOUR_FEATURES, *COUNTS),
    "no_lookback": LOOKBACK_FEATURES,
}

FIRST_BACKTEST_WEEK = 2


def _variant_option_expr(options: Sequence[object]) -> str:
    """Build a SQL expression that indexes ``options`` by the ``variant`` column."""
    return f"array({', '.join(map(repr, options))})[variant]"


def cross_validate(training_set: DataFrame, variants: Sequence[Boosting]) -> DataFrame:
    """Compute the mean held-out RMSE and mean number of trees kept per airport and variant."""
    return (
        with_best_round(fit_ensembles(training_set, *variants))
        .groupBy("airport", "variant")
        .agg(
            *exprs(
                "array_sort(collect_list(held_out_rmse)) AS fold_rmses",
                "avg(kept_round) AS mean_rounds",
            )
        )
        # Sum in a fixed order so that variants with identical models tie exactly.
        .selectExpr(
            "* EXCEPT (fold_rmses)",
            "reduce(fold_rmses, 0D, (sum, rmse) -> sum + rmse) / size(fold_rmses) AS cv_rmse",
        )
    )


def search_settings(
    training_set: DataFrame,
    depths: Sequence[int] = DEPTHS,
    rate_percents: Sequence[int] = LEARNING_RATE_PERCENTS,
    config: Boosting = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Run a cross-validated grid search on depth and learning rate; flag each airport's best."""
    grid = list(itertools.product(depths, rate_percents))
    variants = [
        replace(config, depth=depth, learning_rate=rate / 100) for depth, rate in grid
    ]
    rank = "row_number() OVER (PARTITION BY airport ORDER BY cv_rmse, tree_depth, rate_percent)"
    return (
        cross_validate(training_set, variants)
        .join(training_set.groupBy("airport").count(), "airport")
        .selectExpr(
            "airport",
            f"{_variant_option_expr([depth for depth, _ in grid])} AS tree_depth",
            f"{_variant_option_expr([rate for _, rate in grid])} AS rate_percent",
            "count AS n_rows",
            "cv_rmse",
            "mean_rounds",
        )
        .selectExpr("*", f"{rank} = 1 AS is_best")
    )


def ablate_features(
    training_set: DataFrame,
    dropped_features: Mapping[str, Sequence[str]] = DROPPED_FEATURES,
    config: Boosting = DEFAULT_BOOSTING_CONFIG,
) -> DataFrame:
    """Cross-validate without each named group of features, and compare with the first variant."""
    variants = [
        replace(
            config,
            features=tuple(name for name in config.features if name not in group),
        )
        for group in dropped_features.values()
    ]
    return cross_validate(training_set, variants).selectExpr(
        "airport",
        f"{_variant_option_expr(list(dropped_features))} AS variant_name",
        f"{_variant_option_expr([len(variant.features) for variant in variants])} AS n_features",
        "cv_rmse",
        "cv_rmse - first(cv_rmse) OVER (PARTITION BY airport ORDER BY variant) AS rmse_change",
    )


def backtest_by_week(
    features: DataFrame, config: Boosting = DEFAULT_BOOSTING_CONFIG
) -> DataFrame:
    """Predict each airport's labelled weeks from the third onward, training on earlier weeks.

    The latest of the earlier weeks is held out for early stopping. The baseline is the mean label
    over all earlier weeks.
    """
    keys = ["airport", "week_no"]
    labelled = assign_labelled_weeks(features)
    week_window = "PARTITION BY airport ORDER BY week_no"
    over_prior_weeks = (
        f"OVER ({week_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    weekly_stats = (
        labelled.groupBy(*keys)
        .agg(*exprs(f"sum({LABEL}) AS arrivals", "count(*) AS n_rows"))
        .selectExpr(
            *keys,
            f"sum(arrivals) {over_prior_weeks} / sum(n_rows) {over_prior_weeks} AS baseline_prediction",
            f"lead(week_no) OVER ({week_window}) AS held_out_until",
            "max(week_no) OVER (PARTITION BY airport) AS last_step",
        )
    )
    labelled = materialize(
        labelled.join(weekly_stats, keys).selectExpr("*", "week_no AS step")
    )
    examples = labelled.selectExpr(
        "*",
        f"{FIRST_BACKTEST_WEEK} AS first_step",
        "week_no + 1 AS valid_from",
        "last_step AS valid_until",
    )
    models = fit_expanding_window_models(examples, config)
    return apply_models(labelled, models, ["airport", "step"], order="step").selectExpr(
        *BUCKET_KEY, "week_no", LABEL, "baseline_prediction", "outputs[0] AS prediction"
    )


def compare_with_baseline(training_set: DataFrame, models: DataFrame) -> DataFrame:
    """Compare the out-of-fold RMSE of the trees and the baseline per airport and horizon."""

    def compute_rmse(scored: DataFrame, prefix: str) -> DataFrame:
        rmse = f"sqrt(avg(pow(prediction - {LABEL}, 2))) AS {prefix}_rmse"
        held_out = scored.filter("held_out").groupBy("airport", "horizon")
        return held_out.agg(*exprs("count(*) AS n_rows", rmse))

    tree_errors = compute_rmse(score_folds(training_set, models), "tree")
    baseline_errors = compute_rmse(score_baseline_folds(training_set), "baseline").drop(
        "n_rows"
    )
    return tree_errors.join(baseline_errors, ["airport", "horizon"]).selectExpr(
        "*", "1 - try_divide(tree_rmse, baseline_rmse) AS skill"
    )


def filter_to_shared_buckets(
    features: DataFrame, other_features: DataFrame
) -> DataFrame:
    """Return the labelled rows of ``features`` whose bucket is also in ``other_features``.

    Stored bucket keys compress so well that Spark would underestimate their size and broadcast
    millions of them through the driver. The hint forces a sort-merge join instead.
    """
    bucket_keys = other_features.select(*BUCKET_KEY).hint("merge")
    return features.filter(f"{LABEL} IS NOT NULL").join(bucket_keys, BUCKET_KEY, "semi")


def measure_optimism(standard: DataFrame, leak_free: DataFrame) -> DataFrame:
    """Compare each airport's cross-validated RMSE on the shared buckets of two feature tables."""

    def compute_cv_rmse(
        features: DataFrame, other_features: DataFrame, prefix: str
    ) -> DataFrame:
        shared = assign_folds(
            materialize(filter_to_shared_buckets(features, other_features))
        )
        errors = cross_validate(shared, [DEFAULT_BOOSTING_CONFIG])
        return errors.selectExpr("airport", f"cv_rmse AS {prefix}_rmse")

    return (
        compute_cv_rmse(standard, leak_free, "standard")
        .join(compute_cv_rmse(leak_free, standard, "leak_free"), "airport")
        .selectExpr("*", "leak_free_rmse - standard_rmse AS optimism")
    )


def tree_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's cross-validated error for two tree depths and two learning rates."""
    return search_settings(Dataset(spark, data_dir).training_set())


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the estimate, neighbour and runway lookback features each affect accuracy."""
    return ablate_features(Dataset(spark, data_dir).training_set())


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each week from earlier weeks on leak-free features to assess out-of-sample error."""
    return backtest_by_week(
        materialize(Dataset(spark, data_dir).features(LEAK_FREE_FEATURE_OPTIONS))
    )


def model_skill_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trees' skill against the bias-corrected count per airport and horizon."""
    training_set = Dataset(spark, data_dir).training_set()
    return compare_with_baseline(training_set, materialize(fit_ensembles(training_set)))


def leakage_optimism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the standard features understate error relative to the leak-free ones."""
    dataset = Dataset(spark, data_dir)
    feature_tables = (dataset.features(), dataset.features(LEAK_FREE_FEATURE_OPTIONS))
    return measure_optimism(
        *run_concurrently(spark, *(partial(materialize, df) for df in feature_tables))
    )
