"""Per-airport ensembles: one boosted-tree model per fold, trained with that fold held out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.config import (
    DEFAULT_BOOSTING_CONFIG,
    DEFAULT_FOLDS,
    Boosting,
    fold_numbers,
)
from slotcast.functions import exprs
from slotcast.functions.values import row_mean
from slotcast.models.fitting import apply_models, fit_models, deduplicate_with_weights
from slotcast.operators.folds import (
    fold_array_expr,
    explode_folds,
    filter_trainable_airports,
)
from slotcast.operators.submission import zero_without_runway_data


class InvalidEnsembleError(ValueError):
    """Raised when saved models are incomplete or do not match the features being scored."""


def member_columns(folds: int = DEFAULT_FOLDS) -> list[str]:
    """Return the prediction column name of each ensemble member."""
    return [f"member_{fold}" for fold in fold_numbers(folds)]


def fit_ensembles(
    training_set: DataFrame, *configs: Boosting, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Fit one model per airport, fold and config, using the default config if none is given.

    Airports with an empty fold are skipped. All fold models are kept, with no refit on all rows.
    """
    keys = ["airport", "fold"]
    configs = configs or (DEFAULT_BOOSTING_CONFIG,)
    deduplicated = deduplicate_with_weights(
        filter_trainable_airports(training_set, folds), keys, *configs
    )
    return fit_models(explode_folds(deduplicated, folds), keys, *configs)


def validate_ensembles(models: DataFrame, features: Sequence[str], folds: int) -> None:
    """Raise unless each airport has one model per fold, trained on exactly these features."""
    features_match = F.array_sort("features") == F.lit(sorted(features))
    invalid = (
        models.groupBy("airport")
        .agg(
            F.expr("array_sort(collect_list(fold)) AS folds"),
            F.every(features_match).alias("matches"),
        )
        .filter(f"folds != {fold_array_expr(folds)} OR NOT matches")
        .first()
    )
    if invalid is None:
        return
    if invalid.matches:
        raise InvalidEnsembleError(
            f"{invalid.airport} has models for folds {invalid.folds} of {folds}"
        )
    raise InvalidEnsembleError(
        f"{invalid.airport} was not trained on the features {list(features)}"
    )


def score_folds(
    training_set: DataFrame, models: DataFrame, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return each training row once per fold, with that model's ``prediction`` and ``held_out``."""
    scored = explode_folds(
        apply_models(training_set, models, ["airport"], order="fold"), folds
    )
    return scored.selectExpr("*", "outputs[fold - 1] AS prediction").drop("outputs")


def predict_arrivals(
    features: DataFrame, models: DataFrame, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Add the member predictions, their ``ensemble_mean``, ``no_data`` and ``prediction``.

    Rows for airports without models are dropped.
    """
    member_cols = member_columns(folds)
    scored = apply_models(features, models, ["airport"], order="fold").selectExpr(
        *features.columns,
        *(f"outputs[{index}] AS {name}" for index, name in enumerate(member_cols)),
    )
    averaged = scored.selectExpr("*", f"{row_mean(member_cols)} AS ensemble_mean")
    return zero_without_runway_data(averaged, "ensemble_mean")


def with_best_round(models: DataFrame) -> DataFrame:
    """Add each model's best round (its tree count) as ``kept_round``, with ``held_out_rmse``."""
    with_min_rmse = models.selectExpr(
        "*", "array_min(errors.held_out_rmse) AS held_out_rmse"
    )
    return with_min_rmse.selectExpr(
        "*", "array_position(errors.held_out_rmse, held_out_rmse) AS kept_round"
    )


def get_learning_curves(models: DataFrame) -> DataFrame:
    """Return each model's errors after every boosting round, flagging the best round."""
    rounds = with_best_round(models).selectExpr(
        "*", "posexplode(errors) AS (step, error)"
    )
    return rounds.selectExpr(
        "airport",
        "fold",
        "step + 1 AS round_no",
        "error.*",
        "step + 1 = kept_round AS is_best",
    )


def compute_feature_importance(models: DataFrame) -> DataFrame:
    """Compute each feature's percentage of the total split gain, per model."""
    split_gains = "arrays_zip(flatten(trees.feature_nos), flatten(trees.gains))"
    zero_gains = (
        "transform(features, (name, no) -> struct(bigint(no) AS `0`, 0D AS `1`))"
    )
    gains = (
        models.selectExpr(
            "*", f"inline(concat({split_gains}, {zero_gains})) AS (feature_no, gain)"
        )
        .selectExpr("airport", "fold", "features[feature_no] AS feature", "gain")
        .groupBy("airport", "fold", "feature")
        .agg(F.expr("sum(gain) AS gain"))
    )
    gain_fraction = "try_divide(gain, sum(gain) OVER (PARTITION BY airport, fold))"
    return gains.selectExpr(
        "airport", "fold", "feature", f"100 * nvl({gain_fraction}, 0) AS importance"
    )


def rank_features(models: DataFrame, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Rank each airport's features by mean importance, including the per-fold values."""
    fold_ids = fold_numbers(folds)
    per_fold = (
        f"max(if(fold = {fold}, importance, NULL)) AS fold_{fold}" for fold in fold_ids
    )
    rank = "row_number() OVER (PARTITION BY airport ORDER BY importance DESC, feature)"
    return (
        compute_feature_importance(models)
        .groupBy("airport", "feature")
        .agg(*exprs(*per_fold))
        .selectExpr(
            "*", row_mean([f"fold_{fold}" for fold in fold_ids]) + " AS importance"
        )
        .selectExpr("*", f"{rank} AS importance_rank")
    )
