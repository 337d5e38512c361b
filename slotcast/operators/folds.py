"""Build the training set and assign time-blocked cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slotcast.config import DEFAULT_FOLDS, fold_numbers
from slotcast.functions import exprs
from slotcast.functions.times import WEEK, seconds_between
from slotcast.operators.joins import join_lookup_table
from slotcast.schemas import LABEL


def fold_array_expr(num_folds: int = DEFAULT_FOLDS) -> str:
    """Return a SQL array expression containing the fold numbers."""
    return f"array({', '.join(map(str, fold_numbers(num_folds)))})"


def assign_labelled_weeks(features: DataFrame) -> DataFrame:
    """Return labelled rows with ``week_no``, the full weeks since the airport's first labelled row.

    ``features`` is scanned twice, so it should be materialized.
    """
    labelled = features.filter(f"{LABEL} IS NOT NULL")
    origins = labelled.groupBy("airport").agg(*exprs("min(bucket_start) AS origin"))
    week_no = f"CAST({seconds_between('origin', 'bucket_start')} DIV {WEEK} AS INT) AS week_no"
    return join_lookup_table(labelled, origins, ["airport"], "inner").selectExpr(
        *features.columns, week_no
    )


def assign_folds(features: DataFrame, num_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Return labelled rows with a ``fold`` assigned round-robin by week.

    With four folds, fold 1 contains weeks 0, 4, 8, and so on. Holding out whole weeks keeps highly
    correlated adjacent buckets on the same side of the train/validation split.
    """
    return assign_labelled_weeks(features).selectExpr(
        "*", f"week_no % {num_folds} + 1 AS fold"
    )


def filter_trainable_airports(
    training_set: DataFrame, num_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Keep only airports that have rows in every fold, as required for cross-validation.

    ``training_set`` is scanned twice, so it should be backed by a materialized table.
    """
    fold_counts = training_set.groupBy("airport").agg(
        *exprs("size(collect_set(fold)) AS present")
    )
    trainable = fold_counts.filter(f"present = {num_folds}").select("airport")
    return join_lookup_table(training_set, trainable, ["airport"], "semi").select(
        training_set.columns
    )


def find_empty_folds(
    features: DataFrame, training_set: DataFrame, num_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return one row per airport in ``features`` and ``empty_fold`` that prevents its training."""
    airports = features.select("airport").distinct()
    expected = airports.selectExpr(
        "*", f"explode({fold_array_expr(num_folds)}) AS fold"
    )
    actual = training_set.select("airport", "fold").distinct()
    return expected.join(actual, ["airport", "fold"], "anti").withColumnRenamed(
        "fold", "empty_fold"
    )


def explode_folds(training_set: DataFrame, num_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Replicate each row once per fold, with ``held_out`` true for the row's assigned fold."""
    return (
        training_set.withColumnRenamed("fold", "own_fold")
        .selectExpr("*", f"explode({fold_array_expr(num_folds)}) AS fold")
        .selectExpr("*", "fold = own_fold AS held_out")
        .drop("own_fold")
    )


def summarize_folds(training_set: DataFrame) -> DataFrame:
    """Summarize each airport's folds, including empty ones.

    Reports held-out and training row counts and label means, and the held-out time range.
    """
    held_out_filter = "FILTER (WHERE held_out)"
    training_filter = "FILTER (WHERE NOT held_out)"
    fold_stats = (
        explode_folds(training_set)
        .groupBy("airport", "fold")
        .agg(
            *exprs(
                f"count(*) {held_out_filter} AS held_out_rows",
                f"count(*) {training_filter} AS training_rows",
                f"min(bucket_start) {held_out_filter} AS first_held_out",
                f"max(bucket_start) {held_out_filter} AS last_held_out",
                f"avg({LABEL}) {held_out_filter} AS held_out_mean",
                f"avg({LABEL}) {training_filter} AS training_mean",
            )
        )
    )
    return fold_stats.selectExpr(
        "*", "min(held_out_rows) OVER (PARTITION BY airport) > 0 AS trainable"
    )
