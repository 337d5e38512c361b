"""80% prediction intervals for arrivals per bucket, based on count errors in similar buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.operators.folds import explode_folds, filter_trainable_airports
from slotcast.schemas import BUCKET_KEY, LABEL
from slotcast.session import materialize

TAIL_PERCENT = 10
MIN_ROWS_PER_LEVEL = 10

# A count's standard deviation grows with its square root, so the bins do too: 0, 1, 2, 3, 4-5, 6-7.
_LEVEL_EXPR = "int(floor(3 * sqrt(combined_arrivals)))"
_ANY_LEVEL = -1


def compute_error_percentiles(training_set: DataFrame) -> DataFrame:
    """Compute out-of-fold error percentiles per airport, fold and level of expected arrivals.

    These are exact nearest-rank percentiles of an error histogram. Levels with too few rows are
    dropped; an extra level that pools all rows serves as their fallback.
    """
    group_keys = ["airport", "fold", "level"]
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    return (
        explode_folds(training_set)
        .filter("NOT held_out")
        .selectExpr(
            "airport",
            "fold",
            f"explode(array({_LEVEL_EXPR}, {_ANY_LEVEL})) AS level",
            f"{LABEL} - combined_arrivals AS error",
        )
        .groupBy(*group_keys, "error")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_clause} ORDER BY error) AS rank",
            f"sum(count) OVER ({partition_clause}) AS total",
        )
        .filter(f"total >= {MIN_ROWS_PER_LEVEL} OR level = {_ANY_LEVEL}")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                f"min(error) FILTER (WHERE 100 * rank >= {TAIL_PERCENT} * total) AS low",
                f"min(error) FILTER (WHERE 100 * rank >= {100 - TAIL_PERCENT} * total) AS high",
            )
        )
    )


def predict_intervals(training_set: DataFrame) -> DataFrame:
    """Return out-of-fold prediction intervals for every row of a trainable airport."""
    df = filter_trainable_airports(training_set).select(
        *BUCKET_KEY, "fold", LABEL, "combined_arrivals"
    )
    df = materialize(df)
    percentiles_by_level = (
        compute_error_percentiles(df)
        .groupBy("airport", "fold")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(level, struct(low, high)))) AS ranges"
            )
        )
    )
    return (
        df.join(percentiles_by_level, ["airport", "fold"])
        .selectExpr(
            "*", f"coalesce(ranges[{_LEVEL_EXPR}], ranges[{_ANY_LEVEL}]) AS tails"
        )
        .selectExpr(
            *BUCKET_KEY,
            "fold",
            LABEL,
            "greatest(combined_arrivals + tails.low, 0D) AS lower_bound",
            "greatest(combined_arrivals + tails.high, 0D) AS upper_bound",
        )
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80% prediction interval for the arrivals in every labelled bucket."""
    return predict_intervals(Dataset(spark, data_dir).training_set())
