"""Time-varying forecast bias per airport, exponentially smoothed across cycles."""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.config import LEAK_FREE_FEATURE_OPTIONS
from slotcast.dataset import Dataset
from slotcast.functions.cycles import cycle_anchor
from slotcast.schemas import LABEL

SMOOTHING_FACTOR = 0.2

_SCHEMA = (
    "airport string, anchor timestamp_ntz, cycle_error bigint,"
    " bias_before double, bias_after double"
)


def smooth_bias(features_df: DataFrame, alpha: float = SMOOTHING_FACTOR) -> DataFrame:
    """Return each labelled cycle's error and the exponential moving average before and after it.

    The recurrence runs in one task per airport, on six aggregated rows per day.
    """

    def compute_ema(cycles: pa.Table) -> pa.Table:
        cycles = cycles.sort_by("anchor")
        bias = list(
            itertools.accumulate(
                cycles["cycle_error"].to_pylist(),
                lambda ema, error: (1 - alpha) * ema + alpha * error,
                initial=0.0,
            )
        )
        return cycles.append_column("bias_before", [bias[:-1]]).append_column(
            "bias_after", [bias[1:]]
        )

    return (
        features_df.filter(f"{LABEL} IS NOT NULL")
        .selectExpr("*", f"{cycle_anchor('bucket_start')} AS anchor")
        .groupBy("airport", "anchor")
        .agg(F.expr(f"sum({LABEL} - combined_arrivals) AS cycle_error"))
        .groupBy("airport")
        .applyInArrow(compute_ema, _SCHEMA)
    )


def smoothed_forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running bias of the leak-free combined count, for correcting the next forecast."""
    return smooth_bias(Dataset(spark, data_dir).features(LEAK_FREE_FEATURE_OPTIONS))
