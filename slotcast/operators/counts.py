"""Expected arrival counts per forecast bucket for each of the three estimate sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.config import DEFAULT_FEATURE_OPTIONS, FeatureOptions
from slotcast.functions import exprs
from slotcast.functions.cycles import bucket_window, in_input_hour, quarter_of_hour
from slotcast.operators.estimates import (
    anchored_estimates,
    latest_estimates,
    nullify_out_of_cycle_estimates,
)
from slotcast.operators.requests import get_requested_buckets
from slotcast.operators.series import fill_gaps
from slotcast.schemas import BUCKET_KEY, COUNTS, SOURCES


def select_estimates(
    messages: DataFrame, options: FeatureOptions = DEFAULT_FEATURE_OPTIONS
) -> DataFrame:
    """Return estimates per flight, or per flight and anchor if ``options.point_in_time`` is set."""
    get_estimates = anchored_estimates if options.point_in_time else latest_estimates
    return get_estimates(messages, options.fallback_on_blank)


def count_expected(estimates: DataFrame) -> DataFrame:
    """Count expected arrivals by source for every bucket with at least one estimate.

    Estimates with an ``anchor`` are counted only within their own cycle.
    """
    if "anchor" in estimates.columns:
        estimates = nullify_out_of_cycle_estimates(estimates)
    stack_args = ", ".join(
        f"'{source}', {column}" for source, column in SOURCES.items()
    )
    return (
        estimates.selectExpr(
            "airport", f"stack({len(SOURCES)}, {stack_args}) AS (source, estimate)"
        )
        .filter("estimate IS NOT NULL")
        .selectExpr(
            "airport", "source", f"{bucket_window('estimate')}.start AS bucket_start"
        )
        .groupBy(*BUCKET_KEY)
        .agg(
            *exprs(
                *(f"count_if(source = '{name}') AS {name}_arrivals" for name in SOURCES)
            )
        )
    )


def assign_split(buckets: DataFrame, requests: DataFrame) -> DataFrame:
    """Mark a bucket ``'test'`` if its start is requested for any airport, else ``'train'``."""
    # Safe to broadcast: the id format bounds this table's size; see get_requested_buckets.
    test_buckets = F.broadcast(
        get_requested_buckets(requests).selectExpr("*", "'test' AS split")
    )
    return buckets.join(test_buckets, "bucket_start", "left").fillna({"split": "train"})


def build_forecast_grid(
    expected_counts: DataFrame,
    requests: DataFrame,
    max_gap_days: int | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Gap-fill the output of ``count_expected`` into a full forecast grid and assign splits.

    Input hours are dropped only after gap filling, so their estimates still extend a series' range.
    ``keep_block`` retains the ``block`` column that ``fill_gaps`` partitions the rows by.
    """
    gap_filled = fill_gaps(
        expected_counts, ["airport"], COUNTS, max_gap_days, keep_block
    )
    forecast_buckets = gap_filled.filter(f"NOT {in_input_hour('bucket_start')}")
    return assign_split(forecast_buckets, requests).selectExpr(
        *BUCKET_KEY,
        "split",
        *COUNTS,
        "hour(bucket_start) AS hour_of_day",
        f"{quarter_of_hour('bucket_start')} AS minute_interval",
        *(["block"] if keep_block else []),
    )
