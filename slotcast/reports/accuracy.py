"""Accuracy of the raw estimates and counts against actual arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.config import LEAK_FREE_FEATURE_OPTIONS
from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.functions.cycles import (
    BUCKET_SECONDS,
    BUCKETS_PER_HOUR,
    horizon_index,
    in_forecast_window,
)
from slotcast.functions.times import MINUTE, period_index, seconds_between
from slotcast.operators.estimates import anchored_estimates
from slotcast.operators.joins import join_lookup_table, salt_skewed_keys
from slotcast.operators.movements import get_first_landings
from slotcast.operators.ordered import drop_consecutive_duplicates
from slotcast.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY, LABEL, SOURCES

LEAD_STEP_MINUTES = 30
MAX_LEAD_MINUTES = 360
MAX_DELAY_BUCKETS = 4


def landing_errors(
    messages: DataFrame, reports: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return the estimates issued before landing, each with its ``error`` in seconds.

    With ``distinct``, messages are deduplicated on feed, flight, issue time and estimate, and their
    other columns are dropped. Deduplication reuses the shuffle and sort required by the join.
    """
    landings = get_first_landings(reports)
    if distinct:
        join_key = [*FLIGHT_SORT_KEY, "slice"]
        dedup_cols = ["issue_time", "estimate", "feed"]
        with_gufi = messages.filter("gufi != ''").select(*FLIGHT_KEY, *dedup_cols)
        with_gufi, landings = salt_skewed_keys(
            with_gufi, landings, FLIGHT_KEY, by=dedup_cols
        )
        deduplicated = drop_consecutive_duplicates(
            with_gufi, join_key, ", ".join(dedup_cols), dedup_cols
        )
        matched = deduplicated.join(landings.hint("merge"), join_key).drop("slice")
    else:
        matched = join_lookup_table(messages, landings, FLIGHT_KEY, "inner")
    return (
        matched.filter("issue_time < landed_at")
        .selectExpr("*", f"{seconds_between('landed_at', 'estimate')} AS error")
        .filter("error IS NOT NULL")
    )


def summarize_errors_by_lead(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute error statistics for distinct messages per feed, airport and lead time.

    The median is exact. It is computed from a histogram with one row per second of absolute error,
    so no single task has to process all of an airport's messages.
    """
    group_cols = ["feed", "airport", "lead_minutes"]
    lead_steps = (
        f"{seconds_between('issue_time', 'landed_at')} DIV {LEAD_STEP_MINUTES * MINUTE}"
    )
    same_bucket = f"{period_index('estimate', BUCKET_SECONDS)} = {period_index('landed_at', BUCKET_SECONDS)}"
    histogram = (
        landing_errors(messages, reports, distinct=True)
        .selectExpr(
            "*",
            f"int(least({lead_steps} * {LEAD_STEP_MINUTES}, {MAX_LEAD_MINUTES})) AS lead_minutes",
            "abs(error) AS abs_error",
        )
        .groupBy(*group_cols, "abs_error")
        .agg(
            *exprs(
                "count(*) AS n",
                "sum(double(error)) AS error_sum",
                f"count_if({same_bucket}) AS hits",
            )
        )
    )
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    ranked = histogram.selectExpr(
        "*",
        f"sum(n) OVER ({group_window} ORDER BY abs_error) AS last_rank",
        f"sum(n) OVER ({group_window}) AS total",
    )
    is_median_bin = "2 * (last_rank - n) <= total AND total <= 2 * last_rank"
    return ranked.groupBy(*group_cols).agg(
        *exprs(
            "sum(n) AS messages",
            "sum(error_sum) / sum(n) AS mean_error",
            "sum(double(abs_error) * n) / sum(n) AS mean_abs_error",
            f"avg(abs_error) FILTER (WHERE {is_median_bin}) AS median_abs_error",
            "sum(hits) / sum(n) AS same_bucket_share",
        )
    )


def count_flights_by_bucket_delay(anchored: DataFrame, reports: DataFrame) -> DataFrame:
    """Count flights per airport, horizon and delay in buckets from estimated to actual landing."""
    expected = anchored.filter(in_forecast_window("combined_tbfm_tfm", "anchor"))
    total_flights = "sum(flights) OVER (PARTITION BY airport, horizon)"
    delay = f"{period_index('landed_at', BUCKET_SECONDS)} - {period_index('combined_tbfm_tfm', BUCKET_SECONDS)}"
    return (
        join_lookup_table(expected, get_first_landings(reports), FLIGHT_KEY, "inner")
        .selectExpr(
            "airport",
            f"{horizon_index('combined_tbfm_tfm')} AS horizon",
            f"int(greatest(-{MAX_DELAY_BUCKETS}, least({MAX_DELAY_BUCKETS}, {delay}))) AS slip",
        )
        .groupBy("airport", "horizon", "slip")
        .agg(F.expr("count(*) AS flights"))
        .selectExpr("*", f"flights / {total_flights} AS flight_share")
    )


def score_raw_counts(features: DataFrame) -> DataFrame:
    """Score the three counts and an input-hour persistence baseline per airport and horizon."""
    forecasters = {source: f"double({source}_arrivals)" for source in SOURCES}
    forecasters["persistence"] = f"total_floor_arrivals / {BUCKETS_PER_HOUR}"
    errors = ", ".join(
        f"'{name}', {prediction} - {LABEL}" for name, prediction in forecasters.items()
    )
    return (
        features.selectExpr(
            "airport",
            "horizon",
            f"stack({len(forecasters)}, {errors}) AS (forecaster, error)",
        )
        .filter("error IS NOT NULL")
        .groupBy("airport", "forecaster", "horizon")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "avg(error) AS bias",
                "avg(abs(error)) AS mae",
                "sqrt(avg(error * error)) AS rmse",
            )
        )
    )


def estimate_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of each feed's estimates by lead time before landing."""
    data = Dataset(spark, data_dir)
    return summarize_errors_by_lead(data.messages(), data.reports())


def bucket_slip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many buckets early or late flights land relative to the estimate at the anchor."""
    data = Dataset(spark, data_dir)
    return count_flights_by_bucket_delay(
        anchored_estimates(data.messages()), data.reports()
    )


def horizon_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error metrics by horizon for the leak-free counts and a persistence baseline."""
    return score_raw_counts(
        Dataset(spark, data_dir).features(LEAK_FREE_FEATURE_OPTIONS)
    )
