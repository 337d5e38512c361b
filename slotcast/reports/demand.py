"""Expected arrival counts as of times other than their own cycle's anchor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.functions.cycles import (
    BUCKET_SECONDS,
    HORIZONS,
    cycle_anchor,
    floor_to_bucket,
    in_forecast_window,
)
from slotcast.functions.times import HOUR, period_start, add_seconds, seconds_between
from slotcast.operators.estimates import (
    anchored_estimates,
    filter_input_hour_messages,
    latest_message_expr,
    reconcile_feeds,
)
from slotcast.operators.submission import last_per_bucket
from slotcast.schemas import BUCKET_KEY, FLIGHT_SORT_KEY, SOURCES

CUTOFF_MINUTES = (15, 30, 45, 60)


def count_at_cutoffs(messages: DataFrame) -> DataFrame:
    """Count expected flights per feed and forecast bucket every 15 minutes of the input hour."""
    snapshots = ", ".join(
        f"struct({minute} AS cut_off,"
        f" {latest_message_expr(f'minute(issue_time) < {minute}')}.estimate AS estimate)"
        for minute in CUTOFF_MINUTES
    )
    count_exprs = (
        f"count_if(cut_off = {minute}) AS expected_{minute}"
        for minute in CUTOFF_MINUTES
    )
    return (
        filter_input_hour_messages(messages)
        .selectExpr("*", f"{cycle_anchor('issue_time')} AS anchor")
        .groupBy(*FLIGHT_SORT_KEY, "feed", "anchor")
        .agg(F.expr(f"array({snapshots}) AS snapshots"))
        .selectExpr("feed", "airport", "anchor", "inline(snapshots)")
        .filter(in_forecast_window("estimate", "anchor"))
        .selectExpr("*", f"{floor_to_bucket('estimate')} AS bucket_start")
        .groupBy("feed", *BUCKET_KEY)
        .agg(*exprs(*count_exprs))
    )


def count_expected_arrivals_hourly(messages: DataFrame) -> DataFrame:
    """Count expected arrivals in the twelve buckets after each clock hour that has messages."""
    hour_end = add_seconds(period_start("issue_time", HOUR), HOUR)
    hourly = messages.filter("issue_time IS NOT NULL").selectExpr(
        "*", f"{hour_end} AS issued_until"
    )
    horizons = reconcile_feeds(hourly, per=["issued_until"]).selectExpr(
        "airport",
        "issued_until",
        *(
            f"floor({seconds_between('issued_until', estimate)} / {BUCKET_SECONDS}) AS {source}"
            for source, estimate in SOURCES.items()
        ),
    )

    def build_counts_struct(horizon: int) -> str:
        count_exprs = (
            f"count_if({source} = {horizon}) AS {source}_arrivals" for source in SOURCES
        )
        start = add_seconds("issued_until", horizon * BUCKET_SECONDS)
        return f"struct({horizon} AS horizon, {start} AS bucket_start, {', '.join(count_exprs)})"

    return (
        horizons.groupBy("airport", "issued_until")
        .agg(
            F.expr(f"array({', '.join(map(build_counts_struct, HORIZONS))}) AS buckets")
        )
        .selectExpr("airport", "issued_until", "inline(buckets)")
    )


def forecast_counts_by_anchor(anchored: DataFrame) -> DataFrame:
    """Compute the combined count for every future bucket at each anchor, with no horizon limit."""
    return (
        anchored.filter("combined_tbfm_tfm >= anchor")
        .selectExpr("*", f"{floor_to_bucket('combined_tbfm_tfm')} AS bucket_start")
        .groupBy(*BUCKET_KEY, "anchor")
        .agg(F.expr("count(*) AS prediction"))
    )


def demand_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each forecast bucket's expected arrivals change during the input hour."""
    return count_at_cutoffs(Dataset(spark, data_dir).messages())


def hourly_forecast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected counts for the next three hours, hourly instead of every four hours."""
    return count_expected_arrivals_hourly(Dataset(spark, data_dir).messages())


def last_forecast_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each bucket across successive cycles."""
    anchored = anchored_estimates(Dataset(spark, data_dir).messages())
    return last_per_bucket(forecast_counts_by_anchor(anchored), order="anchor")
