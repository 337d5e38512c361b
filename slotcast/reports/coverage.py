"""Reports on feed coverage gaps and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.functions.cycles import BUCKET_SECONDS, cycle_anchor
from slotcast.functions.times import (
    HOUR,
    calendar_date,
    period_index,
    add_seconds,
    seconds_between,
)
from slotcast.operators.landing import ALL_FEEDS
from slotcast.operators.movements import get_first_landings, extract_movements
from slotcast.schemas import FLIGHT_KEY
from slotcast.session import materialize
from slotcast.sources.feeds import ROW_TIME

MAX_GAP_SECONDS = 3 * HOUR


def find_runway_gaps(reports: DataFrame) -> DataFrame:
    """Find gaps over three hours between an airport's consecutive movements in the train split.

    Such a gap cannot fit within one hour, so only each hour's first and last movement are compared.
    """
    hourly_bounds = (
        extract_movements(reports.filter("split = 'train'"))
        .selectExpr("*", f"{period_index('moved_at', HOUR)} AS hour_no")
        .groupBy("airport", "hour_no")
        .agg(*exprs("min(moved_at) AS first_moved", "max(moved_at) AS last_moved"))
    )
    return hourly_bounds.selectExpr(
        "airport",
        "last_moved AS gap_start",
        "lead(first_moved) OVER (PARTITION BY airport ORDER BY hour_no) AS gap_end",
    ).filter(f"{seconds_between('gap_start', 'gap_end')} > {MAX_GAP_SECONDS}")


def find_outages(reports: DataFrame, forecast_counts: DataFrame) -> DataFrame:
    """Find runway feed gaps that fully contain train buckets with expected arrivals.

    Including the day in the join key limits fan-out, since a day overlaps at most nine gaps.
    """
    gap_days = find_runway_gaps(reports).selectExpr(
        "*",
        f"explode(sequence({calendar_date('gap_start')}, {calendar_date('gap_end')})) AS day",
    )
    buckets = forecast_counts.filter("split = 'train'").selectExpr(
        "*", f"{calendar_date('bucket_start')} AS day"
    )
    return (
        gap_days.join(buckets, ["airport", "day"])
        .filter(
            f"bucket_start > gap_start AND {add_seconds('bucket_start', BUCKET_SECONDS)} <= gap_end"
        )
        .groupBy("airport", "gap_start", "gap_end")
        .agg(
            *exprs(
                "count(*) AS zero_label_buckets",
                "sum(combined_arrivals) AS expected_arrivals",
            )
        )
        .filter("expected_arrivals > 0")
    )


def reconcile_by_day(estimates: DataFrame, reports: DataFrame) -> DataFrame:
    """Count flights with a GUFI per airport and day, by the estimate feeds they appear in."""
    flights = estimates.filter("gufi != ''").join(
        get_first_landings(reports), FLIGHT_KEY, "full"
    )
    last_seen = "coalesce(landed_at, greatest(tfm_timestamp, tbfm_timestamp))"
    return (
        flights.selectExpr(
            "*",
            f"{calendar_date(last_seen)} AS flight_date",
            "tfm_timestamp IS NOT NULL AS in_tfm",
            "tbfm_timestamp IS NOT NULL AS in_tbfm",
        )
        .groupBy("airport", "flight_date")
        .agg(
            *exprs(
                "count(*) AS flights",
                "count_if(in_tfm AND NOT in_tbfm) AS tfm_only",
                "count_if(in_tbfm AND NOT in_tfm) AS tbfm_only",
                "count_if(in_tfm AND in_tbfm) AS both_feeds",
                "count_if(NOT in_tfm AND NOT in_tbfm) AS no_feed",
                "count(landed_at) AS landed",
            )
        )
    )


def find_missing_days(rows: DataFrame) -> DataFrame:
    """Find each feed's missing date ranges between an airport's first and last file date."""
    observed_dates = materialize(rows.select("airport", "feed", "file_date").distinct())
    # Add a sentinel date at each end so that leading and trailing gaps need no special handling.
    sentinel_dates = (
        observed_dates.groupBy("airport")
        .agg(F.expr("array(min(file_date) - 1, max(file_date) + 1) AS ends"))
        .selectExpr("airport", "ends", f"explode({ALL_FEEDS}) AS feed")
        .selectExpr("airport", "feed", "explode(ends) AS file_date")
    )
    gaps = observed_dates.unionByName(sentinel_dates).selectExpr(
        "airport",
        "feed",
        "file_date + 1 AS first_date",
        "lead(file_date) OVER (PARTITION BY airport, feed ORDER BY file_date) - 1 AS last_date",
        "count(*) OVER (PARTITION BY airport, feed) = 2 AS feed_absent",
    )
    return gaps.filter("first_date <= last_date").selectExpr(
        "* EXCEPT (feed_absent)",
        "datediff(last_date, first_date) + 1 AS n_days",
        "feed_absent",
    )


def profile_lateness(rows: DataFrame) -> DataFrame:
    """Count rows per feed and airport by the number of days from event time to file date."""
    window = "PARTITION BY feed, airport"
    cumulative_share = (
        f"sum(n_rows) OVER ({window} ORDER BY days_late) / sum(n_rows) OVER ({window})"
    )
    return (
        rows.selectExpr(
            "feed",
            "airport",
            f"datediff(file_date, {calendar_date(ROW_TIME)}) AS days_late",
        )
        .groupBy("feed", "airport", "days_late")
        .agg(F.expr("count(days_late) AS n_rows"))
        .filter("n_rows > 0")
        .selectExpr("*", f"{cumulative_share} AS cumulative_share")
    )


def classify_lookbacks(features: DataFrame) -> DataFrame:
    """Classify each test cycle's input-hour runway data as ok, silent, partial or no_data."""
    status = """CASE WHEN total_floor_arrivals IS NULL AND total_floor_departures IS NULL
                          THEN 'no_data'
                     WHEN total_floor_arrivals IS NULL OR total_floor_departures IS NULL
                          THEN 'partial'
                     WHEN total_floor_arrivals = 0 AND total_floor_departures = 0 THEN 'silent'
                     ELSE 'ok' END"""
    return (
        features.filter("split = 'test'")
        .selectExpr("*", f"{cycle_anchor('bucket_start')} AS anchor")
        .groupBy("airport", "anchor")
        .agg(
            *exprs(
                "count(*) AS n_buckets",
                "sum(combined_arrivals) AS expected_arrivals",
                "max(total_floor_arrivals) AS total_floor_arrivals",
                "max(total_floor_departures) AS total_floor_departures",
            )
        )
        .selectExpr("*", f"{status} AS status")
    )


def runway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runway feed outages that produce zero labels even though flights were expected."""
    data = Dataset(spark, data_dir)
    return find_outages(data.reports(), data.forecast_counts())


def feed_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many flights each estimate feed covered and how many landed, per day."""
    data = Dataset(spark, data_dir)
    return reconcile_by_day(data.estimates(), data.reports())


def missing_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges with no rows, per airport and feed."""
    return find_missing_days(Dataset(spark, data_dir).feeds().rows())


def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late rows arrive, to show how long counts take to become final."""
    return profile_lateness(Dataset(spark, data_dir).feeds().rows())


def lookback_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runway data availability per test cycle; missing data forces the forecast to 0."""
    return classify_lookbacks(Dataset(spark, data_dir).features())
