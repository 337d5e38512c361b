"""Data quality checks for landed feed rows that are malformed, conflict or distort the counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.functions.cycles import BUCKET_SECONDS, floor_to_bucket, in_input_hour
from slotcast.functions.times import DAY, seconds_between
from slotcast.operators.estimates import (
    filter_input_hour_messages,
    estimates_to_messages,
)
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.movements import extract_movements
from slotcast.operators.validation import (
    find_malformed_cells,
    find_rows_with_malformed_times,
)
from slotcast.schemas import BUCKET_KEY, FLIGHT_KEY, MOVEMENT_SERIES, Feed
from slotcast.session import run_concurrently, work_folder
from slotcast.sources.tables import Table

# An estimate further than this from its issue time is an outlier.
OUTLIER_THRESHOLD_SECONDS = DAY


def quarantine_malformed(
    landed: Mapping[Feed, DataFrame], output_dir: str
) -> dict[Feed, DataFrame]:
    """Copy full rows with malformed timestamps to one table per feed and return the tables."""

    def quarantine_feed(feed: Feed) -> DataFrame:
        table = Table(f"malformed_{feed.table}", feed.columns)
        return table.store(
            find_rows_with_malformed_times(landed[feed], feed), output_dir
        )

    spark = next(iter(landed.values())).sparkSession
    return dict(
        zip(
            landed,
            run_concurrently(
                spark, *(partial(quarantine_feed, feed) for feed in landed)
            ),
        )
    )


def find_double_counted(reports: DataFrame) -> DataFrame:
    """Find flights with a GUFI that have multiple distinct timestamps for the same movement."""
    movement_key = [*MOVEMENT_SERIES, "gufi"]
    per_bucket = (
        extract_movements(reports.filter("gufi != ''"))
        .selectExpr("*", f"{floor_to_bucket('moved_at')} AS bucket_start")
        .groupBy(*movement_key, "bucket_start")
        .agg(
            *exprs(
                "count(*) AS reports",
                "count(DISTINCT moved_at) AS distinct_times",
                "min(moved_at) AS first_time",
                "max(moved_at) AS last_time",
            )
        )
    )
    per_flight = per_bucket.groupBy(*movement_key).agg(
        *exprs(
            "sum(reports) AS reports",
            "sum(distinct_times) AS distinct_times",
            "count(*) AS distinct_buckets",
            "min(first_time) AS first_time",
            "max(last_time) AS last_time",
        )
    )
    return per_flight.filter("distinct_times > 1")


def find_conflicts(messages: DataFrame) -> DataFrame:
    """Find conflicting estimates per feed, flight and issue time, counting null as a value."""
    log_key = ["feed", *FLIGHT_KEY]
    conflicts = (
        messages.filter("issue_time IS NOT NULL")
        .groupBy(*log_key, "issue_time", "estimate")
        .count()
        .groupBy(*log_key, "issue_time")
        .agg(
            *exprs(
                "sum(count) AS messages",
                "count(*) AS distinct_estimates",
                "min(estimate) AS least_estimate",
                "max(estimate) AS chosen_estimate",
            )
        )
        .filter("distinct_estimates > 1")
    )
    latest = (
        filter_input_hour_messages(messages)
        .groupBy(*log_key)
        .agg(F.expr("max(issue_time) AS latest"))
    )
    return join_lookup_table(conflicts, latest, log_key, "left").selectExpr(
        *conflicts.columns, "issue_time <=> latest AS decisive"
    )


def measure_spans(estimates: DataFrame) -> DataFrame:
    """Count the buckets spanned by estimates per airport and feed, with and without outliers."""

    def span_expr(bucket: str) -> str:
        return f"{seconds_between(f'min({bucket})', f'max({bucket})')} DIV {BUCKET_SECONDS} + 1"

    is_outlier = f"abs({seconds_between('issue_time', 'estimate')}) > {OUTLIER_THRESHOLD_SECONDS}"
    per_bucket = (
        estimates_to_messages(estimates)
        .filter("estimate IS NOT NULL")
        .selectExpr("*", f"{floor_to_bucket('estimate')} AS bucket_start")
        .groupBy("airport", "feed", "bucket_start")
        .agg(*exprs("count(*) AS flights", f"count_if({is_outlier}) AS wild"))
    )
    return per_bucket.groupBy("airport", "feed").agg(
        *exprs(
            "sum(flights) AS estimates",
            "sum(wild) AS wild_estimates",
            "min(bucket_start) AS first_bucket",
            "max(bucket_start) AS last_bucket",
            f"{span_expr('bucket_start')} AS span_buckets",
            "count(*) AS occupied_buckets",
            f"coalesce({span_expr('if(wild < flights, bucket_start, NULL)')}, 0) AS tame_span_buckets",
        )
    )


def count_with_fallback(estimates: DataFrame) -> DataFrame:
    """Count arrivals per forecast bucket with and without a tfm fallback for null tbfm values."""
    return (
        estimates.selectExpr("*", "coalesce(tbfm_arrival, tfm_arrival) AS repaired")
        .filter(f"NOT {in_input_hour('repaired')}")
        .selectExpr("*", f"{floor_to_bucket('repaired')} AS bucket_start")
        .groupBy(*BUCKET_KEY)
        .agg(
            *exprs(
                "count(combined_tbfm_tfm) AS combined_arrivals",
                "count_if(combined_tbfm_tfm IS NULL) AS recovered",
                "count(*) AS repaired_arrivals",
            )
        )
    )


def malformed_time_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed rows with unparseable timestamps and list the malformed cells."""
    landed = Dataset(spark, data_dir).landed()
    return find_malformed_cells(
        quarantine_malformed(landed, work_folder(spark, "quarantine"))
    )


def double_counted_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights that inflate the actual counts because their timestamp was corrected."""
    return find_double_counted(Dataset(spark, data_dir).reports())


def conflicting_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts per issue time; ``decisive`` flags those at the latest input-hour time."""
    return find_conflicts(Dataset(spark, data_dir).messages())


def series_span_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far outlier estimates would extend each series during gap filling."""
    return measure_spans(Dataset(spark, data_dir).estimates())


def blank_fallback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the combined counts would be if null tbfm estimates fell back to tfm."""
    return count_with_fallback(Dataset(spark, data_dir).estimates())
