"""Stage 2: build train and test features from the landed feeds and a template.

Intermediate tables are also persisted and can be built independently. A rerun overwrites them.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from slotcast.config import (
    LEAK_FREE_FEATURE_OPTIONS,
    DEFAULT_FEATURE_OPTIONS,
    FeatureOptions,
)
from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.operators.counts import (
    select_estimates,
    count_expected,
    build_forecast_grid,
)
from slotcast.operators.estimates import anchored_estimates
from slotcast.operators.features import assemble_features
from slotcast.operators.movements import (
    count_occupied_buckets,
    count_per_bucket,
    deduplicate_movements,
    fill_movement_gaps,
)
from slotcast.operators.validation import (
    MALFORMED_COUNTERS,
    count_malformed_cells,
    aggregate_estimates_and_malformed_counts,
)
from slotcast.schemas import (
    COUNTS,
    ESTIMATE_COLUMNS,
    FEATURE_COLUMNS,
    MESSAGE_FEEDS,
    MOVEMENT_COLUMNS,
    UNLABELLED_COLUMNS,
)
from slotcast.session import materialize, run_concurrently, work_folder
from slotcast.sources.feeds import FlightSource, union_all
from slotcast.sources.recipes import Recipe
from slotcast.sources.tables import Table
from slotcast.sources.template import scan_template, write_template

BY_AIRPORT = ("airport",)
BY_SPLIT_AND_AIRPORT = ("split", "airport")
BY_YEAR = ("year(bucket_start)",)

ESTIMATES = Table("flight_estimates", ESTIMATE_COLUMNS, BY_AIRPORT)
ANCHORED_ESTIMATES = replace(
    ESTIMATES,
    name="anchored_estimates",
    columns={**ESTIMATE_COLUMNS, "anchor": "timestamp_ntz"},
)
MALFORMED_COUNTS = Table(
    "malformed_time_counts",
    {"feed": "string", "airport": "string", "column_name": "string", "cells": "bigint"},
)
MOVEMENT_COUNTS = {
    direction: Table(f"{direction}s", MOVEMENT_COLUMNS, BY_SPLIT_AND_AIRPORT, BY_YEAR)
    for direction in ("arrival", "departure")
}
FORECAST_COUNTS = Table(
    "forecast_counts",
    {
        "airport": "string",
        "bucket_start": "timestamp_ntz",
        "split": "string",
        **dict.fromkeys(COUNTS, "bigint"),
        "hour_of_day": "int",
        "minute_interval": "int",
    },
    BY_SPLIT_AND_AIRPORT,
    BY_YEAR,
)
TRAIN_FEATURES = Table("train_features", FEATURE_COLUMNS, BY_AIRPORT, BY_YEAR)
TEST_FEATURES = Table("test_features", UNLABELLED_COLUMNS, BY_AIRPORT, BY_YEAR)

log = logging.getLogger(__name__)


class TooManyMalformedTimesError(ValueError):
    """Raised when malformed timestamps exceed the threshold, e.g. after a feed format change."""


def estimates_table(options: FeatureOptions) -> Table:
    """Return the estimates table for the given ``options``."""
    return ANCHORED_ESTIMATES if options.point_in_time else ESTIMATES


def feature_stage_tables(options: FeatureOptions) -> list[Table]:
    """Return all output tables of the feature stage."""
    return [
        estimates_table(options),
        *MOVEMENT_COUNTS.values(),
        TRAIN_FEATURES,
        TEST_FEATURES,
    ]


def write_movement_counts(counts: DataFrame, output: str) -> None:
    """Write the ``arrivals`` and ``departures`` tables."""
    writes = (
        partial(table.write, counts.filter(f"direction = '{direction}'"), output)
        for direction, table in MOVEMENT_COUNTS.items()
    )
    run_concurrently(counts.sparkSession, *writes)


def write_features(
    features: DataFrame, output: str, file_format: str = "parquet"
) -> None:
    """Write the labelled train features and the unlabelled test features."""
    features = materialize(features)
    run_concurrently(
        features.sparkSession,
        partial(
            TRAIN_FEATURES.write,
            features.filter("split = 'train'"),
            output,
            file_format,
        ),
        partial(
            TEST_FEATURES.write, features.filter("split = 'test'"), output, file_format
        ),
    )


def read_features(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read and union the train and test features. The label is null on test rows."""
    train = TRAIN_FEATURES.read(spark, folder, file_format)
    test = TEST_FEATURES.read(spark, folder, file_format)
    return train.unionByName(test, allowMissingColumns=True)


def aggregate_flights(
    feeds: FlightSource, options: FeatureOptions = DEFAULT_FEATURE_OPTIONS
) -> tuple[DataFrame, DataFrame]:
    """Return the flight estimates and the movement counts per non-empty time bucket.

    This is the only part of the stage whose cost scales with feed size. If the feeds are bucketed
    by flight, only partial counts are shuffled.
    """
    estimates = feeds.per_flight(
        lambda messages, _: select_estimates(messages, options)
    )
    movements = feeds.per_flight(lambda _, reports: deduplicate_movements(reports))
    return estimates, count_per_bucket(movements)


def run_feature_stage(
    feeds: FlightSource,
    requests: DataFrame,
    output: str,
    options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
    also_csv: bool = False,
) -> None:
    """Write the flight estimates, the movement counts and the features derived from them."""
    spark, (selected_estimates, bucket_counts) = (
        requests.sparkSession,
        aggregate_flights(feeds, options),
    )
    estimates, occupied_buckets = run_concurrently(
        spark,
        partial(estimates_table(options).store, selected_estimates, output),
        partial(materialize, bucket_counts),
    )
    expected_counts = count_expected(estimates)
    counts = build_forecast_grid(
        expected_counts, requests, options.max_gap_days, keep_block=True
    )
    movements = fill_movement_gaps(occupied_buckets, options.max_gap_days)
    features = assemble_features(counts, occupied_buckets, options.within_cycle)
    with Recipe(options).applying(spark, output):
        run_concurrently(
            spark,
            partial(write_movement_counts, movements, output),
            partial(write_features, features, output),
        )
    if also_csv:
        tables = feature_stage_tables(options)
        exports = (
            partial(table.write, table.read(spark, output), output, "csv")
            for table in tables
        )
        run_concurrently(spark, *exports)


def store_estimates(
    data: Dataset, output: str, max_malformed: int | None = None
) -> None:
    """Write the flight estimates and the malformed timestamp counts.

    Each feed is scanned once, and an ``Observation`` counts malformed cells in the same pass. If
    the total exceeds ``max_malformed``, the job fails before modifying the stored tables.
    """
    observation = Observation()
    totals = exprs(
        "count(*) AS flights", f"nvl(sum({' + '.join(MALFORMED_COUNTERS)}), 0) AS cells"
    )
    flights = materialize(
        aggregate_estimates_and_malformed_counts(data.landed(*MESSAGE_FEEDS)).observe(
            observation, *totals
        )
    )
    log.info(
        "%(flights)d flights have %(cells)d malformed time cells",
        metrics := observation.get,
    )
    if max_malformed is not None and metrics["cells"] > max_malformed:
        raise TooManyMalformedTimesError(
            f"{metrics['cells']} malformed times, and {max_malformed} are allowed"
        )
    estimated_flights = flights.filter(
        "coalesce(tfm_timestamp, tbfm_timestamp) IS NOT NULL"
    )
    run_concurrently(
        data.spark,
        partial(ESTIMATES.write, estimated_flights, output),
        partial(MALFORMED_COUNTS.write, count_malformed_cells(flights), output),
    )


def flight_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each flight's latest input-hour estimates, preferring tbfm over tfm.

    Malformed timestamps are treated as missing, and their counts are written to a separate table.
    """
    output = work_folder(spark, "estimates")
    store_estimates(Dataset(spark, data_dir), output)
    return ESTIMATES.read(spark, output)


def point_in_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's estimates as of every anchor time, ignoring later messages."""
    return anchored_estimates(Dataset(spark, data_dir).messages())


def movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the actual arrival and departure counts per bucket."""
    data = Dataset(spark, data_dir)
    output = work_folder(spark, "movements")
    occupied_buckets = materialize(count_occupied_buckets(data.reports()))
    write_movement_counts(fill_movement_gaps(occupied_buckets), output)
    return union_all(table.read(spark, output) for table in MOVEMENT_COUNTS.values())


def forecast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the expected arrivals per forecast bucket, split by the template."""
    data = Dataset(spark, data_dir)
    output = work_folder(spark, "counts")
    write_template(data.requests(), f"{output}/template")
    requests = scan_template(spark, f"{output}/template")
    return FORECAST_COUNTS.store(
        build_forecast_grid(count_expected(data.estimates()), requests), output
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 22 features and the label for every forecast bucket."""
    data = Dataset(spark, data_dir)
    output = work_folder(spark, "features")
    run_feature_stage(data.feeds(), data.requests(), output)
    return read_features(spark, output)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the features as of each anchor time."""
    output = work_folder(spark, "leak-free-features")
    write_features(Dataset(spark, data_dir).features(LEAK_FREE_FEATURE_OPTIONS), output)
    return read_features(spark, output)


def csv_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features as CSV for tools outside Spark, then read them back."""
    output = work_folder(spark, "csv-features")
    write_features(Dataset(spark, data_dir).features(), output, "csv")
    return read_features(spark, output, "csv")
