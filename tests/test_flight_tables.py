"""Test that per-flight aggregation scans landed feeds once and does not shuffle bucketed feeds."""

import re

import pytest

from slotcast.config import LEAK_FREE_FEATURE_OPTIONS, DEFAULT_FEATURE_OPTIONS
from slotcast.dataset import Dataset
from slotcast.operators.validation import (
    count_malformed_cells,
    aggregate_estimates_and_malformed_counts,
)
from slotcast.plans.features import (
    ESTIMATES,
    TooManyMalformedTimesError,
    aggregate_flights,
    store_estimates,
)
from slotcast.plans.flight_tables import FlightTables
from slotcast.schemas import MESSAGE_FEEDS
from tests.support import make_message, collect_sorted_rows, run_sql
from tests.test_plans import get_executed_plan


def test_estimates_and_malformed_counts_take_one_scan_per_feed(spark, rough):
    flights_df = aggregate_estimates_and_malformed_counts(
        Dataset(spark, rough).landed(*MESSAGE_FEEDS)
    )
    plan = get_executed_plan(flights_df)
    assert plan.count("FileScan parquet") == 2 and plan.count("Exchange") == 1

    group_keys = ["feed", "airport", "column_name"]
    cells = (
        run_sql("malformed_time_cells", rough).to_pandas().query("feed != 'runways'")
    )
    expected = [
        (*group, count) for group, count in cells.groupby(group_keys).size().items()
    ]
    assert (
        expected and collect_sorted_rows(count_malformed_cells(flights_df)) == expected
    )


def test_too_many_malformed_timestamps_leave_stored_estimates_unchanged(
    spark, dataset, tmp_path
):
    within_limit = [
        make_message("A", "00:10", "01:20"),
        make_message("B", "01:10", "soon"),
    ]
    store_estimates(dataset(tfm_messages=within_limit), str(tmp_path), max_malformed=1)
    over_limit = [make_message("C", "2024-01-01T00:10:00Z", "2024-01-01T01:20:00Z")]
    with pytest.raises(TooManyMalformedTimesError, match="2 malformed"):
        store_estimates(
            dataset(tbfm_messages=over_limit), str(tmp_path), max_malformed=1
        )
    assert collect_sorted_rows(ESTIMATES.read(spark, str(tmp_path)), "gufi") == [("A",)]


def test_feature_stage_does_not_shuffle_bucketed_feeds(spark, rough, tmp_path):
    FlightTables.write(Dataset(spark, rough).feeds(), str(tmp_path), buckets=5)
    for options in (DEFAULT_FEATURE_OPTIONS, LEAK_FREE_FEATURE_OPTIONS):
        estimates_df, counts_df = aggregate_flights(
            FlightTables.read(spark, str(tmp_path)), options
        )
        assert "Exchange" not in get_executed_plan(estimates_df)
        (exchange,) = re.findall("Exchange.*", get_executed_plan(counts_df))
        assert "gufi" not in exchange


def test_reading_incomplete_tables_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FlightTables.read(spark, str(tmp_path))
