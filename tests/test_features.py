"""Test feature generation from messages and reports against hand-computed cases."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from slotcast.config import (
    LEAK_FREE_FEATURE_OPTIONS,
    DEFAULT_FEATURE_OPTIONS,
    FeatureOptions,
)
from slotcast.dataset import Dataset
from slotcast.operators.estimates import latest_estimates
from slotcast.operators.folds import assign_folds
from slotcast.operators.movements import count_movements
from slotcast.plans.features import (
    TEST_FEATURES,
    feature_stage_tables,
    read_features,
    run_feature_stage,
)
from slotcast.schemas import COUNTS, FEATURES, LABEL, LOOKBACK_SLOTS
from tests.support import (
    assert_same_table,
    at,
    make_message,
    report,
    requests,
    collect_sorted_rows,
)


def occupied(data, options=DEFAULT_FEATURE_OPTIONS):
    return collect_sorted_rows(
        data.features(options).filter("tfm_arrivals > 0"),
        "bucket_start",
        "tfm_arrivals",
    )


def test_estimates_use_latest_message_in_input_hour(dataset):
    data = dataset(
        tfm_messages=[
            make_message("revised", "00:10", "01:20"),
            make_message("revised", "00:50", "01:35"),
            make_message("revised", "01:05", "01:50"),
            make_message("blanked", "00:10", "02:00"),
            make_message("blanked", "00:40", ""),
            make_message("tied", "00:10", "02:30"),
            make_message("tied", "00:10", None),
            make_message("tied", "00:10", "02:00"),
            make_message(None, "00:10", "03:00"),
            make_message("", "00:20", "03:10"),
        ]
    )
    assert collect_sorted_rows(data.estimates(), "gufi", "tfm_arrival") == [
        ("", at("03:10")),
        ("blanked", None),
        ("revised", at("01:35")),
        ("tied", at("02:30")),
    ]


@pytest.mark.parametrize(
    ("fallback", "for_blank"), [(False, None), (True, at("02:00"))]
)
def test_tbfm_is_preferred_even_when_blank(dataset, fallback, for_blank):
    data = dataset(
        tfm_messages=[
            make_message(gufi, "00:10", "02:00")
            for gufi in ("absent", "blank", "known")
        ],
        tbfm_messages=[
            make_message("blank", "00:20", ""),
            make_message("known", "00:05", "02:07"),
        ],
    )
    assert collect_sorted_rows(
        latest_estimates(data.messages(), fallback), "gufi", "combined_tbfm_tfm"
    ) == [
        ("absent", at("02:00")),
        ("blank", for_blank),
        ("known", at("02:07")),
    ]


def test_only_point_in_time_counts_ignore_later_messages(dataset):
    data = dataset(
        tfm_messages=[
            make_message("A", "00:50", "03:30"),
            make_message("A", "04:05", "03:50"),
        ]
    )
    assert occupied(data) == [(at("03:45"), 1)]
    assert occupied(data, LEAK_FREE_FEATURE_OPTIONS) == [(at("03:30"), 1)]


def test_gap_between_disjoint_time_ranges_is_not_filled(dataset):
    data = dataset(
        tfm_messages=[
            make_message("A", "00:10", "01:00"),
            make_message("B", "00:10", "01:30"),
        ],
        tbfm_messages=[
            make_message("A", "00:10", "03:30"),
            make_message("B", "00:10", "04:10"),
        ],
    )
    assert collect_sorted_rows(data.forecast_counts(), "bucket_start", *COUNTS) == [
        (at("01:00"), 1, 0, 0),
        (at("01:15"), 0, 0, 0),
        (at("01:30"), 1, 0, 0),
        (at("03:30"), 0, 1, 1),
        (at("03:45"), 0, 0, 0),
    ]


def test_movements_count_once_per_distinct_time(dataset):
    times = ["01:00:00", "01:00:00", "01:14:59", "01:15:00", "01:50:00"]
    data = dataset(runway_reports=[report("A", time) for time in times])
    assert collect_sorted_rows(
        count_movements(data.reports()), "direction", "bucket_start", "movements"
    ) == [
        ("arrival", at("01:00"), 2),
        ("arrival", at("01:15"), 1),
        ("arrival", at("01:30"), 0),
        ("arrival", at("01:45"), 1),
    ]


def test_long_gap_is_filled_unless_a_limit_is_set(dataset):
    data = dataset(
        runway_reports=[report("A", "01:00"), report("B", "2025-01-01 01:00:00")]
    )
    assert count_movements(data.reports()).count() == 366 * 96 + 1
    with pytest.raises(
        PySparkException, match="KAAA train arrival has a gap of over 30 days"
    ):
        count_movements(data.reports(), max_gap_days=30).collect()


def test_requested_bucket_is_in_test_split_for_every_airport(dataset):
    data = dataset(
        tfm_messages=[
            make_message(time, "00:10", time, "KBBB") for time in ("01:00", "01:15")
        ],
        forecast_requests=requests("KAAA_240101_0100_15"),
    )
    splits = collect_sorted_rows(data.forecast_counts(), "bucket_start", "split")
    assert splits == [(at("01:00"), "test"), (at("01:15"), "train")]


@pytest.mark.parametrize(
    ("within_cycle", "following", "preceding"),
    [(False, [11, 13, None], [None, 12, 14]), (True, [11, 12, None], [None, 13, 14])],
)
def test_lead_and_lag_features_at_cycle_boundary(
    dataset, within_cycle, following, preceding
):
    anchors = (at("01:00"), at("05:00"))
    starts = [
        anchor + timedelta(minutes=15 * step)
        for anchor in anchors
        for step in range(12)
    ]
    messages = [
        make_message(f"{count}-{flight}", "00:10", str(start))
        for count, start in enumerate(starts, start=1)
        for flight in range(count)
    ]
    features_df = dataset(tfm_messages=messages).features(
        FeatureOptions(within_cycle=within_cycle)
    )
    rows = features_df.orderBy("bucket_start").collect()
    assert [row.next_tfm_arrivals for row in rows[9:12]] == following
    assert [row.prev_tfm_arrivals for row in rows[12:15]] == preceding


@pytest.mark.parametrize(
    ("more", "second_cycle"), [([], (None,) * 6), ([report("C", "08:10")], (0,) * 6)]
)
def test_actuals_are_zero_filled_within_observed_range_and_null_outside(
    dataset, more, second_cycle
):
    data = dataset(
        tfm_messages=[
            make_message("A", "00:10", "01:00"),
            make_message("B", "00:10", "05:00"),
        ],
        runway_reports=[report("A", "00:20"), report("B", "00:50"), *more],
    )
    columns = (*LOOKBACK_SLOTS["arrival"], "total_floor_arrivals", LABEL)
    assert collect_sorted_rows(
        data.features().filter("horizon = 0"), "bucket_start", *columns
    ) == [
        (at("01:00"), None, 1, 0, 1, 2, second_cycle[-1]),
        (at("05:00"), *second_cycle),
    ]


def test_folds_are_assigned_by_elapsed_weeks(spark):
    start = at("01:15")
    offsets = [timedelta(weeks=week) for week in range(5)] + [
        timedelta(weeks=1, minutes=-15)
    ]
    rows = [("KAAA", start + offset, 1) for offset in offsets] + [
        ("KAAA", at("01:00"), None)
    ]
    schema = f"airport string, bucket_start timestamp_ntz, {LABEL} int"
    features_df = spark.createDataFrame(rows, schema)
    folds = collect_sorted_rows(assign_folds(features_df), "bucket_start", "fold")
    assert [fold for _, fold in folds] == [1, 1, 2, 3, 4, 1]


def test_feature_stage_overwrites_output_and_exports_csv(spark, rough, small, tmp_path):
    output_dir = str(tmp_path)
    previous_data = Dataset(spark, small)
    data = Dataset(spark, rough)
    run_feature_stage(previous_data.feeds(), previous_data.requests(), output_dir)
    run_feature_stage(
        data.feeds(),
        data.requests(),
        output_dir,
        LEAK_FREE_FEATURE_OPTIONS,
        also_csv=True,
    )

    assert len(FEATURES) == 22
    assert LABEL not in TEST_FEATURES.stored_columns(spark, output_dir)
    assert_same_table(
        read_features(spark, output_dir), data.features(LEAK_FREE_FEATURE_OPTIONS)
    )
    assert_same_table(
        read_features(spark, output_dir, "csv"), read_features(spark, output_dir)
    )
    labels = [
        read_features(spark, output_dir, fmt).select(LABEL)
        for fmt in ("csv", "parquet")
    ]
    assert_same_table(*labels)
    assert labels[0].count() == labels[1].count()
    for table in feature_stage_tables(LEAK_FREE_FEATURE_OPTIONS):
        assert_same_table(
            table.read(spark, output_dir, "csv"), table.read(spark, output_dir)
        )
