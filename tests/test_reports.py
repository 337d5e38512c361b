"""Tests that compare report output with hand-computed expected rows."""

from datetime import timedelta

import pytest

from slotcast.cli import discover_queries
from slotcast.plans import features
from slotcast.plans.features import MALFORMED_COUNTS, flight_estimates
from slotcast.reports.demand import last_forecast_per_bucket
from slotcast.reports.feature_profiles import fold_summary, split_profile
from slotcast.reports.inputs import request_buckets, unmatched_requests
from tests.support import (
    MONDAY,
    at,
    make_message,
    report,
    requests,
    collect_sorted_rows,
)

# A is revised once, B's tfm estimate is overridden by a blank tbfm one, and Z is in neither feed.
MORNING_TABLES = {
    "tfm_messages": [
        make_message("A", "00:10", "01:05"),
        make_message("A", "00:40", "01:20"),
        make_message("B", "00:20", "01:20"),
    ],
    "tbfm_messages": [
        make_message("A", "00:30", "01:35"),
        make_message("B", "00:50", ""),
    ],
    "runway_reports": [
        report("A", "01:20"),
        report("B", "01:40"),
        report("Z", "00:50"),
    ],
}


def expected_at(*times):
    return [make_message(f"F{i}", "00:10", time) for i, time in enumerate(times)]


def landed_at(*times):
    return [report(f"F{i}", time) for i, time in enumerate(times)]


def day(offset):
    return MONDAY + timedelta(offset)


@pytest.fixture
def run(spark, dataset):
    """Return a function that runs a query by name and collects its sorted rows.

    The airport column is dropped and floats are wrapped in pytest.approx.
    """

    def run_query(name, where="true", **tables):
        result_df = discover_queries()[name](spark, dataset(**tables).folder).filter(
            where
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in collect_sorted_rows(result_df.drop("airport"))
        ]

    return run_query


def test_split_profile(spark, dataset):
    estimates = {"A": "01:00", "B": "01:05", "C": "01:10", "D": "01:30", "E": "01:45"}
    data = dataset(
        tfm_messages=[
            make_message(gufi, "00:10", time) for gufi, time in estimates.items()
        ],
        forecast_requests=requests("KZZZ_240101_0100_60"),
    )
    # The training buckets contain 3, 0 and 1 flights.
    train_stats = 3, pytest.approx(4 / 3), pytest.approx((7 / 3) ** 0.5)
    assert collect_sorted_rows(split_profile(spark, data.folder).drop("airport")) == [
        ("test", "combined", 1, 1, None),
        ("test", "tbfm", 1, 0, None),
        ("test", "tfm", 1, 1, None),
        ("train", "combined", *train_stats),
        ("train", "tbfm", 3, 0, 0),
        ("train", "tfm", *train_stats),
    ]


@pytest.fixture
def one_week_and_a_bucket(dataset):
    next_week = "2024-01-08 01:00:00"
    return dataset(
        tfm_messages=[
            make_message("A", "00:10", "01:00"),
            make_message("B", "00:10", next_week),
        ],
        runway_reports=[
            report("A", "01:00"),
            report("B", next_week),
            report("C", next_week),
        ],
    )


def test_fold_summary(spark, one_week_and_a_bucket):
    sunday = at("2024-01-07 23:45:00")
    monday = at("2024-01-08 01:00:00")
    assert collect_sorted_rows(
        fold_summary(spark, one_week_and_a_bucket.folder).drop("airport")
    ) == [
        (1, 504, 1, at("01:00"), sunday, 1 / 504, 2, False),
        (2, 1, 504, monday, monday, 2, 1 / 504, False),
        (3, 0, 505, None, None, None, 3 / 505, False),
        (4, 0, 505, None, None, None, 3 / 505, False),
    ]


def test_day_of_week_is_zero_on_monday(one_week_and_a_bucket):
    first_buckets = one_week_and_a_bucket.features().filter(
        "floor_hour = 1 AND horizon = 0"
    )
    assert collect_sorted_rows(first_buckets, "bucket_start", "day_of_week") == [
        (at("01:00") + timedelta(i), weekday)
        for i, weekday in enumerate([0, 1, 2, 3, 4, 5, 6, 0])
    ]


def test_keeps_latest_forecast_per_bucket(spark, dataset):
    issue_times = [("A", "00:10"), ("B", "00:20"), ("A", "04:10")]
    data = dataset(
        tfm_messages=[
            make_message(gufi, issued, "06:05") for gufi, issued in issue_times
        ]
    )
    assert collect_sorted_rows(last_forecast_per_bucket(spark, data.folder)) == [
        ("KAAA", at("06:00"), 2, at("05:00"), 1, 2)
    ]


def test_request_statuses_and_unmatched_reasons(spark, dataset):
    request_ids = [f"KAAA_240101_0100_{minutes}" for minutes in (15, 15, 30, 20, 0)]
    data = dataset(
        tfm_messages=[make_message("A", "00:10", "01:00")],
        forecast_requests=requests(*request_ids, "KZZZ_240101_0100_15", "KAAA"),
    )
    assert collect_sorted_rows(
        request_buckets(spark, data.folder), "row_no", "bucket_start", "status"
    ) == [
        (0, at("01:00"), "ok"),
        (1, at("01:00"), "repeat"),
        (2, at("01:15"), "ok"),
        (3, at("01:05"), "off_grid"),
        (4, at("00:45"), "input_hour"),
        (5, at("01:00"), "ok"),
        (6, None, "invalid"),
    ]
    assert collect_sorted_rows(
        unmatched_requests(spark, data.folder), "row_no", "reason"
    ) == [
        (2, "no_bucket"),
        (3, "no_bucket"),
        (4, "no_bucket"),
        (5, "unknown_airport"),
        (6, "invalid_id"),
    ]


def test_flight_estimates_writes_malformed_timestamp_counts(
    spark, dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "work_folder", lambda *_: str(tmp_path))
    data = dataset(
        tfm_messages=[
            make_message("A", "pending", "25:00"),
            make_message("B", "", "soon"),
        ],
        tbfm_messages=[make_message("A", "00:10", None)],
    )
    flight_estimates(spark, data.folder)
    assert collect_sorted_rows(MALFORMED_COUNTS.read(spark, str(tmp_path))) == [
        ("tfm", "KAAA", "arrival_runway_estimated_time", 2),
        ("tfm", "KAAA", "issued_at", 1),
    ]


def test_malformed_time_cells(run):
    assert run(
        "malformed_time_cells", tfm_messages=[make_message(None, "pending", "24:00")]
    ) == [
        (
            "tfm",
            "train",
            MONDAY,
            "",
            "arrival_runway_estimated_time",
            "2024-01-01 24:00:00",
        ),
        ("tfm", "train", MONDAY, "", "issued_at", "pending"),
    ]


def test_lookback_availability(run):
    assert run(
        "lookback_availability",
        tfm_messages=expected_at("01:00", "05:00"),
        runway_reports=[report("A", "00:20", split="test")],
        forecast_requests=requests("KAAA_240101_0100_15", "KAAA_240101_0500_15"),
    ) == [
        (at("01:00"), 1, 1, 1, None, "partial"),
        (at("05:00"), 1, 1, None, None, "no_data"),
    ]


def test_future_message_leaks(run):
    messages = [
        make_message(issued, issued, "05:00")
        for issued in ("00:59", "04:00", "04:59", "08:00")
    ]
    assert run("future_message_leaks", tfm_messages=messages) == [
        ("combined", 0, 4, 1, 2, 1, 0.25),
        ("tfm", 0, 4, 1, 2, 1, 0.25),
    ]


def test_blank_fallback_counts(run):
    actual = run("blank_fallback_counts", **MORNING_TABLES)
    assert actual == [(at("01:15"), 0, 1, 1), (at("01:30"), 1, 0, 1)]


def test_train_rows_in_test_cycles(run):
    request_rows = requests("KZZZ_240101_0100_15")
    assert run(
        "train_rows_in_test_cycles", **MORNING_TABLES, forecast_requests=request_rows
    ) == [
        ("runways", at("01:00"), 1, 2, MONDAY),
        ("tbfm", at("01:00"), 2, 0, MONDAY),
        ("tfm", at("01:00"), 3, 0, MONDAY),
    ]


def test_runway_outages(run):
    assert run(
        "runway_outages",
        tfm_messages=expected_at("02:00", "02:30"),
        runway_reports=landed_at("01:00", "05:10", "11:00"),
    ) == [(at("01:00"), at("05:10"), 3, 2)]


def test_double_counted_movements(run):
    reports = [report("A", time) for time in ("01:00", "01:00", "01:05", "01:20")]
    assert run(
        "double_counted_movements", runway_reports=reports + landed_at("01:00") * 2
    ) == [("train", "arrival", "A", 4, 3, 2, at("01:00"), at("01:20"))]


def test_conflicting_messages(run):
    messages = [make_message("A", "00:10", time) for time in ("01:00", "01:30", "")]
    messages += [
        make_message("A", "00:20", time) for time in ("02:00", "02:10", "02:10")
    ]
    assert run("conflicting_messages", tfm_messages=messages) == [
        ("tfm", "A", at("00:10"), 3, 3, at("01:00"), at("01:30"), False),
        ("tfm", "A", at("00:20"), 3, 2, at("02:00"), at("02:10"), True),
    ]


def test_series_span_check(run):
    outlier_time = "2024-01-03 01:00:00"
    assert run(
        "series_span_check", tfm_messages=expected_at("01:00", "01:20", outlier_time)
    ) == [("tfm", 3, 1, at("01:00"), at(outlier_time), 193, 3, 2)]


def test_feed_coverage_by_day(run):
    assert run("feed_coverage_by_day", **MORNING_TABLES) == [(MONDAY, 3, 0, 0, 2, 1, 3)]


def test_estimate_error_by_lead(run):
    assert run("estimate_error_by_lead", **MORNING_TABLES) == [
        ("tbfm", 30, 1, 900, 900, 900, 0),
        ("tfm", 30, 1, 0, 0, 0, 1),
        ("tfm", 60, 2, -1050, 1050, 1050, 0),
    ]


def test_estimate_history(run):
    messages = [
        *MORNING_TABLES["tfm_messages"][:2],
        make_message("A", "00:20", "01:05"),
    ]
    assert run("estimate_history", tfm_messages=messages) == [
        ("tfm", "A", 1, at("00:10"), at("00:40"), at("01:05"), 2, None),
        ("tfm", "A", 2, at("00:40"), None, at("01:20"), 1, 900),
    ]


def test_feed_disagreement(run):
    assert run("feed_disagreement", **MORNING_TABLES) == [
        ("A", at("00:30"), at("01:35"), at("00:10"), at("01:05"), 1800)
    ]


def test_bucket_slip_matrix(run):
    assert run("bucket_slip_matrix", **MORNING_TABLES) == [(2, -1, 1, 1)]


def test_demand_snapshots(run):
    assert run("demand_snapshots", **MORNING_TABLES) == [
        ("tbfm", at("01:30"), 0, 0, 1, 1),
        ("tfm", at("01:00"), 1, 1, 0, 0),
        ("tfm", at("01:15"), 0, 1, 2, 2),
    ]


def test_hourly_forecast_counts(run):
    actual = run(
        "hourly_forecast_counts", tfm_messages=[make_message("A", "02:10", "03:20")]
    )
    assert len(actual) == 12 and actual[:2] == [
        (at("03:00"), 0, at("03:00"), 0, 0, 0),
        (at("03:00"), 1, at("03:15"), 1, 0, 1),
    ]


def test_missing_feed_days(run):
    assert run(
        "missing_feed_days",
        tfm_messages=[make_message("A", "", "", day=day(offset)) for offset in (0, 3)],
        runway_reports=[report("A", "", day=day(1))],
    ) == [
        ("runways", day(0), day(0), 1, False),
        ("runways", day(2), day(3), 2, False),
        ("tbfm", day(0), day(3), 4, True),
        ("tfm", day(1), day(2), 2, False),
    ]


def test_late_row_profile(run):
    messages = [
        make_message("A", "23:59", "", day=day(days_late)) for days_late in (0, 0, 0, 2)
    ]
    assert run("late_row_profile", tfm_messages=messages) == [
        ("tfm", 0, 3, 0.75),
        ("tfm", 2, 1, 1),
    ]


def test_peak_arrival_hours(run):
    reports = [report("A", "01:00"), report("B", "01:20", "02:00")]
    assert run("peak_arrival_hours", runway_reports=reports) == [
        (1, at("00:30"), 2, 0),
        (2, at("00:45"), 2, 0),
        (3, at("01:00"), 2, 0),
        (4, at("00:15"), 1, 0),
        (5, at("01:15"), 1, 1),
    ]


def test_horizon_skill(run):
    assert run("horizon_skill", "horizon = 1", **MORNING_TABLES) == [
        ("combined", 1, 1, -1, 1, 1),
        ("persistence", 1, 1, -0.75, 0.75, 0.75),
        ("tbfm", 1, 1, -1, 1, 1),
        ("tfm", 1, 1, 1, 1, 1),
    ]


def test_weekly_traffic_profile(run):
    reports = landed_at("01:00", "01:05", "2024-01-15 01:10:00")
    assert run(
        "weekly_traffic_profile", "minute_of_day = 60", runway_reports=reports
    ) == [("arrival", 0, 60, 2, 1.5, 1.5, 2)]


def test_feature_label_correlation(run):
    assert run(
        "feature_label_correlation",
        "feature IN ('tbfm_arrivals', 'tfm_arrivals', 'total_floor_arrivals')",
        tfm_messages=expected_at("01:00", "01:15", "01:15"),
        runway_reports=landed_at("01:00", "01:00", "01:15"),
    ) == [
        ("tbfm_arrivals", 2, 0, 0, None),
        ("tfm_arrivals", 2, 0, 1.5, -1),
        ("total_floor_arrivals", 0, 2, None, None),
    ]


def test_feature_drift(run):
    assert run(
        "feature_drift",
        "feature IN ('horizon', 'next_tfm_arrivals', 'tfm_arrivals')",
        tfm_messages=expected_at("01:00", "01:15", "01:15", "01:30", "01:30"),
        forecast_requests=requests("KAAA_240101_0100_45"),
    ) == [
        ("horizon", 0, 0, 1),
        ("next_tfm_arrivals", 0.5, 1, 0.5),
        ("tfm_arrivals", 0, 0, 0.5),
    ]


def test_smoothed_forecast_bias(run):
    assert run(
        "smoothed_forecast_bias",
        tfm_messages=[
            make_message("A", "00:10", "01:00"),
            make_message("B", "04:10", "05:00"),
        ],
        runway_reports=landed_at("01:00", "01:00", "01:00", "05:00"),
    ) == [(at("01:00"), 2, 0, 0.4), (at("05:00"), 0, 0.4, 0.32)]
