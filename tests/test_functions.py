"""Test the scalar functions against hand-computed values."""

from datetime import date, datetime

import pytest

from slotcast.functions import cycles, file_names, times, values
from slotcast.operators.requests import parse_requests
from tests.rough_data import INVALID_TIMESTAMPS
from tests.support import at, requests, collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates SQL expressions on a string exposed as column ``x``."""

    def run(text, *expressions):
        row = (
            spark.sql("SELECT string(:x) AS x", args={"x": text})
            .selectExpr(*expressions)
            .first()
        )
        return tuple(row) if len(row) > 1 else row[0]

    return run


@pytest.mark.parametrize("text", INVALID_TIMESTAMPS)
def test_parse_timestamp_requires_exact_format(evaluate, text):
    parsed, malformed = evaluate(
        text, times.parse_timestamp("x"), times.is_malformed_timestamp("x")
    )
    assert parsed is None
    assert malformed == bool(text)


@pytest.mark.parametrize(
    ("text", "bucket", "anchor", "horizon"),
    [
        ("2024-01-01 07:59:59", "2024-01-01 07:45:00", "2024-01-01 05:00:00", 11),
        ("2024-01-01 00:00:00", "2024-01-01 00:00:00", "2024-01-01 01:00:00", -4),
        ("2024-03-10 02:31:00", "2024-03-10 02:30:00", "2024-03-10 01:00:00", 6),
        ("1969-12-31 21:14:59", "1969-12-31 21:00:00", "1969-12-31 21:00:00", 0),
    ],
)
def test_cycle_functions_are_independent_of_time_zone_and_epoch(
    evaluate, text, bucket, anchor, horizon
):
    time = times.parse_timestamp("x")
    actual = evaluate(
        text,
        cycles.floor_to_bucket(time),
        cycles.cycle_anchor(time),
        cycles.horizon_index(time),
    )
    assert actual == (at(bucket), at(anchor), horizon)


def test_request_id_encodes_bucket_end(dataset):
    request_rows = requests(
        "KAAA_240126_2100_180", " x_991231_2345_45", "KAAA_240126_2100", None
    )
    parsed_df = parse_requests(dataset(forecast_requests=request_rows).requests())
    assert collect_sorted_rows(parsed_df, "row_no", "airport", "bucket_start") == [
        (0, "KAAA", datetime(2024, 1, 26, 23, 45)),
        (1, " x", datetime(2100, 1, 1, 0, 15)),
        (2, None, None),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("a/b/KAAA_2024-01-01.runways_data_set.csv", "daily"),
        ("KAAA_2024-01-01_2024-01-09.runways_data_set.csv", "date_range"),
        ("KAAA_2024-01-01_2024-01-32.runways_data_set.csv", "other"),
        ("KAAA_2024-02-30.TBFM_data_set.csv", "other"),
        ("XKAAA_2024-01-01.TBFM_data_set.csv", "other"),
        ("KAAA_2024-01-01.tbfm_data_set.csv", "other"),
        ("KAAA_2024-01-01.TBFM_data_set.csv/notes", "other"),
    ],
)
def test_file_type_matches_full_basename(evaluate, path, expected):
    assert evaluate(path, file_names.file_type("x")) == expected


def test_extracts_airport_day_and_feed_from_file_name(evaluate):
    exprs = (
        file_names.file_airport("x"),
        file_names.file_day("x"),
        file_names.file_feed("x"),
    )
    path = "KBBB/KAAA_2024-01-02.TFM_track_data_set.csv"
    assert evaluate(path, *exprs) == ("KAAA", date(2024, 1, 2), "tfm")
    assert (
        evaluate("raw_data/feeds_v1_KAAA.zip", file_names.archive_airport("x"))
        == "KAAA"
    )


@pytest.mark.parametrize(
    ("value", "expected"), [("99", 0), ("-0.4", 0), ("7.25", 7.25), (None, None)]
)
def test_placeholder_and_negatives_become_zero(evaluate, value, expected):
    assert (
        evaluate(value, values.clip_at_zero(values.replace_placeholder("double(x)")))
        == expected
    )


def test_sum_is_null_only_if_all_terms_are_null(evaluate):
    some_null = ["int(x)", "2", "int(NULL)"]
    all_null = ["int(NULL)", "int(NULL)"]
    assert evaluate(
        "1", values.sum_non_null(some_null), values.sum_non_null(all_null)
    ) == (3, None)
