"""Tests for deadline forecasts and training-serving skew against a pure Python reference."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from slotcast.config import Boosting
from slotcast.reports.serving import serving_skew
from slotcast.schemas import COUNTS, FEATURES, LOOKBACK_SLOTS
from slotcast.streaming.deadlines import (
    DeadlineForecastStream,
    stream_deadline_forecasts,
)
from tests.brute_force import read_table_rows, parse_timestamp
from tests.support import at, make_receipt, collect_sorted_rows, stop_after_commits

QUARTER = timedelta(minutes=15)
HOUR = timedelta(hours=1)
CYCLE = timedelta(hours=4)
FAST_BOOSTING = Boosting(max_rounds=4, depth=2)


def floor_timestamp(timestamp, interval):
    return timestamp - (timestamp - datetime.min) % interval


def get_due_cycles(receipts):
    """Yield (airport, anchor, publish time) for each forecast cycle that becomes due."""
    receipt_times = sorted(row[-1] for row in receipts)
    for airport in {row[-2] for row in receipts}:
        first_received_at = min(row[-1] for row in receipts if row[-2] == airport)
        anchor = floor_timestamp(first_received_at - HOUR, CYCLE) + CYCLE + HOUR
        while anchor <= receipt_times[-1]:
            yield airport, anchor, next(
                time for time in receipt_times if time >= anchor
            )
            anchor += CYCLE


def compute_bucket_counts(receipts, in_time):
    latest_estimates = defaultdict(dict)
    movements = set()
    for gufi, *raw_times, feed, airport, received_at in receipts:
        issued_at, arrival, departure = (
            parse_timestamp(raw_time or "") for raw_time in raw_times
        )
        event_times = {"tfm": {"": issued_at}, "tbfm": {"": issued_at}}
        event_times["runways"] = {"arrival": arrival, "departure": departure}
        for direction, time in event_times.get(feed, {}).items():
            if time is None or (
                in_time and received_at >= floor_timestamp(time, CYCLE) + HOUR
            ):
                continue
            if direction:
                movements.add((airport, direction, time, gufi or ""))
            elif time.hour % 4 == 0:
                by_feed = latest_estimates[
                    airport, floor_timestamp(time, CYCLE) + HOUR, gufi or ""
                ]
                by_feed[feed] = max(
                    by_feed.get(feed, ()), (issued_at, arrival or datetime.min)
                )
    counts = Counter(
        (*series, floor_timestamp(time, QUARTER)) for *series, time, _ in movements
    )
    for (airport, anchor, _), by_feed in latest_estimates.items():
        for source, (_, estimate) in {
            **by_feed,
            "combined": by_feed.get("tbfm") or by_feed["tfm"],
        }.items():
            if anchor <= estimate < anchor + 3 * HOUR:
                counts[
                    airport, f"{source}_arrivals", floor_timestamp(estimate, QUARTER)
                ] += 1
    return counts


def features(receipts, in_time):
    counts = compute_bucket_counts(receipts, in_time)
    rows = {}
    for airport, anchor, _ in get_due_cycles(receipts):
        for horizon in range(12):
            start = anchor + horizon * QUARTER
            row = {
                "day_of_week": start.weekday(),
                "floor_hour": anchor.hour,
                "horizon": horizon,
            }
            for name in COUNTS:
                row[name] = counts[airport, name, start]
                next_count = counts[airport, name, start + QUARTER]
                row[f"next_{name}"] = next_count if horizon < 11 else None
                row[f"prev_{name}"] = (
                    counts[airport, name, start - QUARTER] if horizon else None
                )
            for direction, columns in LOOKBACK_SLOTS.items():
                values = [
                    counts[airport, direction, anchor - lag * QUARTER]
                    for lag in (4, 3, 2, 1)
                ]
                row |= dict(zip(columns, values)) | {
                    f"total_floor_{direction}s": sum(values)
                }
            rows[airport, start] = row
    return rows


def test_serving_skew_matches_python_reference(spark, any_folder):
    receipts = read_table_rows(any_folder, "feed_receipts")
    online = features(receipts, True)
    offline = features(receipts, False)
    deltas = defaultdict(list)
    for key, row in online.items():
        for name in FEATURES:
            if row[name] is not None:
                deltas[key[0], name].append(offline[key][name] - row[name])
    expected = [
        (
            *key,
            len(diff),
            sum(diff > 0),
            sum(diff < 0),
            pytest.approx(diff.mean()),
            max(abs(diff)),
        )
        for key, diff in sorted(
            (key, np.array(values)) for key, values in deltas.items()
        )
    ]
    assert collect_sorted_rows(serving_skew(spark, any_folder)) == expected


def test_cycle_is_published_at_anchor_and_never_revised(spark, tmp_path, deliver):
    job = DeadlineForecastStream(spark, str(tmp_path))
    outlier = make_receipt("tfm", "W", "00:30", "2025-01-01 00:00:00")
    deliver(
        job,
        feed_receipts=[make_receipt("tfm", "A", "00:59:59", "00:59", "01:20"), outlier],
    )
    assert job.result().isEmpty()

    with stop_after_commits(5), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        deliver(
            job,
            feed_receipts=[make_receipt("tfm", "just late", "01:00", "00:59", "01:20")],
        )
    deliver(
        job,
        feed_receipts=[make_receipt("tfm", "out of order", "00:40", "00:30", "01:20")],
    )
    published = collect_sorted_rows(
        job.result(), "bucket_start", "published_at", "prediction"
    )
    assert len(published) == 12 and published[1] == (at("01:15"), at("01:00"), 1)


def test_models_are_retrained_weekly_on_historical_data(spark, medium):
    forecasts = stream_deadline_forecasts(spark, medium).toArrow().to_pandas()
    receipts = read_table_rows(medium, "feed_receipts")
    delays = forecasts.published_at - forecasts.anchor
    assert timedelta(0) <= delays.min() and delays.median() < QUARTER
    assert set(zip(forecasts.airport, forecasts.anchor, forecasts.published_at)) == set(
        get_due_cycles(receipts)
    )

    scored = forecasts.dropna(subset="trained_until")
    model_ages = scored.anchor - scored.trained_until
    assert len(scored) > 0.95 * len(forecasts)
    assert (
        model_ages.min() == timedelta(0)
        and model_ages.max() == timedelta(weeks=1) - CYCLE
    )

    counts = compute_bucket_counts(receipts, in_time=False)
    buckets = zip(scored.airport, scored.bucket_start)
    labels = np.array([counts[airport, "arrival", start] for airport, start in buckets])
    mse = ((scored.prediction - labels) ** 2).mean()
    assert (
        mse < 0.8 * labels.var()
        and mse < ((scored.combined_arrivals - labels) ** 2).mean()
    )
