"""Test that landings are matched to their messages in a single sorted pass."""

from slotcast.schemas import RUNWAYS, TFM
from slotcast.streaming.landings import (
    flight_events,
    match_landings,
    assign_events_to_days,
    build_timeline,
)
from tests.support import at, make_message, report, collect_sorted_rows
from tests.test_plans import get_executed_plan


def test_deduplicates_and_breaks_ties_in_one_shuffle_and_one_sort(dataset):
    message_times = [
        ("02:00", "05:01"),
        ("02:00", "05:02"),
        ("04:00", "05:03"),
        ("04:00", "05:04"),
    ]
    data = dataset(
        tfm_messages=[
            make_message("A", *times)
            for times in [*message_times, ("05:00", "05:09")] * 2
        ],
        runway_reports=[report("A", "05:00"), report("A", "08:00")] * 2,
    )
    events_df = assign_events_to_days(flight_events(data.feeds(TFM, RUNWAYS).rows()))
    matched_df = match_landings(build_timeline(events_df))
    assert collect_sorted_rows(
        matched_df, "landed_at", "n_matches", "first_estimate", "last_estimate"
    ) == [
        (at("05:00"), 4, at("05:02"), at("05:04")),
        (at("08:00"), 1, at("05:09"), at("05:09")),
    ]
    plan = get_executed_plan(matched_df)
    assert plan.count("Exchange") == plan.count("Sort [") == 1
