"""Test that estimate versions span day boundaries and require only one shuffle of the messages."""

import re

from slotcast.reports.flight_history import estimate_versions
from tests.support import assert_same_table, make_message, run_sql
from tests.test_plans import get_executed_plan


def test_all_three_day_change_patterns_match_sql_with_one_message_shuffle(dataset):
    issue_times = [
        f"2024-01-0{day} {hour}:00:00" for day in (1, 2, 4) for hour in (10, 20)
    ]
    messages = [
        make_message(
            str(pattern),
            issue_time,
            "05:00" if pattern >> bit_index & 1 else other_estimate,
        )
        for pattern, other_estimate in enumerate([""] * 64 + ["06:00"] * 64)
        for bit_index, issue_time in enumerate(issue_times)
    ]
    data = dataset(tfm_messages=messages * 2)
    versions_df = estimate_versions(data.messages())
    assert_same_table(versions_df, run_sql("estimate_history", data.folder))
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*issue_time", get_executed_plan(versions_df)
    )
