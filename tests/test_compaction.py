"""Test that deduplication uses sort-based aggregation rather than hash aggregation."""

from slotcast.plans.compaction import deduplicate_with_counts
from slotcast.schemas import TFM
from tests.support import MONDAY, at, make_message, collect_sorted_rows
from tests.test_plans import get_executed_plan


def test_counts_duplicates_with_one_shuffle_and_one_sort(dataset):
    duplicate_rows = [
        make_message("A", "00:10", "", day=MONDAY.replace(day=day)) for day in (3, 1, 2)
    ]
    unique_rows = [
        make_message("A", "00:10", "", split="test"),
        make_message("A", "00:10", "01:00"),
    ]
    deduplicated_df = deduplicate_with_counts(
        dataset(tfm_messages=duplicate_rows + unique_rows).landed(TFM)[TFM], TFM
    )
    assert collect_sorted_rows(
        deduplicated_df, "split", "arrival_time", "copies", "first_file_date"
    ) == [
        ("test", None, 1, MONDAY),
        ("train", None, 3, MONDAY),
        ("train", at("01:00"), 1, MONDAY),
    ]
    plan = get_executed_plan(deduplicated_df)
    assert (
        plan.count("Exchange") == plan.count("Sort [") == 1
        and "HashAggregate" not in plan
    )
