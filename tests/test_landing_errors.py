"""Test that deduplicated messages join to landings in one shuffle, with skewed keys salted."""

import re

from slotcast.dataset import Dataset
from slotcast.operators.joins import salt_skewed_keys
from slotcast.reports.accuracy import summarize_errors_by_lead
from tests.support import collect_sorted_rows
from tests.test_plans import get_executed_plan


def test_deduplication_adds_no_extra_shuffle(spark, rough):
    data = Dataset(spark, rough)
    plan = get_executed_plan(summarize_errors_by_lead(data.messages(), data.reports()))
    assert not re.search(r"Exchange hashpartitioning\([^)]*issue_time", plan)


def test_only_skewed_keys_are_salted_and_every_row_is_joined_once(spark):
    df = spark.range(110).selectExpr("id", "if(id < 100, 'stuck', 'calm') AS gufi")
    df, lookup_df = salt_skewed_keys(
        df, df.select("gufi").distinct(), ["gufi"], ["id"], 25
    )
    joined_df = df.join(lookup_df, ["gufi", "slice"])
    assert collect_sorted_rows(joined_df, "id") == [(row_id,) for row_id in range(110)]
    assert set(collect_sorted_rows(joined_df, "gufi", "slice")) == {
        ("calm", 0),
        *(("stuck", n) for n in range(4)),
    }
