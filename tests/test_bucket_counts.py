"""Test that flights are counted per time bucket regardless of date or session time zone."""

import pytest

from slotcast.operators.counts import count_expected
from slotcast.operators.movements import count_per_bucket
from slotcast.schemas import MOVEMENT_SERIES, SOURCES
from tests.test_plans import get_executed_plan

BUCKETS = {
    "0001-01-01 00:00:01": "0001-01-01 00:00:00",
    "1969-12-31 23:30:00": "1969-12-31 23:30:00",
    "1969-12-31 23:59:59": "1969-12-31 23:45:00",
    "2024-03-10 02:31:00": "2024-03-10 02:30:00",
    "9999-12-31 23:59:59": "9999-12-31 23:45:00",
}


@pytest.mark.parametrize("count", [count_expected, count_per_bucket])
def test_assigns_time_buckets_without_interval_arithmetic(spark, count):
    flights_df = spark.createDataFrame(list(BUCKETS), "string").selectExpr(
        *(f"'x' AS {name}" for name in MOVEMENT_SERIES),
        *(
            f"CAST(value AS TIMESTAMP_NTZ) AS {name}"
            for name in ("moved_at", *SOURCES.values())
        ),
    )
    bucket_starts_df = count(flights_df).selectExpr("string(bucket_start)")
    assert sorted(start for (start,) in bucket_starts_df.collect()) == list(
        BUCKETS.values()
    )
    assert "INTERVAL" not in get_executed_plan(bucket_starts_df)
