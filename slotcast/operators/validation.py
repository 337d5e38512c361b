"""Detect malformed timestamps (non-empty but unparseable) in the landed feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.times import is_malformed_timestamp
from slotcast.operators.estimates import reconcile_feeds
from slotcast.schemas import MESSAGE_FEEDS, Feed
from slotcast.sources.feeds import parse_landed, union_all

# Maps each per-flight malformed-cell counter column to its feed and its index in
# ``feed.time_columns``.
MALFORMED_COUNTERS = {
    f"malformed_{feed.name}_{index}": (feed, index)
    for feed in MESSAGE_FEEDS
    for index in (0, 1)
}


def find_rows_with_malformed_times(landed: DataFrame, feed: Feed) -> DataFrame:
    """Return the full landed rows that contain at least one malformed timestamp."""
    return landed.filter(
        " OR ".join(is_malformed_timestamp(column) for column in feed.time_columns)
    )


def find_malformed_cells(landed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per malformed timestamp, with its column name and raw value."""

    def unpivot_time_columns(feed: Feed) -> DataFrame:
        stack_args = ", ".join(f"'{column}', {column}" for column in feed.time_columns)
        return find_rows_with_malformed_times(landed[feed], feed).selectExpr(
            f"'{feed.name}' AS feed",
            "airport",
            "split",
            "file_date",
            "coalesce(gufi, '') AS gufi",
            f"stack({len(feed.time_columns)}, {stack_args}) AS (column_name, cell_text)",
        )

    return union_all(map(unpivot_time_columns, landed)).filter(
        is_malformed_timestamp("cell_text")
    )


def aggregate_estimates_and_malformed_counts(
    landed: Mapping[Feed, DataFrame],
) -> DataFrame:
    """Compute each flight's latest input-hour estimates and ``MALFORMED_COUNTERS`` in one scan.

    A message outside the input hours is kept if it has a malformed cell, but its issue time is set
    to null so it cannot be selected as the latest. A flight with only such messages gets a row
    with no estimates.
    """

    def parse_feed(feed: Feed) -> DataFrame:
        non_empty_flags = (
            f"{column} != '' AS filled_{index}"
            for index, column in enumerate(feed.time_columns)
        )
        return parse_landed(landed[feed], feed, *non_empty_flags)

    messages = union_all(map(parse_feed, MESSAGE_FEEDS)).selectExpr(
        "feed",
        "airport",
        "gufi",
        "if(issued_in_input_hour, issue_time, NULL) AS issue_time",
        "arrival_time AS estimate",
        "filled_0 AND issue_time IS NULL AS malformed_0",
        "filled_1 AND arrival_time IS NULL AS malformed_1",
    )
    count_conditions = {
        name: f"feed = '{feed.name}' AND malformed_{index}"
        for name, (feed, index) in MALFORMED_COUNTERS.items()
    }
    relevant_messages = messages.filter(
        "issue_time IS NOT NULL OR malformed_0 OR malformed_1"
    )
    return reconcile_feeds(relevant_messages, counted=count_conditions)


def count_malformed_cells(flights: DataFrame) -> DataFrame:
    """Sum malformed-cell counts per feed, airport and column, omitting zero totals.

    ``flights`` is the output of ``aggregate_estimates_and_malformed_counts``.
    """
    stack_args = ", ".join(
        f"'{feed.name}', '{feed.time_columns[index]}', {name}"
        for name, (feed, index) in MALFORMED_COUNTERS.items()
    )
    stack_expr = (
        f"stack({len(MALFORMED_COUNTERS)}, {stack_args}) AS (feed, column_name, cells)"
    )
    return (
        flights.selectExpr("airport", stack_expr)
        .filter("cells > 0")
        .groupBy("feed", "airport", "column_name")
        .agg(F.expr("sum(cells) AS cells"))
    )
