"""Compact the raw string feeds into typed, deduplicated tables so downstream jobs read less data.

Input-hour messages are clustered together so the feature stage can skip the other three quarters.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import Dataset
from slotcast.functions.times import calendar_date
from slotcast.operators.ordered import drop_consecutive_duplicates
from slotcast.schemas import FEEDS, FLIGHT_SORT_KEY, Feed
from slotcast.session import run_concurrently, work_folder
from slotcast.sources.feeds import (
    ROW_TIME,
    Feeds,
    parse_landed,
    build_timestamp_exprs,
    union_all,
)
from slotcast.sources.tables import Table

_ROW_COLUMNS = {
    **dict.fromkeys(("feed", "airport", "split", "gufi"), "string"),
    **dict.fromkeys(("issue_time", "arrival_time", "departure_time"), "timestamp_ntz"),
    "issued_in_input_hour": "boolean",
}
COMPACT_TABLES = {
    feed: Table(
        f"compact_{feed.table}",
        {**_ROW_COLUMNS, "copies": "bigint", "first_file_date": "date"},
        partitioned_by=("split", "airport"),
        sorted_by=("issued_in_input_hour",),
    )
    for feed in FEEDS
}
QUARANTINE_TABLES = {
    feed: Table(f"timeless_{feed.table}", feed.columns) for feed in FEEDS
}


class RowCountMismatchError(RuntimeError):
    """Raised when compacted and quarantined row counts do not reconcile with the input count."""


def deduplicate_with_counts(landed: DataFrame, feed: Feed) -> DataFrame:
    """Parse and deduplicate rows with a valid timestamp, counting occurrences in ``copies``.

    Nearly all rows are distinct, so an aggregation would hold a whole input split in a hash table.
    Instead, rows are sorted per flight and day, and ``copies`` is the difference between a row's
    position and that of the next distinct row.
    """
    partition_cols = [*FLIGHT_SORT_KEY, "day"]
    compare_cols = [
        "issue_time" if feed.issued else "departure_time",
        "arrival_time",
        "split",
    ]
    order = f"{', '.join(compare_cols)}, file_date NULLS LAST"
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order}"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    numbered = (
        parse_landed(landed, feed)
        .filter(f"{ROW_TIME} IS NOT NULL")
        .selectExpr("*", f"{calendar_date(ROW_TIME)} AS day")
        .selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) - 1 AS place",
            f"count(*) OVER ({window_spec} {unbounded_frame}) AS places",
        )
    )
    return drop_consecutive_duplicates(
        numbered, partition_cols, order, compare_cols
    ).selectExpr(
        *_ROW_COLUMNS,
        f"nvl(lead(place) OVER ({window_spec}), places) - place AS copies",
        "file_date AS first_file_date",
    )


def find_rows_without_valid_time(landed: DataFrame, feed: Feed) -> DataFrame:
    """Return the landed rows with no valid timestamp, which ``deduplicate_with_counts`` drops."""
    timestamp_exprs = (
        f"{expr} AS {name}" for name, expr in build_timestamp_exprs(feed).items()
    )
    parsed = landed.selectExpr("*", f"'{feed.name}' AS feed", *timestamp_exprs)
    return parsed.filter(f"{ROW_TIME} IS NULL").selectExpr(*feed.columns)


def compact_feed(landed: DataFrame, feed: Feed, output: str) -> None:
    """Write a feed's compacted and quarantine tables, then reconcile row counts with the input."""

    def write_compacted() -> int:
        compacted = COMPACT_TABLES[feed].store(
            deduplicate_with_counts(landed, feed), output
        )
        return compacted.selectExpr("coalesce(sum(copies), 0)").first()[0]

    def write_quarantined() -> int:
        return (
            QUARANTINE_TABLES[feed]
            .store(find_rows_without_valid_time(landed, feed), output)
            .count()
        )

    n_valid, n_quarantined, n_landed = run_concurrently(
        landed.sparkSession, write_compacted, write_quarantined, landed.count
    )
    if n_valid + n_quarantined != n_landed:
        raise RowCountMismatchError(
            f"{feed.name}: {n_valid} kept and {n_quarantined} dropped of {n_landed}"
        )


def compact_feeds(dataset: Dataset, output: str) -> None:
    """Compact all three feeds, overwriting any previous output."""
    jobs = (
        partial(compact_feed, landed, feed, output)
        for feed, landed in dataset.landed().items()
    )
    run_concurrently(dataset.spark, *jobs)


def read_compact_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the compacted tables as typed feeds that operators accept in place of landed feeds."""
    return Feeds(
        {
            feed: table.read(spark, folder).withColumnRenamed(
                "first_file_date", "file_date"
            )
            for feed, table in COMPACT_TABLES.items()
        }
    )


def compact_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds as typed, deduplicated tables and return their union."""
    output = work_folder(spark, "compact")
    compact_feeds(Dataset(spark, data_dir), output)
    compacted = union_all(
        table.read(spark, output) for table in COMPACT_TABLES.values()
    )
    return compacted.drop("issued_in_input_hour")
