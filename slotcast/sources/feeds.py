"""The three landed feeds and the typed representation used by all operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame

from slotcast.functions.cycles import is_input_hour_string
from slotcast.functions.times import parse_timestamp
from slotcast.schemas import MESSAGE_FEEDS, RUNWAYS, Feed
from slotcast.sources.tables import Table

# Event time of a typed row: a message's issue time, or a runway report's first valid timestamp.
ROW_TIME = "if(feed = 'runways', coalesce(arrival_time, departure_time), issue_time)"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_landed_table(feed: Feed) -> Table:
    """Return a feed's raw string-typed table, which holds both splits."""
    return Table(feed.table, feed.columns)


def build_timestamp_exprs(feed: Feed) -> dict[str, str]:
    """Build SQL to parse a landed row's three timestamps; null if invalid or not in the feed."""
    source_columns = {
        "issue_time": feed.issued,
        "arrival_time": feed.arrival,
        "departure_time": feed.departure,
    }
    return {
        name: parse_timestamp(column) if column else "CAST(NULL AS TIMESTAMP_NTZ)"
        for name, column in source_columns.items()
    }


def parse_landed(landed_df: DataFrame, feed: Feed, *extra_exprs: str) -> DataFrame:
    """Parse landed rows into the schema shared by all feeds. A null flight key becomes ``''``."""
    return landed_df.selectExpr(
        f"'{feed.name}' AS feed",
        "airport",
        "split",
        "file_date",
        "coalesce(gufi, '') AS gufi",
        *(f"{expr} AS {name}" for name, expr in build_timestamp_exprs(feed).items()),
        f"{is_input_hour_string(feed.issued) if feed.issued else 'false'} AS issued_in_input_hour",
        *extra_exprs,
    )


class FlightSource(Protocol):
    """A source of messages and reports in any layout that supports per-flight processing."""

    def per_flight(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a transform to messages and reports. It must treat each flight independently."""


@dataclass(frozen=True)
class Feeds:
    """One typed DataFrame per feed, either batch or streaming."""

    typed: Mapping[Feed, DataFrame]

    @classmethod
    def parse(cls, landed_dfs: Mapping[Feed, DataFrame]) -> Feeds:
        """Parse raw string-typed DataFrames into typed feeds."""
        return cls({feed: parse_landed(df, feed) for feed, df in landed_dfs.items()})

    def rows(self) -> DataFrame:
        """Return the union of all feeds."""
        return union_all(self.typed.values())

    def messages(self) -> DataFrame:
        """Return messages from both estimate feeds, with ``arrival_time`` renamed ``estimate``."""
        messages_df = union_all(self.typed[feed] for feed in MESSAGE_FEEDS)
        return messages_df.withColumnRenamed("arrival_time", "estimate").drop(
            "departure_time"
        )

    def reports(self) -> DataFrame:
        """Return the runway reports."""
        return self.typed[RUNWAYS]

    def per_flight(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a transform to all messages and reports at once."""
        return transform(self.messages(), self.reports())
