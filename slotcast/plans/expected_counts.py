"""Incrementally update expected arrivals per bucket as message files are added or corrected.

A corrected file retracts messages, so a flight's estimate may fall back to one from any other file
date. An index records the dates on which each flight has messages. Each merge reads only the dates
containing an affected flight, counts those flights before and after, and writes the delta.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.config import DEFAULT_FEATURE_OPTIONS, FeatureOptions
from slotcast.functions import exprs
from slotcast.operators.counts import select_estimates, count_expected
from slotcast.operators.estimates import filter_input_hour_messages
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.movements import FILE_DAY_KEY
from slotcast.plans.merge import LandedStore
from slotcast.schemas import BUCKET_KEY, COUNTS, MESSAGE_FEEDS
from slotcast.session import materialize, run_concurrently
from slotcast.sources.batch_tables import BatchTable
from slotcast.sources.feeds import Feeds
from slotcast.sources.tables import Table

# Hashing keeps the index small. Colliding flights are recounted together, with no effect on counts.
HASHED_FLIGHT_KEY = ["airport", "gufi_hash"]
FLIGHT_DAYS = Table(
    "flight_days", {"airport": "string", "gufi_hash": "bigint", "file_date": "date"}
)
COUNT_DELTAS = Table(
    "expected_count_differences",
    {
        "airport": "string",
        "bucket_start": "timestamp_ntz",
        **dict.fromkeys(COUNTS, "bigint"),
    },
)


class ExpectedCounts:
    """Incrementally maintained result of ``count_expected`` for the feeds in a ``LandedStore``.

    Batch 0 holds the initial counts of the landed feeds, and batch ``n`` holds only the delta from
    the ``n``-th merge, so interrupted or repeated runs never double-count. A folder must always be
    opened with the same ``options``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
    ) -> None:
        self._options = options
        self._flight_days = BatchTable(spark, folder, FLIGHT_DAYS)
        self._differences = BatchTable(spark, folder, COUNT_DELTAS)

    def initialize(self, messages: DataFrame) -> None:
        """Build the index and counts from the landed ``messages``, unless already initialized."""
        run_concurrently(
            messages.sparkSession,
            partial(self._index, 0, _prepare_messages(messages)),
            partial(self._differences.write, 0, self._count(messages)),
        )

    def catch_up(self, store: LandedStore) -> None:
        """Apply all merges not yet reflected in the counts."""
        next_batch = self._differences.next_batch()
        if not next_batch:
            raise ValueError("the expected counts have not been initialized")
        for batch in range(next_batch, store.applied.next_batch() + 1):
            self._take_in(store, batch)

    def read(self) -> DataFrame:
        """Return the three counts for every bucket that contains an estimate."""
        return _add_up(self._differences.read())

    def _take_in(self, store: LandedStore, batch: int) -> None:
        def read_messages(days: DataFrame, version: int) -> DataFrame:
            landed = store.read(*MESSAGE_FEEDS, only=days, merges=version)
            return _prepare_messages(Feeds.parse(landed).messages())

        changed_days = store.filed_days(MESSAGE_FEEDS, range(batch - 1, batch))
        self._index(batch, read_messages(changed_days, batch))
        index = self._flight_days.read()
        affected_flights = _lookup_in_index(
            index, changed_days, FILE_DAY_KEY, HASHED_FLIGHT_KEY
        )
        affected_days = _lookup_in_index(
            index, affected_flights, HASHED_FLIGHT_KEY, FILE_DAY_KEY
        )
        old_counts, new_counts = (
            self._count(
                join_lookup_table(
                    read_messages(affected_days, version),
                    affected_flights,
                    HASHED_FLIGHT_KEY,
                    "semi",
                )
            )
            for version in (batch - 1, batch)
        )
        retractions = old_counts.selectExpr(
            *BUCKET_KEY, *(f"-{column} AS {column}" for column in COUNTS)
        )
        self._differences.write(batch, _add_up(new_counts.unionByName(retractions)))

    def _index(self, batch: int, messages: DataFrame) -> None:
        self._flight_days.write(batch, messages.select(*FLIGHT_DAYS.columns).distinct())

    def _count(self, messages: DataFrame) -> DataFrame:
        return count_expected(select_estimates(messages, self._options))


def _prepare_messages(messages: DataFrame) -> DataFrame:
    return filter_input_hour_messages(messages).selectExpr(
        "*", "xxhash64(gufi) AS gufi_hash"
    )


def _lookup_in_index(
    index: DataFrame, lookup_df: DataFrame, keys: list[str], output_cols: list[str]
) -> DataFrame:
    """Materialize the distinct ``output_cols`` of index rows matching ``lookup_df`` on ``keys``."""
    return materialize(
        join_lookup_table(index, lookup_df, keys, "semi")
        .select(*output_cols)
        .distinct()
    )


def _add_up(counts: DataFrame) -> DataFrame:
    sums = counts.groupBy(*BUCKET_KEY).agg(
        *exprs(*(f"sum({column}) AS {column}" for column in COUNTS))
    )
    return sums.filter(" OR ".join(f"{column} != 0" for column in COUNTS))
