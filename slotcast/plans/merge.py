"""Merge new, corrected and backfilled daily files into the landed feeds, overwriting whole days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.operators.deliveries import (
    DAY_KEY,
    HAS_VALID_HEADER,
    REJECTED_DELIVERIES,
    delivered_lines,
    get_latest_files,
    get_rejected_lines,
    overwrite_days,
)
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.landing import landed_rows
from slotcast.operators.movements import FILE_DAY_KEY, movement_days
from slotcast.schemas import FEEDS, RUNWAYS, Feed
from slotcast.session import materialize, run_concurrently, work_folder
from slotcast.sources.batch_tables import BatchTable, partition_by_day
from slotcast.sources.csv_files import IS_FILE_SUMMARY
from slotcast.sources.feeds import get_landed_table, parse_landed, union_all
from slotcast.sources.tables import Table

APPLIED_DELIVERIES = Table(
    "applied_deliveries",
    {
        "delivery_id": "bigint",
        **dict.fromkeys(("file_path", "feed", "split", "airport"), "string"),
        "file_date": "date",
        "acceptable": "boolean",
        "merge_no": "int",
    },
)
MOVEMENT_DAY_COLUMNS = {"airport": "string", "file_date": "date", "moved_on": "date"}
BY_FILE_DATE = partition_by_day("file_date")


class LandedStore:
    """Versioned storage for the three landed feeds that supports overwriting individual days.

    The store holds a snapshot of the landed rows, the records of every valid delivery, and a log
    of applied deliveries that determines which files are active. The result is therefore
    independent of delivery order and batching. A merge parses and writes only new deliveries, and
    commits atomically across all feeds by appending them to the log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
    ) -> None:
        make_table = partial(BatchTable, spark, folder)
        self._spark = spark
        self._copies = {
            feed: make_table(get_landed_table(feed), (), BY_FILE_DATE) for feed in feeds
        }
        self._delivered = {
            feed: make_table(
                Table(
                    f"delivered_{feed.table}", {**feed.columns, "delivery_id": "bigint"}
                ),
                ["airport", "file_date", "delivery_id"],
                BY_FILE_DATE,
            )
            for feed in feeds
        }
        self._landed_days = make_table(
            Table("landed_movement_days", MOVEMENT_DAY_COLUMNS)
        )
        self._delivered_days = make_table(
            Table("delivered_movement_days", MOVEMENT_DAY_COLUMNS)
        )
        self.applied = make_table(APPLIED_DELIVERIES, ["delivery_id"])
        self.rejected = make_table(REJECTED_DELIVERIES, ["delivery_id"])

    def initialize(self, data: Dataset) -> None:
        """Snapshot the landed tables as batch 0. No-op if the store is already initialized."""
        landed = data.landed(*self._copies)
        batches = {table: landed[feed] for feed, table in self._copies.items()}
        if RUNWAYS in landed:
            batches[self._landed_days] = movement_days(
                parse_landed(landed[RUNWAYS], RUNWAYS)
            )
        run_concurrently(
            self._spark, *(partial(table.write, 0, df) for table, df in batches.items())
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Merge the ``deliveries`` that have not been applied yet, and record any rejections."""
        pending = deliveries.join(self.applied.read(), "delivery_id", "anti")
        if pending.isEmpty():
            return
        lines = materialize(delivered_lines(pending), partitioned_by=["feed"])
        batches = {self.rejected: get_rejected_lines(lines)}
        for feed, table in self._delivered.items():
            batches[table] = landed_rows(lines.filter(HAS_VALID_HEADER), feed)
            if feed == RUNWAYS:
                batches[self._delivered_days] = movement_days(
                    parse_landed(batches[table], feed)
                )
        commits = (
            partial(target.write, target.next_batch(), df)
            for target, df in batches.items()
        )
        run_concurrently(self._spark, *commits)
        merge_no = self.applied.next_batch()
        status_exprs = f"{HAS_VALID_HEADER} AS acceptable", f"{merge_no} AS merge_no"
        self.applied.write(
            merge_no, lines.filter(IS_FILE_SUMMARY).selectExpr("*", *status_exprs)
        )

    def files(self, merges: int | None = None) -> DataFrame:
        """Return the latest valid file per path after ``merges`` merges (default: all)."""
        return get_latest_files(self.applied.read(before=merges).filter("acceptable"))

    def filed_days(self, feeds: Sequence[Feed], merges: range) -> DataFrame:
        """Materialize the (``airport``, ``file_date``) pairs with a valid file in ``merges``."""
        feed_names = ", ".join(f"'{feed.name}'" for feed in feeds)
        files = self.applied.read(before=merges.stop).filter(
            f"acceptable AND feed IN ({feed_names})"
        )
        return materialize(
            files.filter(f"merge_no >= {merges.start}").select(*FILE_DAY_KEY).distinct()
        )

    def movement_days(self) -> DataFrame:
        """Return the ``moved_on`` dates per airport and ``file_date``, across all file versions.

        Rows can be filed arbitrarily late or early, so this index is the only way to locate a
        day's reports. The result may contain duplicates.
        """
        return self._landed_days.read().unionByName(self._delivered_days.read())

    def read(
        self, *feeds: Feed, only: DataFrame | None = None, merges: int | None = None
    ) -> dict[Feed, DataFrame]:
        """Read a snapshot of ``feeds`` after ``merges`` merges. Both default to all.

        Later merges do not affect the result. ``only`` is a materialized table of ``airport`` and
        ``file_date`` to filter on; files for other days are pruned.
        """
        feeds, files = feeds or tuple(self._copies), materialize(self.files(merges))
        partitions = None if only is None else self._copies[feeds[0]].sections_of(only)

        def read_merged_feed(feed: Feed) -> DataFrame:
            tables = self._copies[feed], self._delivered[feed]
            stored = (table.read(sections=partitions) for table in tables)
            merged = overwrite_days(*stored, files, feed)
            return (
                merged
                if only is None
                else join_lookup_table(merged, only, FILE_DAY_KEY, "semi")
            )

        return {feed: read_merged_feed(feed) for feed in feeds}


def summarize_merge(
    before: Mapping[Feed, DataFrame], after: Mapping[Feed, DataFrame], files: DataFrame
) -> DataFrame:
    """Return the merge action (inserted, replaced or kept) and row counts per feed and day."""

    def tag_and_union(
        tables: Mapping[Feed, DataFrame], role: str, gufi_expr: str
    ) -> DataFrame:
        return union_all(
            df.selectExpr(f"'{feed.name}' AS feed", *DAY_KEY, f"{gufi_expr} AS gufi")
            for feed, df in tables.items()
        ).selectExpr("*", f"'{role}' AS role")

    tagged_rows = union_all(
        [
            tag_and_union(before, "before", "string(NULL)"),
            tag_and_union(after, "after", "coalesce(gufi, '')"),
            files.selectExpr(
                "feed", *DAY_KEY, "string(NULL) AS gufi", "'file' AS role"
            ),
        ]
    )
    return tagged_rows.groupBy("feed", *DAY_KEY).agg(
        *exprs(
            """CASE WHEN count_if(role = 'file') = 0 THEN 'kept'
                    WHEN count_if(role = 'before') = 0 THEN 'inserted'
                    ELSE 'replaced' END AS merge_action""",
            "count_if(role = 'before') AS rows_before",
            "count_if(role = 'after') AS rows_after",
            "count(DISTINCT gufi) AS flights_after",
        )
    )


def merge_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into a copy of the landed feeds and return a per-day summary."""
    data = Dataset(spark, data_dir)
    store = LandedStore(spark, work_folder(spark, "merge"))
    store.initialize(data)
    before = store.read()
    store.merge(data.deliveries())
    return summarize_merge(before, store.read(), store.files())
