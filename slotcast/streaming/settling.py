"""Exact streaming movement counts with state bounded to the last few days.

Each movement must be counted exactly once, even with duplicate or late reports. Nearly all
duplicates belong to recent days and are dropped using the state store. An event-time timer evicts a
day's state once the watermark on the feed's file dates passes it. Later reports are deduplicated
against that day's partition of a ledger of all counted movements, so no row is dropped as late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from slotcast.functions.cycles import floor_to_bucket
from slotcast.functions.times import DAY
from slotcast.operators.movements import extract_movements
from slotcast.schemas import (
    MOVEMENT_COLUMNS,
    MOVEMENT_KEY,
    MOVEMENT_SERIES,
    RUNWAYS,
    to_ddl,
)
from slotcast.session import work_folder
from slotcast.sources.batch_tables import BatchTable, partition_by_day
from slotcast.sources.tables import Table
from slotcast.streaming.backfill import backfill
from slotcast.streaming.job import Inbox, StreamJob

ALLOWED_LATENESS_DAYS = 2
# State keys per airport and day, sharded by flight. This cannot be changed for a running job.
KEYS_PER_DAY = 2

COUNTED_MOVEMENTS = Table(
    "counted_movements",
    {
        **dict.fromkeys([*MOVEMENT_SERIES, "gufi"], "string"),
        "moved_at": "timestamp_ntz",
    },
)
ADDED_MOVEMENTS = Table("added_movements", MOVEMENT_COLUMNS)


class _OpenDayDeduplicator(StatefulProcessor):
    """Deduplicates movements against state until the watermark passes the end of their day.

    Movements that arrive after that bypass the state and are emitted with ``settled`` set to true.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._seen = handle.getListState("seen", "movement string")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        day_end_ms = (key[0] + 1) * DAY * 1000
        if day_end_ms <= timerValues.getCurrentWatermarkInMs():
            yield from (
                pdf[["movement"]].drop_duplicates().assign(settled=True) for pdf in rows
            )
            return
        seen = {movement for (movement,) in self._seen.get()}
        if new_movements := list(
            {movement for pdf in rows for movement in pdf["movement"]} - seen
        ):
            self._seen.appendList(list(zip(new_movements)))
            if not seen:
                self._handle.registerTimer(day_end_ms)
            yield pd.DataFrame({"movement": new_movements, "settled": False})

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        self._seen.clear()
        return iter(())


class SettlingMovementStream(StreamJob):
    """Counts distinct landings and take-offs per time bucket.

    A day's state is retained until files dated ``open_days`` after its end arrive. This setting
    trades state size against ledger reads and does not affect the counts.
    """

    feeds = (RUNWAYS,)

    def __init__(
        self, spark: SparkSession, folder: str, open_days: int = ALLOWED_LATENESS_DAYS
    ) -> None:
        super().__init__(spark, folder)
        self._open_days = open_days
        self._ledger = BatchTable(
            spark, folder, COUNTED_MOVEMENTS, section=partition_by_day("moved_at")
        )
        self._additions = BatchTable(spark, folder, ADDED_MOVEMENTS)

    def changes(self, inbox: Inbox) -> DataFrame:
        file_time_expr = f"timestamp_seconds(unix_date(file_date) * {DAY}L) AS filed"
        reports = inbox.feeds(*self.feeds).reports().selectExpr("*", file_time_expr)
        # The watermark only drives the timers. Its column is projected out, so it drops no rows.
        reports = reports.withWatermark("filed", f"{self._open_days} days")
        movements = extract_movements(reports).selectExpr(
            f"{partition_by_day('moved_at')} AS day",
            "airport",
            f"pmod(hash(gufi, moved_at), {KEYS_PER_DAY}) AS share",
            f"to_json(struct({', '.join(COUNTED_MOVEMENTS.columns)})) AS movement",
        )
        return movements.groupBy("day", "airport", "share").transformWithStateInPandas(
            _OpenDayDeduplicator(),
            "movement string, settled boolean",
            "Update",
            "EventTime",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        movement = F.from_json("movement", to_ddl(COUNTED_MOVEMENTS.columns)).alias(
            "movement"
        )
        staged_df = self.stage(
            batch_df.select(movement, "settled").select("movement.*", "settled")
        )
        new_df = staged_df.where("NOT settled").drop("settled")
        late_df = staged_df.where("settled").drop("settled")
        if partitions := self._ledger.sections_of(late_df):
            new_df = new_df.unionByName(
                late_df.subtract(self._ledger.read(batch_id, partitions))
            )
        self._ledger.write(batch_id, new_df)
        batch_counts = (
            self._ledger.batch(batch_id)
            .groupBy(
                *MOVEMENT_SERIES,
                F.expr(f"{floor_to_bucket('moved_at')} AS bucket_start"),
            )
            .agg(F.expr("count(*) AS movements"))
        )
        self._additions.write(batch_id, batch_counts)

    def result(self) -> DataFrame:
        total = F.expr("sum(movements) AS movements")
        return self._additions.read().groupBy(*MOVEMENT_KEY).agg(total)


def stream_settled_movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingested runway reports with bounded state, and return the count per bucket."""
    return backfill(
        SettlingMovementStream(spark, work_folder(spark, "stream")), data_dir
    )
