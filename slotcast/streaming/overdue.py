"""Detect flights that are past their estimated arrival time with no reported landing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions import exprs
from slotcast.functions.times import HOUR, seconds_between
from slotcast.operators.estimates import latest_message_expr
from slotcast.operators.joins import join_lookup_table
from slotcast.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY, RUNWAYS, TFM
from slotcast.session import run_concurrently, work_folder
from slotcast.sources.batch_tables import BatchTable
from slotcast.sources.tables import Table
from slotcast.streaming.backfill import backfill
from slotcast.streaming.job import Inbox, StreamJob

GRACE_PERIOD_SECONDS = 2 * HOUR

AIRPORT_CLOCKS = Table(
    "airport_clocks", {"airport": "string", "clock": "timestamp_ntz"}
)
PENDING_FLIGHTS = Table(
    "awaited_flights",
    {
        **dict.fromkeys(FLIGHT_KEY, "string"),
        **dict.fromkeys(("last_issued", "expected_at"), "timestamp_ntz"),
    },
)
OVERDUE_FLIGHTS = Table(
    "overdue_flights", {**PENDING_FLIGHTS.columns, "overdue_seconds": "bigint"}
)


def get_flight_status(df: DataFrame) -> DataFrame:
    """Return each flight's latest issue time (``clock``), latest estimate and landed flag."""
    return (
        df.withColumnRenamed("arrival_time", "estimate")
        .groupBy(*FLIGHT_SORT_KEY)
        .agg(
            *exprs(
                "max(issue_time) AS clock",
                latest_message_expr("issue_time IS NOT NULL AND estimate IS NOT NULL")
                + " AS latest",
                f"bool_or(feed = '{RUNWAYS.name}' AND estimate IS NOT NULL) AS landed",
            )
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.issue_time AS last_issued",
            "latest.estimate AS expected_at",
        )
    )


class OverdueFlightStream(StreamJob):
    """Tracks flights with a non-empty GUFI that are more than two hours overdue.

    The delay is measured against the issue time of the airport's latest message. Landed flights are
    deleted from the pending table, so advancing an airport's event time only scans the few flights
    that have not landed yet.
    """

    feeds = (TFM, RUNWAYS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._clocks = BatchTable(spark, folder, AIRPORT_CLOCKS, ["airport"])
        self._awaited = BatchTable(spark, folder, PENDING_FLIGHTS, FLIGHT_KEY)
        self._overdue = BatchTable(spark, folder, OVERDUE_FLIGHTS, ["airport"])

    def changes(self, inbox: Inbox) -> DataFrame:
        return get_flight_status(inbox.feeds(*self.feeds).rows())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self.stage(batch_df)
        airport_clocks = (
            self._clocks.read(before=batch_id)
            .unionByName(changes.select("airport", "clock"))
            .groupBy("airport")
            .agg(F.expr("max(clock) AS clock"))
        )
        estimates = changes.filter("gufi != '' AND expected_at IS NOT NULL")
        run_concurrently(
            self.spark,
            partial(self._clocks.write, batch_id, airport_clocks),
            partial(
                self._awaited.write,
                batch_id,
                estimates.selectExpr("*", "landed AS removed"),
            ),
        )
        airport_clocks = self._clocks.batch(batch_id).drop("removed")
        overdue_flights = (
            join_lookup_table(
                self._awaited.read(), airport_clocks, ["airport"], "inner"
            )
            .selectExpr(
                "*", f"{seconds_between('expected_at', 'clock')} AS overdue_seconds"
            )
            .filter(f"overdue_seconds > {GRACE_PERIOD_SECONDS}")
        )
        self._overdue.write(batch_id, overdue_flights, replacing=airport_clocks)

    def result(self) -> DataFrame:
        return self._overdue.read()


def stream_overdue_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingested TFM messages and runway reports, and return the final overdue flights."""
    return backfill(OverdueFlightStream(spark, work_folder(spark, "stream")), data_dir)
