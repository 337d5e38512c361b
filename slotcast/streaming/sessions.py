"""Gap-based sessionization of each airport's message feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions import exprs
from slotcast.functions.times import MINUTE, period_index, add_seconds, seconds_between
from slotcast.schemas import MESSAGE_FEEDS
from slotcast.session import work_folder
from slotcast.sources.batch_tables import BatchTable
from slotcast.sources.tables import Table
from slotcast.streaming.backfill import backfill
from slotcast.streaming.job import Inbox, StreamJob

SESSION_GAP_SECONDS = 30 * MINUTE

AIRPORT_FEED_KEY = ["feed", "airport"]
SESSIONS = Table(
    "feed_sessions",
    {
        **dict.fromkeys(AIRPORT_FEED_KEY, "string"),
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "messages": "bigint",
    },
)


def build_partial_sessions(messages: DataFrame) -> DataFrame:
    """Pre-aggregate messages into one partial session per non-empty 30-minute window.

    No gap within a window can exceed the session gap. The result has at most 48 rows per day for
    each airport and feed, regardless of message volume.
    """
    return (
        messages.selectExpr(
            "*", f"{period_index('issue_time', SESSION_GAP_SECONDS)} AS slot"
        )
        .groupBy(*AIRPORT_FEED_KEY, "slot")
        .agg(
            *exprs(
                "min(issue_time) AS session_start",
                "max(issue_time) AS session_end",
                "count(issue_time) AS messages",
            )
        )
        .filter("messages > 0")
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions that overlap or are at most ``SESSION_GAP_SECONDS`` apart."""
    window = "PARTITION BY feed, airport ORDER BY session_start"
    prev_end = f"max(session_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.selectExpr(
            "*", f"{seconds_between(prev_end, 'session_start')} AS silence"
        )
        .selectExpr(
            "*",
            f"count_if(silence > {SESSION_GAP_SECONDS}) OVER ({window}) AS session_no",
        )
        .groupBy(*AIRPORT_FEED_KEY, "session_no")
        .agg(
            *exprs(
                "min(session_start) AS session_start",
                "max(session_end) AS session_end",
                "sum(messages) AS messages",
            )
        )
        .drop("session_no")
    )


class FeedSessionStream(StreamJob):
    """Maintains the session table, which is also the job's only state.

    Spark's session windows finalize a session once the watermark passes it, whereas here an
    arbitrarily late message can still merge two sessions.
    """

    feeds = MESSAGE_FEEDS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._sessions = BatchTable(
            spark, folder, SESSIONS, [*AIRPORT_FEED_KEY, "session_start"]
        )

    def changes(self, inbox: Inbox) -> DataFrame:
        return (
            inbox.feeds(*self.feeds).messages().select(*AIRPORT_FEED_KEY, "issue_time")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = self.stage(build_partial_sessions(batch_df))
        merge_bounds = partial_sessions.groupBy(*AIRPORT_FEED_KEY).agg(
            *exprs(
                f"{add_seconds('min(session_start)', -SESSION_GAP_SECONDS)} AS earliest",
                f"{add_seconds('max(session_end)', SESSION_GAP_SECONDS)} AS latest",
            )
        )
        candidate_sessions = (
            self._sessions.read(before=batch_id)
            .join(merge_bounds, AIRPORT_FEED_KEY)
            .filter("session_end >= earliest AND session_start <= latest")
            .drop("earliest", "latest")
        )
        merged_sessions = merge_sessions(
            candidate_sessions.unionByName(partial_sessions)
        )
        self._sessions.write(batch_id, merged_sessions, replacing=candidate_sessions)

    def result(self) -> DataFrame:
        return self._sessions.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingested messages, and return the final sessions for each airport and feed."""
    return backfill(FeedSessionStream(spark, work_folder(spark, "stream")), data_dir)
