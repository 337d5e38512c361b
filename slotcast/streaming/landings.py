"""Match each landing to the TFM estimates issued in the preceding three hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions import exprs
from slotcast.functions.times import HOUR, calendar_date, add_seconds, seconds_between
from slotcast.operators.ordered import drop_consecutive_duplicates
from slotcast.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY, RUNWAYS, TFM
from slotcast.session import work_folder
from slotcast.sources.batch_tables import BatchTable, partition_by_day
from slotcast.sources.tables import Table
from slotcast.streaming.backfill import backfill
from slotcast.streaming.job import Inbox, StreamJob, write_batch

LOOKBACK = 3 * HOUR

FLIGHT_DAY_KEY = [*FLIGHT_SORT_KEY, "day"]
LANDING_KEY = [*FLIGHT_KEY, "landed_at"]
# Within the same second, lookback boundaries sort first, then messages by descending estimate.
TIMELINE_ORDER = "moment, estimate DESC NULLS FIRST, opens"
FLIGHT_EVENTS = Table(
    "flight_events",
    {
        **dict.fromkeys(FLIGHT_KEY, "string"),
        "event_time": "timestamp_ntz",
        "estimate": "timestamp_ntz",
    },
)
LANDING_ERRORS = Table(
    "landing_errors",
    {
        **dict.fromkeys(FLIGHT_KEY, "string"),
        "landed_at": "timestamp_ntz",
        "n_matches": "bigint",
        "first_estimate": "timestamp_ntz",
        "last_estimate": "timestamp_ntz",
        "error_seconds": "bigint",
    },
)


def flight_events(df: DataFrame) -> DataFrame:
    """Return estimate messages and landings (null ``estimate``) for flights that have a GUFI."""
    return (
        df.filter("gufi != '' AND arrival_time IS NOT NULL")
        .selectExpr(
            *FLIGHT_KEY,
            f"if(feed = '{RUNWAYS.name}', arrival_time, issue_time) AS event_time",
            f"if(feed = '{RUNWAYS.name}', NULL, arrival_time) AS estimate",
        )
        .filter("event_time IS NOT NULL")
    )


def assign_events_to_days(events_df: DataFrame) -> DataFrame:
    """Explode events into per-``day`` markers for messages and lookback window boundaries.

    All markers that a landing needs are assigned to its day, so messages from the last three
    hours of a day are duplicated into the next day. ``opens`` is null for messages.
    """
    event_day = calendar_date("event_time")
    lookahead_day = calendar_date(add_seconds("event_time", LOOKBACK))

    def build_marker(
        day: str, timestamp: str, is_window_start: str = "boolean(NULL)"
    ) -> str:
        return (
            f"struct({day} AS day, {timestamp} AS moment, {is_window_start} AS opens)"
        )

    markers_expr = f"""if(estimate IS NULL,
                   array({build_marker(event_day, add_seconds("event_time", -LOOKBACK), "true")},
                         {build_marker(event_day, "event_time", "false")}),
                   if({event_day} = {lookahead_day},
                      array({build_marker(event_day, "event_time")}),
                      array({build_marker(event_day, "event_time")}, {build_marker(lookahead_day, "event_time")})))"""
    return events_df.selectExpr(*FLIGHT_KEY, "estimate", f"inline({markers_expr})")


def build_timeline(markers_df: DataFrame) -> DataFrame:
    """Deduplicate markers per flight and day, reusing the sort that matching already requires."""
    return drop_consecutive_duplicates(
        markers_df, FLIGHT_DAY_KEY, TIMELINE_ORDER, ["moment", "estimate", "opens"]
    )


def match_landings(timeline_df: DataFrame) -> DataFrame:
    """Return the matching message count and the first and last estimate per distinct landing.

    Avoids joining landings to messages, which would grow quadratically for a stuck flight. The
    match count is the difference in a running count between the two lookback window boundaries.
    """
    window_spec = f"PARTITION BY {', '.join(FLIGHT_DAY_KEY)} ORDER BY {TIMELINE_ORDER}"
    is_superseded = (
        f"lag(if(estimate IS NULL, NULL, moment)) OVER ({window_spec}) = moment"
    )
    ranked_df = timeline_df.selectExpr(
        "*", f"if({is_superseded}, NULL, estimate) AS best_of_second"
    )
    windowed_df = ranked_df.selectExpr(
        "*",
        f"count(estimate) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS n_before",
        f"lead(estimate) IGNORE NULLS OVER ({window_spec}) AS upcoming",
        f"lag(best_of_second) IGNORE NULLS OVER ({window_spec}) AS latest",
    )
    boundaries_df = windowed_df.filter("opens IS NOT NULL").selectExpr(
        *FLIGHT_KEY,
        "day",
        f"if(opens, {add_seconds('moment', LOOKBACK)}, moment) AS landed_at",
        "if(opens, -n_before, n_before) AS n",
        "if(opens, upcoming, NULL) AS first_estimate",
        "if(opens, NULL, latest) AS last_estimate",
    )
    return (
        boundaries_df.groupBy(*LANDING_KEY, "day")
        .agg(
            *exprs(
                "sum(n) AS n_matches",
                "if(sum(n) > 0, max(first_estimate), NULL) AS first_estimate",
                "if(sum(n) > 0, max(last_estimate), NULL) AS last_estimate",
            )
        )
        .selectExpr(
            "* EXCEPT (day)",
            f"{seconds_between('landed_at', 'last_estimate')} AS error_seconds",
        )
    )


class LandingErrorStream(StreamJob):
    """Appends all events to a log and recomputes landings for each flight and day a batch affects.

    A message that arrives after its landing was reported therefore corrects the stored row.
    """

    feeds = (TFM, RUNWAYS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._events = BatchTable(
            spark, folder, FLIGHT_EVENTS, section=partition_by_day("event_time")
        )
        self._errors = BatchTable(
            spark, folder, LANDING_ERRORS, LANDING_KEY, partition_by_day("landed_at")
        )

    def changes(self, inbox: Inbox) -> DataFrame:
        return flight_events(inbox.feeds(*self.feeds).rows())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = write_batch(self._events, batch_df, batch_id)
        affected_keys_df = (
            assign_events_to_days(changes_df).select(*FLIGHT_DAY_KEY).distinct()
        )
        day_partitions = [
            day + offset
            for day in self._events.touched(batch_id)
            for offset in (-1, 0, 1)
        ]
        events_df = self._events.read(sections=day_partitions)
        # Use a shuffle hash join, because a sort-merge join would sort the events a second time.
        markers_df = assign_events_to_days(events_df).join(
            affected_keys_df.hint("shuffle_hash"), FLIGHT_DAY_KEY, "semi"
        )
        self._errors.write(batch_id, match_landings(build_timeline(markers_df)))

    def result(self) -> DataFrame:
        return self._errors.read()


def stream_landing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed TFM messages and runway reports and return each landing with its matches."""
    return backfill(LandingErrorStream(spark, work_folder(spark, "stream")), data_dir)
