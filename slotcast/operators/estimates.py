"""Aggregate the two feeds of arrival estimate updates to one row per flight.

Both feeds share one aggregation, which avoids a join, and partial aggregation reduces each flight's
messages to one row per task before the shuffle. The aggregation is associative and idempotent, so
it runs unchanged on streams and can merge stored results with new messages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from slotcast.functions import exprs
from slotcast.functions.cycles import cycle_anchor, in_forecast_window
from slotcast.functions.times import ORIGIN, seconds_between
from slotcast.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY, SOURCES

ANCHORED_FLIGHT_KEY = [*FLIGHT_KEY, "anchor"]
# Exclusive upper bound on the length of the valid timestamp range, in seconds.
SECONDS_LIMIT = 10**12


def latest_message_expr(condition: str) -> str:
    """Build a SQL aggregate for the latest ``(issue_time, estimate)`` matching ``condition``.

    The latest message is selected even if its estimate is null. Ties are broken by the greatest
    estimate, with null lowest. Both timestamps are packed into one numeric sort key so that Spark
    can use hash aggregation; ordering by a struct would force sort-based aggregation.
    """
    issue_time, estimate = (
        seconds_between(ORIGIN, column) for column in ("issue_time", "estimate")
    )
    sort_key = f"CAST({issue_time} AS DECIMAL(12)) * {SECONDS_LIMIT}BD + nvl({estimate} + 1, 0)"
    issue_time = f"max(issue_time) FILTER (WHERE {condition})"
    estimate = f"max_by(estimate, {sort_key}) FILTER (WHERE {condition})"
    return f"if({issue_time} IS NULL, NULL, struct({issue_time} AS issue_time, {estimate} AS estimate))"


def reconcile_feeds(
    messages: DataFrame,
    per: Sequence[str] = (),
    fallback_on_blank: bool = False,
    counted: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each feed's latest message and the combined estimate, grouped by flight and ``per``.

    tbfm is more accurate, so it takes precedence whenever it has a message, even with a null
    estimate. With ``fallback_on_blank``, a null tbfm estimate falls back to tfm. ``counted`` maps
    extra column names to conditions; each column counts the group's matching messages.
    """
    counted = counted or {}
    use_tbfm = "tbfm.estimate IS NOT NULL" if fallback_on_blank else "tbfm IS NOT NULL"
    latest = messages.groupBy(*FLIGHT_SORT_KEY, *per).agg(
        *exprs(
            latest_message_expr("feed = 'tfm'") + " AS tfm",
            latest_message_expr("feed = 'tbfm'") + " AS tbfm",
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in counted.items()
            ),
        )
    )
    return latest.selectExpr(
        *FLIGHT_KEY,
        *per,
        "tfm.estimate AS tfm_arrival",
        "tfm.issue_time AS tfm_timestamp",
        "tbfm.estimate AS tbfm_arrival",
        "tbfm.issue_time AS tbfm_timestamp",
        f"if({use_tbfm}, tbfm.estimate, tfm.estimate) AS combined_tbfm_tfm",
        *counted,
    )


def filter_input_hour_messages(messages: DataFrame) -> DataFrame:
    """Keep the messages issued in an input hour, the only ones a forecast may use."""
    return messages.filter("issued_in_input_hour")


def latest_estimates(messages: DataFrame, fallback_on_blank: bool = False) -> DataFrame:
    """Return each flight's latest input-hour estimates across its full history."""
    return reconcile_feeds(
        filter_input_hour_messages(messages), fallback_on_blank=fallback_on_blank
    )


def anchored_estimates(
    messages: DataFrame, fallback_on_blank: bool = False
) -> DataFrame:
    """Return point-in-time estimates per flight and anchor, with no carry-over between cycles."""
    anchored = filter_input_hour_messages(messages).selectExpr(
        "*", f"{cycle_anchor('issue_time')} AS anchor"
    )
    return reconcile_feeds(anchored, ["anchor"], fallback_on_blank)


def nullify_out_of_cycle_estimates(estimates: DataFrame) -> DataFrame:
    """Set anchored estimates to null if they fall outside their cycle's forecast window."""
    return estimates.selectExpr(
        *ANCHORED_FLIGHT_KEY,
        *(
            f"if({in_forecast_window(column, 'anchor')}, {column}, NULL) AS {column}"
            for column in SOURCES.values()
        ),
    )


def estimates_to_messages(estimates: DataFrame) -> DataFrame:
    """Unpivot ``estimates`` back into messages so that they can be merged with newer ones."""
    return estimates.selectExpr(
        *FLIGHT_KEY,
        """stack(2, 'tfm', tfm_timestamp, tfm_arrival, 'tbfm', tbfm_timestamp, tbfm_arrival)
           AS (feed, issue_time, estimate)""",
    ).filter("issue_time IS NOT NULL")
