"""The forecasting calendar.

A day is six 4-hour cycles. A cycle's first hour is its input hour, whose end is the anchor. Twelve
15-minute forecast buckets follow::

    bucket start   00:00 00:15 00:30 00:45 | 01:00 01:15 ... 03:45
    horizon          -4    -3    -2    -1  |   0     1   ...   11
                                           ^ anchor
"""

from __future__ import annotations

from slotcast.functions.times import (
    HOUR,
    MINUTE,
    parse_timestamp,
    period_start,
    add_seconds,
)

BUCKET_SECONDS = 15 * MINUTE
CYCLE_HOURS = 4
CYCLE_SECONDS = CYCLE_HOURS * HOUR
BUCKETS_PER_HOUR = HOUR // BUCKET_SECONDS
FORECAST_SECONDS = CYCLE_SECONDS - HOUR
HORIZONS = range(FORECAST_SECONDS // BUCKET_SECONDS)


def floor_to_bucket(time: str) -> str:
    """The start of the 15-minute bucket that holds ``time``."""
    return period_start(time, BUCKET_SECONDS)


def bucket_window(time: str) -> str:
    """The ``start`` and ``end`` of the bucket that holds ``time``, without calendar arithmetic.

    It is cheaper than ``bucket_of``, but a selection can have only one, and loses its null times.
    """
    return f"window({time}, '{BUCKET_SECONDS} seconds')"


def cycle_anchor(time: str) -> str:
    """The anchor of the cycle that holds ``time``, input hour included."""
    return add_seconds(period_start(time, CYCLE_SECONDS), HOUR)


def in_input_hour(time: str) -> str:
    """Whether ``time`` lies in hour 0, 4, 8, 12, 16 or 20."""
    return f"(hour({time}) % {CYCLE_HOURS} = 0)"


def is_input_hour_string(text: str) -> str:
    """Whether ``text`` is a valid time in an input hour.

    The hour's two digits are looked at first, which spares parsing three rows in four.
    """
    hours = ", ".join(f"'{hour:02}'" for hour in range(0, 24, CYCLE_HOURS))
    return f"(substring({text}, 12, 2) IN ({hours}) AND {parse_timestamp(text)} IS NOT NULL)"


def quarter_of_hour(time: str) -> str:
    """The quarter of the hour, 0 to 3."""
    return f"CAST(minute({time}) DIV {BUCKET_SECONDS // MINUTE} AS INT)"


def horizon_index(time: str) -> str:
    """Buckets from the anchor to ``time``: 0 to 11, or -4 to -1 in the input hour."""
    return f"((hour({time}) % {CYCLE_HOURS} - 1) * {BUCKETS_PER_HOUR} + {quarter_of_hour(time)})"


def in_forecast_window(time: str, anchor: str) -> str:
    """Whether ``time`` lies in the three hours that are forecast at ``anchor``."""
    return f"({time} >= {anchor} AND {time} < {add_seconds(anchor, FORECAST_SECONDS)})"


def rolling_window_starts(bucket_start: str) -> str:
    """An array with the starts of the four 60-minute windows that cover a bucket."""
    starts = (
        add_seconds(bucket_start, -step * BUCKET_SECONDS)
        for step in range(BUCKETS_PER_HOUR)
    )
    return f"array({', '.join(starts)})"
