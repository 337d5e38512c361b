"""Parsing and arithmetic for timezone-naive timestamps.

``to_timestamp``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps in a daylight saving gap. These functions use interval arithmetic to avoid that.
"""

from __future__ import annotations

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"

# Midnight on the earliest valid date, so offsets from it are never negative.
ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_timestamp(text: str) -> str:
    """Parse ``text`` strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if it is invalid."""
    return rf"if({text} RLIKE r'\A{TIME_PATTERN}\z', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def is_malformed_timestamp(text: str) -> str:
    """Check whether ``text`` is non-empty but not a valid timestamp."""
    return f"(coalesce({text}, '') != '' AND {parse_timestamp(text)} IS NULL)"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"CAST(({end}) - ({start}) AS BIGINT)"


def add_seconds(ts: str, seconds: str | int) -> str:
    """Add a number of seconds to ``ts``."""
    return f"({ts} + INTERVAL '1' SECOND * ({seconds}))"


def period_index(ts: str, period_seconds: int) -> str:
    """Return the index of the fixed-length period containing ``ts``, counted from ``ORIGIN``."""
    return f"({seconds_between(ORIGIN, ts)} DIV {period_seconds})"


def period_start(ts: str, period_seconds: int) -> str:
    """Round ``ts`` down to a multiple of ``period_seconds``."""
    return add_seconds(ORIGIN, f"{period_index(ts, period_seconds)} * {period_seconds}")


def calendar_date(ts: str) -> str:
    """Return the calendar date of ``ts``."""
    return f"CAST({ts} AS DATE)"
