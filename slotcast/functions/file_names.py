"""Extract metadata from the names of delivered files and archives.

A daily file is named ``AIRPORT_yyyy-MM-dd.KIND_data_set.csv``. A date-range file has two dates and
covers test days, so the two must be strictly distinguished to avoid leaking labels into training.
"""

from __future__ import annotations

from slotcast.functions.times import DATE_PATTERN
from slotcast.schemas import FEEDS

_FILE_KINDS_PATTERN = "|".join(feed.file_kind for feed in FEEDS)
FILE_PATTERN = rf"r'(?:\A|/)([A-Z]{{4}})_({DATE_PATTERN})(?:_({DATE_PATTERN}))?\.({_FILE_KINDS_PATTERN})_data_set\.csv\z'"
_AIRPORT, _FIRST_DATE, _LAST_DATE, _KIND = range(1, 5)


def _extract_group(path: str, group: int) -> str:
    return f"regexp_extract({path}, {FILE_PATTERN}, {group})"


def _extract_date(path: str, group: int) -> str:
    return f"try_cast({_extract_group(path, group)} AS DATE)"


def file_type(path: str) -> str:
    """Classify a file as ``'daily'``, ``'date_range'`` or ``'other'`` by its full base name."""
    return f"""CASE WHEN {_extract_date(path, _FIRST_DATE)} IS NULL THEN 'other'
                    WHEN {_extract_group(path, _LAST_DATE)} = '' THEN 'daily'
                    WHEN {_extract_date(path, _LAST_DATE)} IS NULL THEN 'other'
                    ELSE 'date_range' END"""


def file_airport(path: str) -> str:
    """Extract the airport from a daily or date-range file name."""
    return _extract_group(path, _AIRPORT)


def file_day(path: str) -> str:
    """Extract the date from a daily file name, or the start date from a date-range file name."""
    return _extract_date(path, _FIRST_DATE)


def file_last_day(path: str) -> str:
    """Extract the end date from a date-range file name."""
    return _extract_date(path, _LAST_DATE)


def file_feed(path: str) -> str:
    """Return the feed name for a daily or date-range file."""
    when_clauses = " ".join(
        f"WHEN '{feed.file_kind}' THEN '{feed.name}'" for feed in FEEDS
    )
    return f"CASE {_extract_group(path, _KIND)} {when_clauses} END"


def archive_airport(path: str) -> str:
    """Extract a train archive's airport: the text after the last ``_``, without ``.zip``."""
    return rf"regexp_replace(substring_index({path}, '_', -1), r'\.zip\z', '')"
