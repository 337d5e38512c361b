"""Select files and records for the landing tables and map CSV fields to columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from slotcast.functions.file_names import (
    archive_airport,
    file_airport,
    file_day,
    file_feed,
    file_type,
)
from slotcast.schemas import FEEDS, ISSUE_TIME_HEADER, RUNWAYS, Feed
from slotcast.sources.csv_files import IS_RECORD

# Missing-value markers used in the source exports. A marker must match the entire cell.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _to_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


ALL_FEEDS = f"array({_to_sql_literals(feed.name for feed in FEEDS)})"
STANDARD_HEADER = (
    "CASE feed "
    + " ".join(
        f"WHEN '{feed.name}' THEN array({_to_sql_literals(feed.header)})"
        for feed in FEEDS
    )
    + " END"
)
IS_OVERLONG = f"({IS_RECORD} AND size(cells) > size(header))"
IS_VALID_RECORD = f"({IS_RECORD} AND size(cells) <= size(header))"


def parse_file_paths(files: DataFrame) -> DataFrame:
    """Derive ``file_type``, ``feed``, ``airport`` and ``file_date`` from ``file_path``."""
    return files.selectExpr("*", f"{file_type('file_path')} AS file_type").selectExpr(
        "*",
        f"if(file_type = 'other', NULL, {file_feed('file_path')}) AS feed",
        f"if(file_type = 'other', NULL, {file_airport('file_path')}) AS airport",
        f"if(file_type = 'daily', {file_day('file_path')}, NULL) AS file_date",
    )


def filter_daily_files(files: DataFrame) -> DataFrame:
    """Return daily files with metadata parsed from their names, excluding date-range files."""
    return parse_file_paths(files).filter("file_type = 'daily'").drop("file_type")


def classify_archive_members(members: DataFrame) -> DataFrame:
    """Add path metadata and a ``verdict`` to archive members: ``selected`` or a skip reason."""
    verdict = f"""CASE WHEN file_path IS NULL THEN 'unreadable'
                       WHEN file_type != 'daily' THEN file_type
                       WHEN split = 'train' AND airport != {archive_airport("archive_path")}
                            THEN 'wrong_airport'
                       ELSE 'selected' END"""
    return (
        parse_file_paths(members)
        .selectExpr("*", f"{verdict} AS verdict")
        .drop("file_type")
    )


def deselect_superseded_members(classified_members: DataFrame) -> DataFrame:
    """Mark selected members as ``replaced`` if the same path appears later in their archive."""
    last_member_no = "max(member_no) OVER (PARTITION BY split, archive_path, file_path)"
    verdict = f"if(verdict = 'selected' AND member_no < {last_member_no}, 'replaced', verdict)"
    return classified_members.selectExpr("* EXCEPT (verdict)", f"{verdict} AS verdict")


def filter_selected_members(classified_members: DataFrame) -> DataFrame:
    """Return the archive members selected for ingestion."""
    return classified_members.filter("verdict = 'selected'").drop("verdict")


def validate_files(chunks: DataFrame) -> DataFrame:
    """Add a ``problem`` column to each chunk with its file's rejection reason, or null if valid.

    One corrupt chunk invalidates the whole file. For each split, airport and feed, the first
    intact file with a header defines the expected header.
    """
    window_spec = "PARTITION BY split, airport, feed ORDER BY file_path, archive_path"
    is_corrupt = (
        f"any(damaged) OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    )
    expected_header = (
        f"first(if(damaged, NULL, header)) IGNORE NULLS OVER ({window_spec})"
    )
    return chunks.selectExpr(
        "* EXCEPT (damaged)", f"{is_corrupt} AS damaged"
    ).selectExpr(
        "*",
        f"""CASE WHEN damaged THEN 'damaged_file'
                 WHEN header IS NULL THEN 'no_header'
                 WHEN header != {expected_header} THEN 'other_header' END AS problem""",
    )


def blank_if_missing(cell: str) -> str:
    """Return a SQL expression that replaces nulls and missing-value markers with ``''``."""
    return f"if({cell} IS NULL OR {cell} IN ({_to_sql_literals(MISSING_MARKERS)}), '', {cell})"


def _extra_columns(feed: Feed) -> str:
    """Build a SQL map of non-standard columns, suffixing duplicate names with their position."""
    unique_name = (
        "if(array_position(header, name) = i + 1, name, concat(name, '#', i + 1))"
    )
    entry = (
        f"struct({unique_name} AS name, {blank_if_missing('get(cells, i)')} AS cell)"
    )
    extras = f"""filter(transform(header, (name, i) -> {entry}),
                        entry -> entry.name NOT IN ({_to_sql_literals(feed.header)}))"""
    return f"if(header = array({_to_sql_literals(feed.header)}), NULL, map_from_entries({extras}))"


def landed_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Map the feed's records to its string columns and ``extra_columns``.

    Records with more cells than the header are dropped. Columns are resolved against each file's
    own header. Absent cells and missing-value markers become ``''``; a column is null only if it
    is not in the file's header.
    """
    header_names = feed.header_names
    extracted = lines.filter(f"feed = '{feed.name}' AND {IS_VALID_RECORD}").selectExpr(
        "*",
        *(
            f"get(cells, int(array_position(header, '{name}')) - 1) AS {column}"
            for column, name in header_names.items()
        ),
    )
    return extracted.selectExpr(
        *lines.drop("header", "cells", "damaged", "n_fitting").columns,
        *(
            f"if(array_contains(header, '{name}'), {blank_if_missing(column)}, NULL) AS {column}"
            for column, name in header_names.items()
        ),
        f"{_extra_columns(feed)} AS extra_columns",
    )


def common_text_columns(feed: Feed, extras_col: str | None = None) -> list[str]:
    """Return select expressions that project a feed's landed rows onto a common string schema.

    Columns outside the feed's standard header are read from the ``extras_col`` map, if given.
    """

    def get_extra_column(name: str) -> str:
        return f"{extras_col}['{name}']" if extras_col else "string(NULL)"

    return [
        "gufi",
        f"{feed.issued or get_extra_column(ISSUE_TIME_HEADER)} AS issued_text",
        f"{feed.arrival} AS arrival_text",
        f"{feed.departure or get_extra_column(RUNWAYS.departure)} AS departure_text",
    ]
