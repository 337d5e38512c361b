"""Ingest daily files that arrive incrementally and may be redelivered in a newer version."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.operators.joins import join_lookup_table
from slotcast.operators.landing import (
    IS_OVERLONG,
    STANDARD_HEADER,
    parse_file_paths,
    landed_rows,
)
from slotcast.schemas import Feed
from slotcast.session import materialize
from slotcast.sources.csv_files import IS_FILE_SUMMARY, read_lines
from slotcast.sources.tables import Table

DAY_KEY = ["split", "airport", "file_date"]
HAS_VALID_HEADER = f"coalesce(header = {STANDARD_HEADER}, false)"

REJECTED_DELIVERIES = Table(
    "rejected_deliveries",
    {
        "delivery_id": "bigint",
        "file_path": "string",
        "problem": "string",
        "record_no": "bigint",
        "header": "array<string>",
        "cells": "array<string>",
    },
)


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the highest ``delivery_id`` for each ``file_path``."""
    return deliveries.groupBy("file_path").agg(
        F.expr("max(delivery_id) AS delivery_id")
    )


def filter_by_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keep the rows whose ``delivery_id`` appears in ``deliveries``."""
    return rows.join(deliveries.select("delivery_id"), "delivery_id", "semi")


def delivered_lines(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into lines. Only daily files are read; others have a null ``file_date``."""
    content_expr = "CAST(if(file_type = 'daily', csv_text, '') AS BINARY) AS content"
    files = parse_file_paths(deliveries)
    return read_lines(
        files.selectExpr("delivery_id", "file_path", "feed", *DAY_KEY, content_expr)
    )


def get_valid_files(lines: DataFrame) -> DataFrame:
    """Return one row per delivery whose header exactly matches its feed's standard header."""
    valid_files = lines.filter(f"{IS_FILE_SUMMARY} AND {HAS_VALID_HEADER}")
    return valid_files.selectExpr("delivery_id", "file_path", "feed", *DAY_KEY)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected files and records, with the rejection reason in ``problem``."""
    reason_expr = f"""CASE WHEN file_date IS NULL THEN 'not_a_daily_file'
                       WHEN header IS NULL THEN 'no_header'
                       WHEN {IS_FILE_SUMMARY} THEN 'other_header'
                       ELSE 'overlong_record' END"""
    rejected = lines.filter(f"if({HAS_VALID_HEADER}, {IS_OVERLONG}, {IS_FILE_SUMMARY})")
    return rejected.selectExpr("*", f"{reason_expr} AS problem")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Deduplicate the valid ``files``, keeping the latest version of each path."""
    latest_expr = "max_by(struct(delivery_id, feed, split, airport, file_date), delivery_id) AS newest"
    return (
        files.groupBy("file_path")
        .agg(F.expr(latest_expr))
        .select("file_path", "newest.*")
    )


def overwrite_days(
    existing: DataFrame, updates: DataFrame, files: DataFrame, feed: Feed
) -> DataFrame:
    """Overwrite each day covered by ``files`` with their ``updates``, even if there are none."""
    delivered_days = files.filter(f"feed = '{feed.name}'").selectExpr(*DAY_KEY)
    unchanged = join_lookup_table(existing, delivered_days, DAY_KEY, "anti")
    return (
        filter_by_deliveries(updates, files)
        .selectExpr(*feed.columns)
        .unionByName(unchanged)
    )


def merge_deliveries(
    landed_feeds: Mapping[Feed, DataFrame], deliveries: DataFrame
) -> dict[Feed, DataFrame]:
    """Return ``landed_feeds`` with all delivered days overwritten, without a persistent store.

    The lines and the file list are materialized, so Spark knows the list's size before joining it
    to a feed and can avoid shuffling the feed when the list is small. Only files with the standard
    header are valid, so other files and the ``header`` column are dropped before materializing.
    """
    valid_lines = delivered_lines(deliveries).filter(HAS_VALID_HEADER)
    materialized = materialize(
        valid_lines.drop("header", "member_no", "damaged", "n_fitting"), ["feed"]
    )
    lines = materialized.selectExpr("*", f"{STANDARD_HEADER} AS header")
    files = materialize(get_latest_files(get_valid_files(lines)))
    return {
        feed: overwrite_days(existing, landed_rows(lines, feed), files, feed)
        for feed, existing in landed_feeds.items()
    }
