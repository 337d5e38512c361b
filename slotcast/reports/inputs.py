"""Validation of delivered files and forecast requests before downstream processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.operators.deliveries import delivered_lines, get_latest_versions
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.landing import STANDARD_HEADER, classify_archive_members
from slotcast.operators.requests import find_unmatched, validate_requests
from slotcast.schemas import BUCKET_KEY
from slotcast.session import materialize
from slotcast.sources.archives import list_members


def build_archive_inventory(archives: DataFrame) -> DataFrame:
    """List every archive member and unreadable archive with its ingestion status."""
    file_cols = ["archive_path", "split", "file_path"]
    return classify_archive_members(list_members(archives)).select(
        *file_cols, "size_bytes", "verdict", "feed", "airport", "file_date"
    )


def check_daily_files(deliveries: DataFrame) -> DataFrame:
    """Validate each delivered daily file's header and count short, long and duplicate records."""
    header_status = f"""CASE WHEN header IS NULL THEN 'empty'
                             WHEN header = {STANDARD_HEADER} THEN 'ok'
                             WHEN size(array_except({STANDARD_HEADER}, header)) > 0
                                  THEN 'missing_columns'
                             WHEN size(header) > size({STANDARD_HEADER}) THEN 'extra_columns'
                             ELSE 'reordered' END"""
    file_cols = [
        "delivery_id",
        "file_path",
        "feed",
        "airport",
        "file_date",
        "header_status",
    ]
    count_exprs = {
        "n_records": "if(cells IS NOT NULL, count, 0)",
        "short_records": "if(array_size(cells) < width, count, 0)",
        "long_records": "if(array_size(cells) > width, count, 0)",
        "repeated_records": "count - 1",
    }
    file_stats = (
        delivered_lines(deliveries)
        .filter("file_date IS NOT NULL")
        .selectExpr(
            "*", f"{header_status} AS header_status", "array_size(header) AS width"
        )
        .groupBy(*file_cols, "width", "cells")
        .count()
        .groupBy(*file_cols)
        .agg(*exprs(*(f"sum({expr}) AS {name}" for name, expr in count_exprs.items())))
    )
    latest_versions = get_latest_versions(deliveries).withColumnRenamed(
        "delivery_id", "newest_id"
    )
    return join_lookup_table(
        file_stats, latest_versions, ["file_path"], "inner"
    ).selectExpr(
        "delivery_id",
        "feed",
        "airport",
        "file_date",
        "delivery_id < newest_id AS superseded",
        "header_status",
        *count_exprs,
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contents of each archive and why each file is ingested or skipped."""
    return build_archive_inventory(Dataset(spark, data_dir).archives())


def daily_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header status and record statistics of every delivered daily file."""
    return check_daily_files(Dataset(spark, data_dir).deliveries())


def request_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's airport, bucket and validation status."""
    return validate_requests(Dataset(spark, data_dir).requests())


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests with no matching forecast bucket, along with the reason."""
    data = Dataset(spark, data_dir)
    return find_unmatched(
        data.requests(), materialize(data.forecast_counts().select(*BUCKET_KEY))
    )
