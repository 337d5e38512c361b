"""Measure potential leakage of future information into the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.functions.cycles import (
    cycle_anchor,
    floor_to_bucket,
    horizon_index,
    in_input_hour,
)
from slotcast.functions.times import HOUR, parse_timestamp, seconds_between
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.landing import parse_file_paths, landed_rows
from slotcast.operators.requests import parse_requests
from slotcast.schemas import BUCKET_KEY, RUNWAYS
from slotcast.session import materialize
from slotcast.sources.archives import list_members
from slotcast.sources.csv_files import read_lines
from slotcast.sources.feeds import ROW_TIME


def count_flights_by_timeliness(estimates: DataFrame) -> DataFrame:
    """Count expected flights per airport, source and horizon by when their message was issued.

    A message is ``leaked`` if issued at or after the bucket's anchor, ``timely`` if issued in the
    input hour, and ``stale`` if issued earlier.
    """
    forecast_estimates = estimates.selectExpr(
        "airport",
        """stack(3, 'tfm', tfm_arrival, tfm_timestamp,
                    'tbfm', tbfm_arrival, tbfm_timestamp,
                    'combined', combined_tbfm_tfm, coalesce(tbfm_timestamp, tfm_timestamp))
           AS (source, estimate, issue_time)""",
    ).filter(f"NOT {in_input_hour('estimate')}")
    return (
        forecast_estimates.selectExpr(
            "*",
            f"{horizon_index('estimate')} AS horizon",
            f"{seconds_between('issue_time', cycle_anchor('estimate'))} AS age_at_anchor",
        )
        .groupBy("airport", "source", "horizon")
        .agg(
            *exprs(
                "count(*) AS flights",
                "count_if(age_at_anchor <= 0) AS leaked",
                f"count_if(age_at_anchor > 0 AND age_at_anchor <= {HOUR}) AS timely",
                f"count_if(age_at_anchor > {HOUR}) AS stale",
            )
        )
        .selectExpr("*", "leaked / flights AS leaked_share")
    )


def find_split_overlap(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Count train rows whose event time falls in each requested cycle, per feed and airport."""
    # Safe to broadcast: request IDs only cover the years 2000 to 2099, fewer than 220,000 cycles.
    test_cycles = F.broadcast(
        parse_requests(requests)
        .selectExpr(f"{cycle_anchor('bucket_start')} AS anchor")
        .distinct()
    )
    per_cycle = (
        rows.filter("split = 'train'")
        .selectExpr("feed", "airport", "file_date", f"{ROW_TIME} AS row_time")
        .selectExpr("*", f"{cycle_anchor('row_time')} AS anchor")
        .groupBy("feed", "airport", "anchor")
        .agg(
            *exprs(
                "count_if(row_time < anchor) AS input_hour_rows",
                "count_if(row_time >= anchor) AS forecast_hour_rows",
                "min(file_date) AS first_file_date",
            )
        )
    )
    return per_cycle.join(test_cycles, "anchor").select(per_cycle.columns)


def count_range_file_leaks(archives: DataFrame, requests: DataFrame) -> DataFrame:
    """Count total arrivals and arrivals in requested buckets per date-range runway file.

    For a corrupt file, all readable records are counted.
    """
    file_cols = ["archive_path", "member_no", "file_path", "airport"]
    members = parse_file_paths(list_members(archives)).filter(
        f"file_type = 'date_range' AND feed = '{RUNWAYS.name}'"
    )
    # Materialize so Spark knows the list's size and can join it without shuffling the archives.
    members = materialize(members.select(*file_cols, "feed"))
    members_by_archive = members.groupBy("archive_path").agg(
        F.expr("collect_list(member_no) AS members")
    )
    lines = read_lines(archives.join(members_by_archive, "archive_path"))
    lines = materialize(
        join_lookup_table(lines, members, ["archive_path", "member_no"], "inner")
    )
    requested = (
        parse_requests(requests).selectExpr(*BUCKET_KEY, "true AS requested").distinct()
    )
    per_bucket = (
        landed_rows(lines, RUNWAYS)
        .selectExpr(
            *file_cols, "gufi", f"{parse_timestamp(RUNWAYS.arrival)} AS landed_at"
        )
        .filter("landed_at IS NOT NULL")
        .distinct()
        .selectExpr(*file_cols, f"{floor_to_bucket('landed_at')} AS bucket_start")
        .groupBy(*file_cols, "bucket_start")
        .count()
    )
    flagged_buckets = join_lookup_table(per_bucket, requested, BUCKET_KEY, "left")
    return (
        lines.select(*file_cols, "record_no")
        .unionByName(flagged_buckets, allowMissingColumns=True)
        .groupBy(*file_cols)
        .agg(
            *exprs(
                "max(record_no) AS n_records",
                "sum(coalesce(count, 0)) AS arrivals",
                "sum(if(requested, count, 0)) AS leaked_arrivals",
                "count(requested) AS leaked_buckets",
            )
        )
        .drop("member_no")
    )


def future_message_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many counted flights rely on a message issued at or after the forecast anchor."""
    return count_flights_by_timeliness(Dataset(spark, data_dir).estimates())


def train_rows_in_test_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the training data overlaps the test period."""
    data = Dataset(spark, data_dir)
    return find_split_overlap(data.feeds().rows(), data.requests())


def date_range_file_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requested labels the excluded date-range runway files would leak."""
    data = Dataset(spark, data_dir)
    return count_range_file_leaks(data.archives(), data.requests())
