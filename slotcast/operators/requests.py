"""Parse and validate template requests, each of which identifies an airport and a bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.cycles import floor_to_bucket, in_input_hour
from slotcast.functions.request_ids import (
    request_airport,
    request_base_time,
    request_bucket,
)
from slotcast.operators.joins import join_lookup_table
from slotcast.schemas import BUCKET_KEY

IS_ON_GRID = f"bucket_start = {floor_to_bucket('bucket_start')}"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each ID into ``base_time``, ``airport`` and ``bucket_start`` (all null if invalid)."""
    return requests.selectExpr(
        "*", f"{request_base_time('request_id')} AS base_time"
    ).selectExpr(
        "*",
        f"{request_airport('request_id', 'base_time')} AS airport",
        f"{request_bucket('request_id', 'base_time')} AS bucket_start",
    )


def get_requested_buckets(requests: DataFrame) -> DataFrame:
    """Return the distinct buckets requested across all airports.

    IDs only encode the years 2000 to 2099, so the result has at most 3.6 million 8-byte rows
    regardless of the template's size.
    """
    return parse_requests(requests).select("bucket_start").filter(IS_ON_GRID).distinct()


def validate_requests(requests: DataFrame) -> DataFrame:
    """Assign each request a status: invalid, repeat, off_grid, input_hour or ok."""
    parsed = parse_requests(requests)
    first_occurrences = parsed.groupBy(*BUCKET_KEY).agg(
        F.expr("min(row_no) AS first_row_no")
    )
    return join_lookup_table(parsed, first_occurrences, BUCKET_KEY, "left").selectExpr(
        "row_no",
        "airport",
        "base_time",
        "bucket_start",
        f"""CASE WHEN base_time IS NULL THEN 'invalid'
                 WHEN first_row_no < row_no THEN 'repeat'
                 WHEN NOT {IS_ON_GRID} THEN 'off_grid'
                 WHEN {in_input_hour("bucket_start")} THEN 'input_hour'
                 ELSE 'ok' END AS status""",
    )


def find_unmatched(requests: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return requests with no matching airport and bucket in ``buckets``, each with a reason."""
    airports = buckets.selectExpr("airport", "true AS known").distinct()
    unmatched = join_lookup_table(
        parse_requests(requests), buckets.select(*BUCKET_KEY), BUCKET_KEY, "anti"
    )
    return join_lookup_table(unmatched, airports, ["airport"], "left").selectExpr(
        "row_no",
        "request_id",
        *BUCKET_KEY,
        """CASE WHEN base_time IS NULL THEN 'invalid_id'
                WHEN known IS NULL THEN 'unknown_airport'
                ELSE 'no_bucket' END AS reason""",
    )
