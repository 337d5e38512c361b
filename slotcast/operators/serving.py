"""Point-in-time features for online serving, built from rows received before a cycle's anchor.

A row is *known* at a given time if it was received strictly earlier. An anchor becomes *due* once
a row for any airport is received at or after it. An airport is served starting from the first
anchor at which it has a known row. Buckets with no known rows have a count of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from slotcast.functions import exprs
from slotcast.functions.cycles import (
    BUCKET_SECONDS,
    CYCLE_SECONDS,
    HORIZONS,
    cycle_anchor,
    floor_to_bucket,
    is_input_hour_string,
)
from slotcast.functions.times import (
    HOUR,
    ORIGIN,
    parse_timestamp,
    period_index,
    add_seconds,
)
from slotcast.operators.counts import count_expected
from slotcast.operators.estimates import anchored_estimates
from slotcast.operators.features import assemble_features
from slotcast.operators.movements import extract_movements
from slotcast.schemas import (
    BUCKET_KEY,
    COUNTS,
    FLIGHT_KEY,
    LABEL,
    LOOKBACK_FEATURES,
    MOVEMENT_SERIES,
)

MOVEMENT_KEY = [*FLIGHT_KEY, "direction", "moved_at"]


def next_cycle_no(time_expr: str) -> str:
    """Return a SQL expression for the index of the first cycle anchored after ``time_expr``."""
    return period_index(add_seconds(time_expr, CYCLE_SECONDS - HOUR), CYCLE_SECONDS)


def anchor_of_cycle(cycle_no: str) -> str:
    """Return a SQL expression for the anchor timestamp of cycle ``cycle_no``."""
    return add_seconds(ORIGIN, f"({cycle_no}) * {CYCLE_SECONDS} + {HOUR}")


def get_received_estimates(receipts: DataFrame, in_time: bool) -> DataFrame:
    """Return anchored estimates. If ``in_time``, use only messages received before their anchor."""
    messages = receipts.filter("feed IN ('tfm', 'tbfm')").selectExpr(
        "feed",
        "airport",
        "received_at",
        "coalesce(gufi, '') AS gufi",
        f"{parse_timestamp('issued_text')} AS issue_time",
        f"{parse_timestamp('arrival_text')} AS estimate",
        f"{is_input_hour_string('issued_text')} AS issued_in_input_hour",
    )
    return anchored_estimates(
        filter_received_before_anchor(messages, "issue_time") if in_time else messages
    )


def get_received_movements(receipts: DataFrame) -> DataFrame:
    """Return each distinct movement with its earliest ``received_at``."""
    reports = receipts.filter("feed = 'runways'").selectExpr(
        "airport",
        "received_at",
        "'train' AS split",
        "coalesce(gufi, '') AS gufi",
        f"{parse_timestamp('arrival_text')} AS arrival_time",
        f"{parse_timestamp('departure_text')} AS departure_time",
    )
    movements = extract_movements(reports, "received_at").groupBy(*MOVEMENT_KEY)
    return movements.agg(*exprs("min(received_at) AS received_at"))


def filter_received_before_anchor(df: DataFrame, time_col: str) -> DataFrame:
    """Keep rows received before the anchor of the cycle that contains their ``time_col``."""
    return df.filter(f"received_at < {cycle_anchor(time_col)}")


def generate_cycle_buckets(
    airports: DataFrame, start_cycle: int, end_cycle: int
) -> DataFrame:
    """Generate each airport's forecast buckets from ``start_cycle`` to ``end_cycle`` (exclusive).

    Cycles before an airport's ``first_cycle`` are skipped.
    """
    cycles = f"sequence(greatest(first_cycle, {start_cycle}L), {end_cycle - 1}L)"
    offsets = f"sequence(0, {HORIZONS[-1] * BUCKET_SECONDS}, {BUCKET_SECONDS})"
    bucket_start = add_seconds(anchor_of_cycle("cycle_no"), "offset")
    return (
        airports.filter(f"greatest(first_cycle, {start_cycle}) < {end_cycle}")
        .selectExpr("airport", f"explode({cycles}) AS cycle_no")
        .selectExpr("*", f"explode({offsets}) AS offset")
        .selectExpr("airport", f"{bucket_start} AS bucket_start")
    )


def build_live_features(
    buckets: DataFrame, estimates: DataFrame, movements: DataFrame
) -> DataFrame:
    """Build the 22 features for ``buckets``. Only neighbour features outside the cycle are null."""
    expected_counts = buckets.join(
        count_expected(estimates), BUCKET_KEY, "left"
    ).fillna(0, list(COUNTS))
    actual_counts = (
        movements.selectExpr(
            "*", "'train' AS split", f"{floor_to_bucket('moved_at')} AS bucket_start"
        )
        .groupBy(*MOVEMENT_SERIES, "bucket_start")
        .agg(*exprs("count(*) AS movements"))
    )
    expected_counts = expected_counts.selectExpr("*", "'train' AS split")
    features = assemble_features(expected_counts, actual_counts, within_cycle=True)
    return features.fillna(0, list(LOOKBACK_FEATURES)).drop(LABEL)
