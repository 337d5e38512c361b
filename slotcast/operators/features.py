"""Build the 22 features and the label for every forecast bucket.

The inputs are per-bucket counts, so each airport has 72 rows a day regardless of traffic.
Windows are partitioned by time block, so a series of any length is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from slotcast.config import DEFAULT_FEATURE_OPTIONS, FeatureOptions
from slotcast.functions import exprs
from slotcast.functions.cycles import (
    BUCKET_SECONDS,
    BUCKETS_PER_HOUR,
    HORIZONS,
    cycle_anchor,
    horizon_index,
)
from slotcast.functions.times import add_seconds
from slotcast.functions.values import sum_non_null
from slotcast.operators.counts import (
    select_estimates,
    count_expected,
    build_forecast_grid,
)
from slotcast.operators.movements import count_occupied_buckets
from slotcast.operators.ordered import BlockedWindow, following, previous_non_null
from slotcast.operators.series import SERIES_BLOCK
from slotcast.schemas import COUNTS, FEATURE_COLUMNS, LABEL, LOOKBACK_SLOTS

CYCLE_KEY = ["airport", "split", "anchor"]

# (column name, direction, horizon) for each lookback feature.
_SLOTS = [
    (slot, direction, horizon)
    for direction, slots in LOOKBACK_SLOTS.items()
    for horizon, slot in enumerate(slots, start=-BUCKETS_PER_HOUR)
]

# Key, data split and label columns. All other columns are treated as features.
NON_FEATURE_COLUMNS = frozenset(
    {"airport", "bucket_start", "split", "week_no", "fold", LABEL}
)


def feature_names(columns: Iterable[str]) -> list[str]:
    """Return the feature columns in ``columns``, preserving their order."""
    return [column for column in columns if column not in NON_FEATURE_COLUMNS]


def add_cycle(buckets: DataFrame) -> DataFrame:
    """Add each bucket's ``anchor`` and ``horizon``."""
    return buckets.selectExpr(
        "*",
        f"{cycle_anchor('bucket_start')} AS anchor",
        f"{horizon_index('bucket_start')} AS horizon",
    )


def add_calendar(buckets: DataFrame) -> DataFrame:
    """Add the cycle columns, the weekday (Monday is 0) and the anchor's hour."""
    return add_cycle(buckets).selectExpr(
        "*", "weekday(bucket_start) AS day_of_week", "hour(anchor) AS floor_hour"
    )


def add_neighbours(buckets: DataFrame, within_cycle: bool = False) -> DataFrame:
    """Add lead and lag features for the three counts, per airport and split.

    By default, a cycle's last bucket has null lead values and is skipped as a lead source, so the
    bucket before it reads from the following cycle. The same applies to the first bucket and lag
    values. ``within_cycle`` uses a plain lead and lag within each cycle instead.

    Input that still has the ``block`` column from gap filling is not shuffled again.
    """
    has_block = "block" in buckets.columns
    if within_cycle:
        partition_keys = [*CYCLE_KEY, "block"] if has_block else CYCLE_KEY
        cycle_window = (
            f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY bucket_start)"
        )
        return buckets.selectExpr(
            "*",
            *(f"lead({count}) {cycle_window} AS next_{count}" for count in COUNTS),
            *(f"lag({count}) {cycle_window} AS prev_{count}" for count in COUNTS),
        )

    boundary_horizons = {"next": HORIZONS[-1], "prev": HORIZONS[0]}

    def mask_boundary(side: str, value: str = f"struct({', '.join(COUNTS)})") -> str:
        return f"if(horizon = {boundary_horizons[side]}, NULL, {value})"

    def summarize_block(side: str, agg_func: str) -> str:
        """Aggregate a block's first or last unmasked counts by column; a struct would force a sort."""
        sort_key = mask_boundary(side, "bucket_start")
        counts = ", ".join(
            f"{agg_func}({count}, {sort_key}) AS {count}" for count in COUNTS
        )
        return f"if(count({sort_key}) = 0, NULL, struct({counts}))"

    window = BlockedWindow(["airport", "split"], "bucket_start", SERIES_BLOCK)
    window_funcs = {
        "next": replace(
            following(mask_boundary("next")), summary=summarize_block("next", "min_by")
        ),
        "prev": replace(
            previous_non_null(mask_boundary("prev")),
            summary=summarize_block("prev", "max_by"),
        ),
    }
    neighbour_exprs = (
        f"{mask_boundary(side, f'{side}.{name}')} AS {side}_{name}"
        for side in window_funcs
        for name in COUNTS
    )
    partitioned = window.adopt(buckets) if has_block else window.cut(buckets)
    return window.add(partitioned, **window_funcs).selectExpr(
        *buckets.columns, *neighbour_exprs
    )


def _aggregate_actuals_by_cycle(counts: DataFrame) -> DataFrame:
    """Pivot to one row per cycle, with eight input-hour counts and twelve ``landings`` counts."""

    def count_at(direction: str, horizon: int) -> str:
        return f"max(if(horizon = {horizon} AND direction = '{direction}', movements, NULL))"

    lookback = (
        f"{count_at(direction, horizon)} AS {slot}"
        for slot, direction, horizon in _SLOTS
    )
    landings = ", ".join(count_at("arrival", horizon) for horizon in HORIZONS)
    return counts.groupBy(*CYCLE_KEY).agg(
        *exprs(*lookback, f"array({landings}) AS landings")
    )


def _get_series_bounds(counts: DataFrame) -> DataFrame:
    """Return the first and last non-empty bucket of each direction, per airport and split."""
    bound_exprs = (
        f"{agg_func}(if(direction = '{direction}' AND movements > 0, bucket_start, NULL))"
        f" AS {bound}_{direction}"
        for direction in LOOKBACK_SLOTS
        for bound, agg_func in (("first", "min"), ("last", "max"))
    )
    return counts.groupBy("airport", "split").agg(*exprs(*bound_exprs))


def add_actuals(buckets: DataFrame, movement_counts: DataFrame) -> DataFrame:
    """Add runway lookback features from each row's own split, and the label for train rows.

    A bucket without movements is 0 within its series' time range and null outside it, so
    ``movement_counts`` needs no gap filling. One join on the cycle key provides all nine counts.
    """

    def zero_fill_in_range(count: str, direction: str, horizon: int | str) -> str:
        start = add_seconds("anchor", f"{horizon} * {BUCKET_SECONDS}")
        return f"if({start} BETWEEN first_{direction} AND last_{direction}, nvl({count}, 0), NULL)"

    # The cycle join implies this filter. Applying it to both branches lets them share one scan.
    counts = add_cycle(movement_counts).filter("anchor IS NOT NULL")
    label = zero_fill_in_range("get(landings, horizon)", "arrival", "horizon")
    return (
        buckets.join(_get_series_bounds(counts), ["airport", "split"], "left")
        .join(_aggregate_actuals_by_cycle(counts), CYCLE_KEY, "left")
        .selectExpr(
            *buckets.columns,
            *(
                f"{zero_fill_in_range(slot, *slot_key)} AS {slot}"
                for slot, *slot_key in _SLOTS
            ),
            f"if(split = 'train', {label}, NULL) AS {LABEL}",
        )
        .selectExpr(
            "*",
            *(
                f"{sum_non_null(slots)} AS total_floor_{direction}s"
                for direction, slots in LOOKBACK_SLOTS.items()
            ),
        )
    )


def assemble_features(
    forecast_counts: DataFrame, movement_counts: DataFrame, within_cycle: bool = False
) -> DataFrame:
    """Assemble the feature table from the forecast grid and the sparse actual movement counts."""
    buckets = add_neighbours(add_calendar(forecast_counts), within_cycle)
    return add_actuals(buckets, movement_counts).selectExpr(*FEATURE_COLUMNS)


def build_features(
    messages: DataFrame,
    reports: DataFrame,
    requests: DataFrame,
    options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
) -> DataFrame:
    """Build the feature table for both splits and all airports as one lazy plan over the feeds."""
    expected_counts = count_expected(select_estimates(messages, options))
    return assemble_features(
        build_forecast_grid(
            expected_counts, requests, options.max_gap_days, keep_block=True
        ),
        count_occupied_buckets(reports),
        options.within_cycle,
    )
