"""Reports on actual airport traffic: peak hours and weekly profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.functions.cycles import floor_to_bucket, rolling_window_starts
from slotcast.functions.times import calendar_date
from slotcast.operators.movements import (
    count_movements,
    deduplicate_movements_across_splits,
)


def find_busiest_hours(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each airport's ``top_n`` rolling hours by arrivals; ties go to the earlier start."""
    rank_expr = (
        "row_number() OVER (PARTITION BY airport ORDER BY arrivals DESC, window_start)"
    )
    return (
        deduplicate_movements_across_splits(reports)
        .selectExpr(
            "airport", "direction", f"{floor_to_bucket('moved_at')} AS bucket_start"
        )
        .selectExpr(
            "*", f"explode({rolling_window_starts('bucket_start')}) AS window_start"
        )
        .groupBy("airport", "window_start")
        .agg(
            *exprs(
                "count_if(direction = 'arrival') AS arrivals",
                "count_if(direction = 'departure') AS departures",
            )
        )
        .filter("arrivals > 0")
        .selectExpr(
            "airport",
            f"{rank_expr} AS peak_rank",
            "window_start",
            "arrivals",
            "departures",
        )
        .filter(f"peak_rank <= {top_n}")
    )


def build_weekly_profile(movement_counts: DataFrame) -> DataFrame:
    """Aggregate the train split's movement counts by weekday and time of day.

    Days without movements are excluded as missing data rather than counted as zero traffic.
    """
    day_window = (
        f"PARTITION BY airport, split, direction, {calendar_date('bucket_start')}"
    )
    return (
        movement_counts.filter("split = 'train'")
        .selectExpr(
            "*",
            f"sum(movements) OVER ({day_window}) AS day_total",
            "weekday(bucket_start) AS day_of_week",
            "hour(bucket_start) * 60 + minute(bucket_start) AS minute_of_day",
        )
        .filter("day_total > 0")
        .groupBy("airport", "direction", "day_of_week", "minute_of_day")
        .agg(
            *exprs(
                "count(*) AS n_buckets",
                "avg(movements) AS mean_movements",
                "median(movements) AS median_movements",
                "max(movements) AS max_movements",
            )
        )
    )


def peak_arrival_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's ten busiest rolling hours as a measure of its arrival capacity."""
    return find_busiest_hours(Dataset(spark, data_dir).reports())


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's typical arrivals and departures by weekday and time of day."""
    return build_weekly_profile(count_movements(Dataset(spark, data_dir).reports()))
