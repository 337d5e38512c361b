"""Approximate aggregations using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.reports.accuracy import landing_errors
from slotcast.schemas import TFM
from slotcast.session import work_folder
from slotcast.sources.tables import Table

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / 1000.
QUANTILE_ACCURACY = 1000
PERCENTILES = (5, 25, 50, 75, 95)

# Tracking this many keys bounds the count error at 0.03% of an airport's messages, so a 0.45%
# threshold reports every key above 0.5% and none below 0.4%. At most 250 keys can reach 0.4%.
TRACKED_KEYS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0045
MAX_HEAVY_HITTERS = 250

DAILY_FLIGHT_SKETCHES = Table(
    "daily_flight_sketches",
    {
        "feed": "string",
        "airport": "string",
        "file_date": "date",
        "n_rows": "bigint",
        "sketch": "binary",
    },
)


def sketch_flights_per_day(df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of non-empty flight IDs per feed, airport and file date."""
    return (
        df.filter("gufi != ''")
        .groupBy("feed", "airport", "file_date")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"hll_sketch_agg(gufi, {HLL_LG_CONFIG_K}) AS sketch",
            )
        )
    )


def estimate_flights_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct flights per day, per Monday-to-Sunday week and overall."""
    periods_expr = """stack(3, 'day', file_date, 'week', file_date - weekday(file_date), 'all', NULL)
                 AS (grain, period)"""
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("feed", "airport", "grain", "period")
        .agg(
            *exprs(
                "coalesce(period, min(file_date)) AS period_start",
                "sum(n_rows) AS n_rows",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS flights",
            )
        )
        .drop("period")
    )


def sketch_error_quantiles(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Approximate five percentiles of the landing-time error per feed and airport."""
    fractions = ", ".join(f"{pct / 100}D" for pct in PERCENTILES)
    percentiles_expr = f"array({', '.join(map(str, PERCENTILES))})"
    return (
        landing_errors(messages, reports)
        .groupBy("feed", "airport")
        .agg(
            *exprs(
                "count(*) AS messages",
                f"percentile_approx(error, array({fractions}), {QUANTILE_ACCURACY}) AS quantiles",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip({percentiles_expr}, quantiles)) AS (pct, error_seconds)",
        )
        .select("feed", "airport", "pct", "messages", "error_seconds")
    )


def sketch_heavy_hitters(df: DataFrame) -> DataFrame:
    """Find flight keys that account for roughly 0.5% or more of their airport's rows."""
    return (
        df.groupBy("airport")
        .agg(
            *exprs(
                "count(*) AS airport_messages",
                f"approx_top_k(gufi, {MAX_HEAVY_HITTERS}, {TRACKED_KEYS}) AS frequent",
            )
        )
        .selectExpr("*", "inline(frequent) AS (gufi, messages)")
        .filter(f"messages >= {HEAVY_HITTER_MIN_SHARE} * airport_messages")
        .select("airport", "gufi", "airport_messages", "messages")
    )


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct flights per day, week and overall."""
    sketches = sketch_flights_per_day(Dataset(spark, data_dir).feeds().rows())
    return estimate_flights_per_period(
        DAILY_FLIGHT_SKETCHES.store(sketches, work_folder(spark, "sketches"))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of each feed's landing-time errors over all messages."""
    dataset = Dataset(spark, data_dir)
    return sketch_error_quantiles(dataset.messages(), dataset.reports())


def approx_chatty_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heavy hitters in each airport's TFM feed, such as stuck tracks and the blank key."""
    return sketch_heavy_hitters(Dataset(spark, data_dir).feeds(TFM).rows())
