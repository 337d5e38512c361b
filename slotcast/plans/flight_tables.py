"""Typed feeds bucketed by flight key, so per-flight operations avoid a shuffle.

Rows are shuffled once, at write time. After that, aggregating messages into estimates,
deduplicating reports and joining the two all run within each bucket.

One task reads a whole bucket, so a skewed flight key, such as a stuck track or the blank key, would
cause a straggler. Its rows go to an unbucketed table instead and use two-phase aggregation.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotcast.dataset import Dataset
from slotcast.functions.times import seconds_between
from slotcast.operators.estimates import latest_estimates
from slotcast.operators.joins import join_lookup_table
from slotcast.operators.movements import get_first_landings
from slotcast.plans.features import read_features, run_feature_stage
from slotcast.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY, SOURCES, to_ddl
from slotcast.session import materialize, run_concurrently, get_parallelism, work_folder
from slotcast.sources.buckets import BucketSpec
from slotcast.sources.feeds import Feeds, union_all
from slotcast.sources.filesystem import FileSystemClient
from slotcast.sources.tables import Table

SKEW_THRESHOLD_ROWS = 100_000
LAYOUT_FILE = "flight_buckets.json"

_COMMON_COLUMNS = {
    **dict.fromkeys(("feed", "airport", "split", "gufi"), "string"),
    "file_date": "date",
    "issue_time": "timestamp_ntz",
    "issued_in_input_hour": "boolean",
}
_TABLES = (
    Table("messages", _COMMON_COLUMNS | {"estimate": "timestamp_ntz"}),
    Table(
        "reports",
        _COMMON_COLUMNS
        | dict.fromkeys(("arrival_time", "departure_time"), "timestamp_ntz"),
    ),
)


@dataclass(frozen=True)
class FlightTables:
    """Pairs of message and report DataFrames. All rows for a flight are in the same pair."""

    parts: list[list[DataFrame]]

    @classmethod
    def write(
        cls,
        feeds: Feeds,
        folder: str,
        buckets: int | None = None,
        skew_threshold: int = SKEW_THRESHOLD_ROWS,
    ) -> None:
        """Write all three feeds, with one bucket per task by default. A rerun overwrites them."""
        spark = feeds.reports().sparkSession
        fs = FileSystemClient(spark)
        bucket_spec = _flight_bucket_spec(buckets or get_parallelism(spark))
        row_counts = feeds.rows().groupBy(*FLIGHT_KEY).count()
        skewed_keys = materialize(
            row_counts.filter(f"count > {skew_threshold}").select(FLIGHT_KEY)
        )
        layout = {
            "buckets": bucket_spec.count,
            "has_crowded": not skewed_keys.isEmpty(),
        }

        def write_table(table: Table, df: DataFrame) -> None:
            df = df.select(*table.columns)
            if layout["has_crowded"]:
                table.write(
                    join_lookup_table(df, skewed_keys, FLIGHT_KEY, "semi"),
                    f"{folder}/crowded",
                )
                df = join_lookup_table(df, skewed_keys, FLIGHT_KEY, "anti")
            bucket_spec.write(bucket_spec.gather(df), table.path(f"{folder}/bucketed"))

        fs.write_text(f"{folder}/{LAYOUT_FILE}", "null")
        sources = feeds.messages(), feeds.reports()
        run_concurrently(
            spark, *(partial(write_table, *args) for args in zip(_TABLES, sources))
        )
        fs.write_text(f"{folder}/{LAYOUT_FILE}", json.dumps(layout))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FlightTables:
        """Load the tables saved by ``write``, from this or another Spark session."""
        layout = json.loads(
            FileSystemClient(spark).read_text(f"{folder}/{LAYOUT_FILE}") or "null"
        )
        if layout is None:
            raise FileNotFoundError(f"{folder} holds no finished flight tables")

        def read_bucketed(table: Table) -> DataFrame:
            path = table.path(f"{folder}/bucketed")
            schema = StructType.fromDDL(to_ddl(table.columns))
            return _flight_bucket_spec(layout["buckets"]).read(spark, path, schema)

        parts = [list(map(read_bucketed, _TABLES))]
        if layout["has_crowded"]:
            parts.append([table.read(spark, f"{folder}/crowded") for table in _TABLES])
        return cls(parts)

    def per_flight(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Union the results of ``transform`` on each pair. It must treat flights independently."""
        return union_all(
            transform(messages, reports) for messages, reports in self.parts
        )


def _flight_bucket_spec(num_buckets: int) -> BucketSpec:
    return BucketSpec(tuple(FLIGHT_SORT_KEY), num_buckets)


def compare_with_landings(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each flight's first landing and the errors of its three final estimates.

    Errors are in seconds and are positive when the estimate is later than the landing.
    """
    error_exprs = (
        f"{seconds_between('landed_at', estimate)} AS {source}_error_seconds"
        for source, estimate in SOURCES.items()
    )
    joined = latest_estimates(messages).join(
        get_first_landings(reports), FLIGHT_KEY, "full"
    )
    is_estimated = "coalesce(tfm_timestamp, tbfm_timestamp) IS NOT NULL AS estimated"
    return joined.selectExpr(*FLIGHT_KEY, is_estimated, "landed_at", *error_exprs)


def flight_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the feeds by flight and compare each flight's final estimates with its landing."""
    folder = work_folder(spark, "flights")
    FlightTables.write(Dataset(spark, data_dir).feeds(), folder)
    return FlightTables.read(spark, folder).per_flight(compare_with_landings)


def bucketed_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the feeds by flight, then build the features without shuffling messages or reports."""
    data = Dataset(spark, data_dir)
    folder = work_folder(spark, "flights")
    FlightTables.write(data.feeds(), folder)
    run_feature_stage(
        FlightTables.read(spark, folder), data.requests(), f"{folder}/features"
    )
    return read_features(spark, f"{folder}/features")
