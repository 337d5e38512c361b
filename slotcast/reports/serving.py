"""Training-serving skew between live forecast features and features recomputed afterwards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.dataset import Dataset
from slotcast.functions import exprs
from slotcast.operators.changes import compare_versions
from slotcast.operators.serving import (
    generate_cycle_buckets,
    filter_received_before_anchor,
    build_live_features,
    next_cycle_no,
    get_received_estimates,
    get_received_movements,
)
from slotcast.schemas import BUCKET_KEY, FEATURES
from slotcast.session import materialize, run_concurrently


def measure_serving_skew(receipts: DataFrame) -> DataFrame:
    """Measure how much rows received after the anchor time change each feature, per airport."""
    cycle_expr = next_cycle_no("received_at")
    cycle_ranges = receipts.groupBy("airport").agg(
        *exprs(f"min({cycle_expr}) AS first_cycle", f"max({cycle_expr}) AS next_cycle")
    )
    airports, movements = run_concurrently(
        receipts.sparkSession,
        partial(materialize, cycle_ranges),
        partial(materialize, get_received_movements(receipts)),
    )
    buckets = generate_cycle_buckets(
        airports, 0, airports.selectExpr("max(next_cycle)").first()[0] or 0
    )
    on_time_inputs = get_received_estimates(
        receipts, in_time=True
    ), filter_received_before_anchor(movements, "moved_at")
    served_features = build_live_features(buckets, *on_time_inputs)
    final_features = build_live_features(
        buckets, get_received_estimates(receipts, in_time=False), movements
    )

    delta_exprs = ", ".join(
        f"'{name}', bigint(new.{name} - old.{name})" for name in FEATURES
    )
    return (
        compare_versions(served_features, final_features, BUCKET_KEY)
        .selectExpr(
            "airport", f"stack({len(FEATURES)}, {delta_exprs}) AS (feature, change)"
        )
        .groupBy("airport", "feature")
        .agg(
            *exprs(
                "count(change) AS n_rows",
                "count_if(change > 0) AS raised_rows",
                "count_if(change < 0) AS lowered_rows",
                "avg(change) AS mean_change",
                "max(abs(change)) AS max_abs_change",
            )
        )
    )


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew between served and recomputed features caused by late-arriving rows."""
    return measure_serving_skew(Dataset(spark, data_dir).receipts())
