"""Tests for the physical plan properties required to run at scale."""

import re
from unittest import mock

import pytest

from slotcast.dataset import Dataset
from slotcast.operators.counts import count_expected, build_forecast_grid
from slotcast.operators.deliveries import merge_deliveries
from slotcast.operators.estimates import latest_estimates
from slotcast.operators.features import add_calendar, add_neighbours
from slotcast.operators.ordered import (
    ROWS_BEFORE,
    ROWS_IN_GROUP,
    BlockedWindow,
    following,
    previous_non_null,
)
from slotcast.plans.compaction import compact_feeds, read_compact_feeds
from slotcast.reports.accuracy import landing_errors
from slotcast.reports.flight_history import compare_feeds, estimate_versions
from slotcast.schemas import TFM
from slotcast.session import CHECKPOINT_SETTING, materialize, get_shared_dir
from tests.support import assert_same_table, make_message


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def test_features_scan_each_table_once_and_stay_in_jvm(spark, small, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(Dataset(spark, small).features())
    assert plan.count("FileScan parquet") == 4
    assert not re.search("remarks|meter_fix|file_date", plan)
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_fold_assignment_avoids_windows_and_feed_rescans(spark, small):
    plan = get_executed_plan(Dataset(spark, small).training_set())
    assert not re.search(
        "Window|gufi|Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize("within_cycle", [False, True])
def test_neighbours_reuse_gap_fill_partitioning(dataset, within_cycle):
    outlier = make_message("B", "00:20", "2023-01-01 01:20:00")
    data = dataset(tfm_messages=[make_message("A", "00:10", "01:20"), outlier])
    grid = build_forecast_grid(
        count_expected(data.estimates()), data.requests(), keep_block=True
    )
    actual = add_neighbours(add_calendar(grid), within_cycle).drop("block")
    shuffles = re.findall(
        r"- Exchange hashpartitioning.*(?:block|anchor)#", get_executed_plan(actual)
    )
    assert len(shuffles) == 1
    assert_same_table(
        actual, add_neighbours(add_calendar(grid.drop("block")), within_cycle)
    )


def test_estimates_shuffle_once_after_partial_aggregation(spark, small):
    plan = get_executed_plan(Dataset(spark, small).estimates())
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert plan.index("Exchange") < plan.index("partial_max")
    assert (
        "HashAggregate" in plan
        and "Sort" not in plan
        and "ObjectHashAggregate" not in plan
    )


def test_input_hour_filter_is_pushed_down_to_compacted_files(
    spark, small, tmp_path, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    compact_feeds(Dataset(spark, small), str(tmp_path))
    estimates = latest_estimates(read_compact_feeds(spark, str(tmp_path)).messages())
    assert get_executed_plan(estimates).count("EqualTo(issued_in_input_hour,true)") == 2


def test_merging_small_deliveries_does_not_shuffle_feed(spark, small):
    data = Dataset(spark, small)
    (merged,) = merge_deliveries(data.landed(TFM), data.deliveries()).values()
    assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [estimate_versions, compare_feeds])
def test_flight_history_reports_scan_messages_once(spark, small, report):
    assert (
        get_executed_plan(report(Dataset(spark, small).messages())).count(
            "FileScan parquet"
        )
        == 2
    )


def test_landing_errors_uses_skew_join_for_hot_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "64")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    time_expr = "TIMESTAMP_NTZ '2024-01-01 00:00:00' + INTERVAL 1 SECOND * id"
    flights = spark.range(300_000, numPartitions=8).selectExpr(
        "'KAAA' AS airport",
        "if(id % 3 = 0, 'stuck', string(id DIV 10)) AS gufi",
        f"{time_expr} AS time",
    )
    messages = flights.selectExpr(
        "airport", "gufi", "time AS issue_time", "time AS estimate"
    )
    reports = flights.withColumnRenamed("time", "arrival_time")
    assert "skew=true" in get_executed_plan(landing_errors(messages, reports))


def test_blocked_window_matches_native_window(spark):
    df = spark.range(600).selectExpr(
        "id", "id % 3 AS key", "if(id % 41 < 2, id, NULL) AS value"
    )
    window = BlockedWindow(["key"], "id", block="id DIV 20")
    actual = window.add(
        window.cut(df),
        earlier=previous_non_null("value"),
        later=following("value"),
        position=ROWS_BEFORE,
        total=ROWS_IN_GROUP,
    )
    expected = df.selectExpr(
        "*",
        "lag(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id) AS earlier",
        "lead(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id) AS later",
        "row_number() OVER (PARTITION BY key ORDER BY id) - 1L AS position",
        "count(*) OVER (PARTITION BY key) AS total",
    )
    assert_same_table(actual.drop("block"), expected)


def test_features_do_not_depend_on_session_config(spark, rough, setting):
    expected = Dataset(spark, rough).features().toArrow()
    setting("spark.sql.ansi.enabled", "false")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "3")
    setting("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_same_table(Dataset(spark, rough).features(), expected)


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = mock.Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)
