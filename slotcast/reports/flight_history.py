"""Change history of each flight's estimates across messages.

Both reports deduplicate to one row per flight, feed and second of issue time, then partition by
day. This caps each window partition at 86,400 rows per feed, even for heavily skewed flight keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.dataset import Dataset
from slotcast.functions.times import calendar_date, seconds_between
from slotcast.operators.ordered import (
    BlockedWindow,
    drop_consecutive_duplicates,
    previous_non_null,
)
from slotcast.schemas import FLIGHT_KEY, FLIGHT_SORT_KEY
from slotcast.session import work_folder
from slotcast.sources.tables import Table

MESSAGE_LOG_KEY = [*FLIGHT_SORT_KEY, "feed"]
MESSAGE_LOG_DAY_KEY = [*MESSAGE_LOG_KEY, "block"]
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

ESTIMATE_HISTORY = Table(
    "estimate_history",
    {
        **dict.fromkeys(("feed", *FLIGHT_KEY), "string"),
        "version_no": "bigint",
        **dict.fromkeys(("valid_from", "valid_to", "estimate"), "timestamp_ntz"),
        "issue_times": "bigint",
        "shift_seconds": "bigint",
    },
)


def _find_daily_runs(messages: DataFrame) -> DataFrame:
    """Find runs of equal estimates per flight, feed and day, using one shuffle and one sort."""
    valid_messages = messages.filter("gufi != '' AND issue_time IS NOT NULL")
    blocked_window = BlockedWindow(
        MESSAGE_LOG_KEY, "issue_time", block=calendar_date("issue_time")
    )
    order_by = "issue_time, estimate DESC"
    day_window = f"PARTITION BY {', '.join(MESSAGE_LOG_DAY_KEY)} ORDER BY {order_by}"
    daily_messages = blocked_window.cut(
        valid_messages.select(*MESSAGE_LOG_KEY, "issue_time", "estimate")
    )
    return (
        drop_consecutive_duplicates(
            daily_messages, MESSAGE_LOG_DAY_KEY, order_by, ["issue_time"]
        )
        .selectExpr(
            "*",
            f"lag(estimate) OVER ({day_window}) AS earlier",
            f"row_number() OVER ({day_window}) - 1 AS position",
            f"count(*) OVER ({day_window} {_UNBOUNDED_FRAME}) AS n_issues",
        )
        .filter("position = 0 OR NOT (earlier <=> estimate)")
        .selectExpr(
            "*",
            f"row_number() OVER ({day_window}) AS run_no",
            f"lead(issue_time) OVER ({day_window}) AS next_from",
            f"nvl(lead(position) OVER ({day_window}), n_issues) - position AS issue_times",
            f"count(*) OVER ({day_window} {_UNBOUNDED_FRAME}) AS n_runs",
            f"last(estimate) OVER ({day_window} {_UNBOUNDED_FRAME}) AS last_estimate",
        )
    )


def _link_runs_across_days(runs: DataFrame) -> DataFrame:
    """Link each day's first and last run to the adjacent days of a multi-day message log.

    The first run ``continues`` an earlier version if its estimate equals ``overnight``, the prior
    day's last. The last run extends for ``later_issues`` more issue times, until ``ends_at``.
    """
    log_window = f"PARTITION BY {', '.join(MESSAGE_LOG_KEY)} ORDER BY block"
    cumulative_window = f"{log_window} ROWS UNBOUNDED PRECEDING"
    first_change = """CASE
        WHEN NOT continues THEN struct(issue_time AS time, issues_before AS position)
        WHEN n_runs > 1 THEN struct(next_from AS time, issues_before + issue_times AS position)
    END"""
    return (
        runs.filter("position = 0")
        .selectExpr(
            "*",
            f"lag(last_estimate) OVER ({log_window}) AS overnight",
            f"sum(n_issues) OVER ({cumulative_window}) - n_issues AS issues_before",
            f"sum(n_issues) OVER ({log_window} {_UNBOUNDED_FRAME}) AS all_issues",
        )
        .filter("n_issues < all_issues")
        .selectExpr("*", "issues_before > 0 AND overnight <=> estimate AS continues")
        .selectExpr(
            "*",
            f"sum(n_runs - int(continues)) OVER ({cumulative_window}) - n_runs AS versions_before",
            f"lead({first_change}) IGNORE NULLS OVER ({log_window}) AS next_change",
        )
        .selectExpr(
            *MESSAGE_LOG_DAY_KEY,
            "overnight",
            "continues",
            "versions_before",
            "next_change.time AS ends_at",
            "nvl(next_change.position, all_issues) - issues_before - n_issues AS later_issues",
        )
    )


def estimate_versions(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history for flights with a GUFI, one row per run of equal estimates."""
    runs = _find_daily_runs(messages)
    linked = runs.join(
        _link_runs_across_days(runs).hint("merge"), MESSAGE_LOG_DAY_KEY, "left"
    )
    return linked.filter("position > 0 OR continues IS NOT TRUE").selectExpr(
        "feed",
        *FLIGHT_KEY,
        "nvl(versions_before, 0) + run_no AS version_no",
        "issue_time AS valid_from",
        "nvl(next_from, ends_at) AS valid_to",
        "estimate",
        "issue_times + if(next_from IS NULL, nvl(later_issues, 0), 0) AS issue_times",
        f"{seconds_between('if(position = 0, overnight, earlier)', 'estimate')} AS shift_seconds",
    )


def compare_feeds(messages: DataFrame) -> DataFrame:
    """As-of join each tbfm estimate to the latest tfm estimate, for flights with a GUFI."""
    # Sort tfm first on ties so that tbfm matches a tfm estimate issued in the same second.
    blocked_window = BlockedWindow(
        FLIGHT_SORT_KEY, "issue_time, is_tbfm", calendar_date("issue_time")
    )
    estimates = blocked_window.cut(
        messages.filter("gufi != '' AND issue_time IS NOT NULL")
        .selectExpr("*", "feed = 'tbfm' AS is_tbfm")
        .groupBy(*FLIGHT_KEY, "issue_time", "is_tbfm")
        .agg(F.expr("max(estimate) AS estimate"))
        .filter("estimate IS NOT NULL")
    )
    return (
        blocked_window.add(
            estimates,
            tfm=previous_non_null("if(is_tbfm, NULL, struct(issue_time, estimate))"),
        )
        .filter("is_tbfm")
        .selectExpr(
            *FLIGHT_KEY,
            "issue_time AS tbfm_timestamp",
            "estimate AS tbfm_arrival",
            "tfm.issue_time AS tfm_timestamp",
            "tfm.estimate AS tfm_arrival",
            f"{seconds_between('tfm.estimate', 'estimate')} AS gap_seconds",
        )
    )


def estimate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each flight's estimate versions with their validity intervals."""
    versions = estimate_versions(Dataset(spark, data_dir).messages())
    return ESTIMATE_HISTORY.store(versions, work_folder(spark, "history"))


def feed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each tbfm estimate differs from the tfm estimate as of its issue time."""
    return compare_feeds(Dataset(spark, data_dir).messages())
