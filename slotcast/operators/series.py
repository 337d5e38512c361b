"""Gap filling for regular 15-minute time series.

Inputs are counts already aggregated per bucket. A series therefore has at most 96 non-empty buckets
per day regardless of airport traffic, so window partitions are small and balanced. A single outlier
timestamp can extend a filled series over centuries, so gap filling is done in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotcast.functions.cycles import BUCKET_SECONDS
from slotcast.functions.times import DAY, period_index, add_seconds, seconds_between
from slotcast.session import get_parallelism

BUCKETS_PER_DAY = DAY // BUCKET_SECONDS
DAYS_PER_BLOCK = 128
SERIES_BLOCK = period_index("bucket_start", DAYS_PER_BLOCK * DAY)


def fill_gaps(
    sparse_counts: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    max_gap_days: int | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Zero-fill missing buckets within the range of at least one of the ``count_cols``.

    ``sparse_counts`` has one row per ``keys`` and ``bucket_start``. A count column's range runs
    from its first to its last positive bucket. Each row generates the zero rows up to the next
    row, which avoids a calendar join. Long gaps are split at calendar block boundaries and filled
    in parallel. With ``keep_block``, the result includes each row's ``SERIES_BLOCK`` as ``block``.
    The result is partitioned by ``keys`` and block, so windows within a block need no extra shuffle.

    If ``max_gap_days`` is set, the job fails on any longer gap.
    """
    series_window = f"PARTITION BY {', '.join(keys)} ORDER BY bucket_start"
    unbounded_window = (
        f"{series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    positive_buckets = [
        f"if({column} > 0, bucket_start, NULL)" for column in count_cols
    ]
    in_fill_range = " OR ".join(
        f"(min({bucket}) OVER ({unbounded_window}) <= bucket_start"
        f" AND bucket_start < max({bucket}) OVER ({unbounded_window}))"
        for bucket in positive_buckets
    )
    seconds_to_next = seconds_between(
        "bucket_start", f"lead(bucket_start) OVER ({series_window})"
    )
    gaps = sparse_counts.selectExpr(
        "*",
        f"if({in_fill_range}, {seconds_to_next} DIV {BUCKET_SECONDS} - 1, 0) AS empty_buckets",
    )
    if max_gap_days is not None:
        error_message = (
            f"concat_ws(' ', {', '.join(keys)}, 'has a gap of over {max_gap_days} days after',"
            " string(bucket_start))"
        )
        within_limit = f"empty_buckets <= {max_gap_days * BUCKETS_PER_DAY}"
        gaps = gaps.filter(f"assert_true({within_limit}, {error_message}) IS NULL")
    block_size = DAYS_PER_BLOCK * BUCKETS_PER_DAY
    blocks = f"sequence(bucket_no DIV {block_size}, (bucket_no + empty_buckets) DIV {block_size})"
    block_offset = f"block * {block_size} - bucket_no"
    step_bounds = f"greatest({block_offset}, 0), least({block_offset} + {block_size - 1}, empty_buckets)"
    filled = (
        gaps.selectExpr(
            "*", f"{period_index('bucket_start', BUCKET_SECONDS)} AS bucket_no"
        )
        .selectExpr("*", f"explode({blocks}) AS block")
        .repartition(get_parallelism(sparse_counts.sparkSession), *keys, "block")
        .selectExpr("*", f"explode(sequence({step_bounds})) AS step")
    )
    return filled.selectExpr(
        *keys,
        f"{add_seconds('bucket_start', f'step * {BUCKET_SECONDS}')} AS bucket_start",
        *(f"if(step = 0, {column}, 0) AS {column}" for column in count_cols),
        *(["block"] if keep_block else []),
    )
