"""Assign globally ordered row numbers without shuffling all rows to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.session import materialize

# ``monotonically_increasing_id`` stores the partition ID above this many row number bits.
ROW_BITS = 33


def with_rank(
    df: DataFrame, rank_col: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Return ``df`` with consecutive zero-based ranks in ``rank_col``, and the total row count.

    Range partitions are numbered independently and materialized, so ranks are stable after executor
    loss. Only partition sizes are collected, and the resulting offsets are broadcast. ``df`` is
    read twice, once to sample the range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(rank_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(sorted_df[rank_col], ROW_BITS)
    partition_sizes = sorted(sorted_df.groupBy(partition_id).count().collect())
    *start_ranks, row_count = accumulate(
        (size for _, size in partition_sizes), initial=0
    )
    offsets = [
        (index, start - (index << ROW_BITS))
        for (index, _), start in zip(partition_sizes, start_ranks)
    ]
    values_sql = ", ".join(
        f"({index}L, {offset}L)" for index, offset in offsets or [(0, 0)]
    )
    offsets_df = df.sparkSession.sql(f"VALUES {values_sql} AS ranges(part, shift)")
    ranked_df = sorted_df.join(F.broadcast(offsets_df), partition_id == offsets_df.part)
    ranked_df = ranked_df.withColumn(rank_col, sorted_df[rank_col] + offsets_df.shift)
    return ranked_df.drop(offsets_df.part, offsets_df.shift), row_count
