"""Running aggregates over ordered groups that may be too large for one task.

A window function processes a whole group in one task, and a single stuck flight can account for a
large share of all messages. To handle this skew, each group is split into blocks, such as days.
Windows run within each block, and cross-block values are computed from one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from slotcast.functions import exprs


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate defined by an input expression and three SQL templates.

    Attributes:
        value: The input expression.
        window: Window function of ``{value}`` over ``{rows}``, for both rows and block summaries.
        summary: Aggregates a block's ``{value}``, ordered by ``{order}``, for use by other blocks.
        merge: Combines the within-block (``{inside}``) and cross-block (``{outside}``) results.
    """

    value: str
    window: str
    summary: str
    merge: str


def previous_non_null(value: str) -> RunningAggregate:
    """Build a running aggregate that returns the previous non-null ``value``."""
    return RunningAggregate(
        value,
        window="lag({value}) IGNORE NULLS OVER ({rows})",
        summary="max_by({value}, if({value} IS NULL, NULL, struct({order})))",
        merge="coalesce({inside}, {outside})",
    )


def following(value: str) -> RunningAggregate:
    """Build a running aggregate that returns the next non-null ``value``."""
    return RunningAggregate(
        value,
        window="lead({value}) IGNORE NULLS OVER ({rows})",
        summary="min_by({value}, if({value} IS NULL, NULL, struct({order})))",
        merge="coalesce({inside}, {outside})",
    )


ROWS_BEFORE = RunningAggregate(
    "1",
    window="sum({value}) OVER ({rows} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    summary="count(*)",
    merge="coalesce({inside}, 0) + coalesce({outside}, 0)",
)
ROWS_IN_GROUP = RunningAggregate(
    "1",
    window="sum({value}) OVER ({rows} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    summary="count(*)",
    merge="{outside}",
)


@dataclass(frozen=True)
class BlockedWindow:
    """A window specification that limits each task to one block of a group at a time.

    Attributes:
        keys: Non-null grouping columns. If empty, all rows form a single group.
        order: Comma-separated columns that order a group's rows without ties.
        block: An expression that splits a group into blocks. Must be non-null and non-decreasing
            in ``order``.
    """

    keys: Sequence[str]
    order: str
    block: str

    def cut(self, df: DataFrame) -> DataFrame:
        """Add ``block`` and repartition by keys and block. All later passes reuse this shuffle."""
        blocks = self.adopt(df.selectExpr("*", f"{self.block} AS block"))
        return blocks.repartition(*self.keys, "block")

    def adopt(self, blocks: DataFrame) -> DataFrame:
        """Prepare rows already partitioned by ``block``, skipping the shuffle done by ``cut``."""
        # An explicit not-null filter on the keys keeps the shuffle's plan identical for all
        # consumers, so Spark runs it once and reuses the exchange.
        return blocks.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in [*self.keys, "block"])
        )

    def add(self, blocks: DataFrame, **values: RunningAggregate) -> DataFrame:
        """Add one column per named running aggregate to rows prepared by ``cut``."""
        block_key = [*self.keys, "block"]
        block_window = f"PARTITION BY {', '.join(block_key)} ORDER BY {self.order}"
        group_window = (
            f"PARTITION BY {', '.join(self.keys)} " if self.keys else ""
        ) + "ORDER BY block"

        summary_exprs = []
        cross_block_exprs = []
        merged_exprs = []
        for name, aggregate in values.items():
            summary = aggregate.summary.format(value=aggregate.value, order=self.order)
            within_block = aggregate.window.format(
                value=aggregate.value, rows=block_window
            )
            cross_block = aggregate.window.format(
                value=f"block_{name}", rows=group_window
            )
            summary_exprs.append(f"{summary} AS block_{name}")
            cross_block_exprs.append(f"{cross_block} AS outside_{name}")
            merged = aggregate.merge.format(
                inside=within_block, outside=f"outside_{name}"
            )
            merged_exprs.append(f"{merged} AS {name}")

        summaries = blocks.groupBy(*block_key).agg(*exprs(*summary_exprs))
        joined = blocks.join(
            summaries.selectExpr(*block_key, *cross_block_exprs), block_key, "left"
        )
        return joined.selectExpr(*blocks.columns, *merged_exprs)


def drop_consecutive_duplicates(
    df: DataFrame, keys: Sequence[str], order: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row of each consecutive run with equal ``compare_cols``.

    Rows are partitioned by ``keys`` and sorted by ``order``. Unlike an aggregation, this needs no
    hash table, and downstream windows and joins on ``keys`` reuse both its shuffle and its sort.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    has_changed = " OR ".join(
        f"NOT (lag({name}) {over_clause} <=> {name})" for name in compare_cols
    )
    flagged = df.selectExpr(
        "*", f"row_number() {over_clause} = 1 OR {has_changed} AS is_first"
    )
    return flagged.filter("is_first").drop("is_first")


def with_row_number(
    df: DataFrame, order: str, block: str, output_col: str
) -> DataFrame:
    """Add a global zero-based row number in ``order`` without a single-partition sort."""
    window = BlockedWindow([], order, block)
    return window.add(window.cut(df), **{output_col: ROWS_BEFORE}).drop("block")
