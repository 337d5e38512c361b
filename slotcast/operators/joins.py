"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_SALT = 50_000


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hash_col: str = "key_hash",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both join sides read
    directly from a shuffle. A table just aggregated by ``keys`` does not: the join would reuse its
    partitioning and send the hot key to a single task. Adding a hash of the keys to the join key
    forces a new shuffle on both sides, and lets the sort mostly compare a single number. Spark
    still broadcasts ``lookup_df`` if it is small enough. ``hash_col`` must not already exist on
    either side.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS {hash_col}"
    return (
        df.selectExpr("*", key_hash)
        .join(lookup_df.selectExpr("*", key_hash), [hash_col, *keys], how)
        .drop(hash_col)
    )


def salt_skewed_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``slice``, to both DataFrames for use as an additional join key.

    ``lookup_df`` must have one row per key. Rows with a skewed key are salted by hashing the ``by``
    columns, and the matching lookup row is replicated for each salt value. Unlike with
    ``join_lookup_table``, downstream operations on the salted key can reuse the join's shuffle.
    Only the skewed keys are broadcast: at most one per ``rows_per_salt`` rows.
    """
    counts = df.groupBy(*keys).count().filter(f"count > {rows_per_salt}")
    skewed_keys = counts.selectExpr(
        *keys, f"int(ceil(count / {rows_per_salt})) AS slices"
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined = input_df.join(skewed_keys.hint("broadcast"), list(keys), "left")
        return joined.selectExpr(*input_df.columns, f"{salt_expr} AS slice")

    return (
        add_salt(df, f"pmod(hash({', '.join(by)}), nvl(slices, 1))"),
        add_salt(lookup_df, "explode(sequence(0, nvl(slices, 1) - 1))"),
    )
