"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the leftmost non-overlapping regex matches, or one capture group from each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element recomputation inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(array_col: Column) -> Column:
    """Compute an array's prefix sums with a doubling scan; repeated appends would be quadratic."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(steps, values, add_shifted)

    return let(array_col, scan)


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is null or its CRC-32 as a string is divisible by ``num_folds``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def row_key(*cols: Column | str) -> Column:
    """Build a short, deterministic, non-null key from ``doc_id`` and a hash of ``cols``."""
    hashes = (F.xxhash64(col) for col in cols)
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(*hashes)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct goes through ``explode`` so that a downstream filter on one of its fields does not
    cause the optimizer to evaluate it twice.
    """
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
