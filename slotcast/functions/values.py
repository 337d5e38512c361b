"""Row-wise expressions for counts and forecast values."""

from __future__ import annotations

from collections.abc import Sequence

# Sentinel value for template rows that have no forecast yet.
PLACEHOLDER = 99


def sum_non_null(counts: Sequence[str]) -> str:
    """Sum the non-null counts, returning null only if all of them are null."""
    total = " + ".join(f"coalesce({count}, 0)" for count in counts)
    return f"if(coalesce({', '.join(counts)}) IS NULL, NULL, {total})"


def replace_placeholder(value: str) -> str:
    """Replace the template placeholder with 0, leaving other values unchanged."""
    return f"if({value} = {PLACEHOLDER}, 0D, {value})"


def clip_at_zero(value: str) -> str:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return f"if({value} < 0, 0D, {value})"


def row_mean(values: Sequence[str]) -> str:
    """Return the row-wise arithmetic mean of the given columns."""
    return f"(({' + '.join(values)}) / {len(values)})"


def count_true(conditions: Sequence[str]) -> str:
    """Count the conditions that are true in each row."""
    return "(" + " + ".join(f"if({condition}, 1, 0)" for condition in conditions) + ")"
