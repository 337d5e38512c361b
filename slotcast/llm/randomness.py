"""Statistical tests, as Spark expressions, that distinguish random from human-written strings.

Each candidate is mapped to digits in the smallest encoding that contains all its characters. Four
tests check those digits for uniformity and independence, and Fisher's method combines their
p-values into one statistic, which for a random string is chi-squared with eight degrees of freedom.

The goal is to detect random strings, so the null hypothesis is "human-written". Test power grows
with length, and a human-written string's statistic is modeled as that of a random string times
``1 + POWER_PER_CHARACTER * length``. A short string therefore needs a lower statistic than a long
one to be flagged. The Benjamini-Hochberg procedure is applied to the candidates within each text.
"""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.llm.expressions import let

# The alphabet of each encoding, smallest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# Uniformity is also tested over this many alphabet bins, few enough for short strings to populate.
NUM_RANGES = 5
NUM_TESTS = 4
POWER_PER_CHARACTER = 0.2
MAX_SCALE = 20.0
# Strings too short to encode this many bits, such as card numbers, are not treated as keys.
MIN_BITS = 80


def score_randomness(candidate: Column) -> Column:
    """Return a struct of the string's ``encoding`` and ``p_value``.

    The null hypothesis is that the string is human-written. The p-value is 1 if no encoding matches
    or the string encodes too few bits.
    """
    characters = F.split(candidate, "")
    encodings = [
        F.when(
            candidate.rlike(f"^[{re.escape(alphabet)}]+$"),
            F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
        )
        for name, alphabet in ENCODINGS.items()
    ]

    def score_with_encoding(encoding: Column) -> Column:
        size = F.length(encoding["alphabet"])
        length = F.length(candidate)
        values = F.transform(
            characters, lambda char: F.position(char, encoding["alphabet"]) - 1
        )
        scale = F.least(1 + POWER_PER_CHARACTER * length, F.lit(MAX_SCALE))
        scaled_statistic = let(values, lambda arr: fisher_statistic(arr, size)) / scale
        p_value = 1 - F.exp(_log_chi_squared_tail(scaled_statistic, 2 * NUM_TESTS))
        p_value = F.when(length * F.log2(size) >= MIN_BITS, p_value).otherwise(1.0)
        return F.struct(encoding["name"].alias("encoding"), p_value.alias("p_value"))

    return let(F.coalesce(*encodings), score_with_encoding)


def benjamini_hochberg_threshold(
    p_values: Column, false_discovery_rate: float
) -> Column:
    """Return the largest significant p-value under the Benjamini-Hochberg procedure, or null."""

    def find_threshold(sorted_p_values: Column) -> Column:
        step = false_discovery_rate / F.size(sorted_p_values)
        return F.array_max(
            F.filter(sorted_p_values, lambda p_value, i: p_value <= (i + 1) * step)
        )

    return let(F.sort_array(p_values), find_threshold)


def fisher_statistic(values: Column, size: Column) -> Column:
    """Run all tests on an array of integers in ``[0, size)`` and return Fisher's statistic."""
    tests = (
        _symbol_uniformity_log_p,
        _range_uniformity_log_p,
        _runs_test_log_p,
        _serial_correlation_log_p,
    )
    length = F.size(values).cast("double")
    return let(
        size,
        lambda alphabet_size: -2
        * sum(test(values, length, alphabet_size) for test in tests),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _symbol_uniformity_log_p(values: Column, length: Column, size: Column) -> Column:
    """Return the chi-squared log p-value for symbol counts (Wilson-Hilferty approximation)."""
    symbols = F.array_distinct(values)
    squared_counts = F.transform(
        symbols, lambda v: (length - F.size(F.array_remove(values, v))) ** 2
    )
    reduced_chi_squared = (size * _array_sum(squared_counts) / length - length) / (
        size - 1
    )
    variance = 2 / (9 * (size - 1))
    z = (F.cbrt(reduced_chi_squared) - 1 + variance) / F.sqrt(variance)
    # Two-sided test: overly even counts, as in an alphabet listing, are as unlikely as skewed ones.
    return _log_normal_tails(z)


def _range_uniformity_log_p(values: Column, length: Column, size: Column) -> Column:
    """Return the chi-squared log p-value for counts binned by alphabet range."""

    def chi_squared_term(bin_index: Column) -> Column:
        low = F.floor(bin_index * size / NUM_RANGES)
        high = F.floor((bin_index + 1) * size / NUM_RANGES)
        expected = length * (high - low) / size
        observed = F.size(
            F.filter(values, lambda value: (value >= low) & (value < high))
        )
        return (observed - expected) ** 2 / expected

    bins = F.sequence(F.lit(0), F.lit(NUM_RANGES - 1))
    return _log_chi_squared_tail(
        _array_sum(F.transform(bins, chi_squared_term)), NUM_RANGES - 1
    )


def _runs_test_log_p(values: Column, length: Column, size: Column) -> Column:
    """Return the log p-value of a runs test on the lower and upper halves of the alphabet."""
    transitions = F.filter(
        values, lambda v, i: (2 * v < size) != (2 * F.get(values, i - 1) < size)
    )
    return _log_normal_tails(
        (2 * F.size(transitions) - length + 1) / F.sqrt(length - 1)
    )


def _serial_correlation_log_p(values: Column, length: Column, size: Column) -> Column:
    """Return the log p-value of a lag-1 serial correlation test."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    products = F.transform(
        values,
        lambda v, i: (v - mean) * F.coalesce(F.get(values, i - 1) - mean, F.lit(0.0)),
    )
    return _log_normal_tails(_array_sum(products) / variance / F.sqrt(length - 1))


def _log_normal_tails(z: Column) -> Column:
    """Approximate the two-sided log p-value of a z-score (Lin's formula, 1989)."""
    return let(F.abs(z), lambda size: -0.717 * size - 0.416 * size * size)


def _log_chi_squared_tail(statistic: Column, degrees_of_freedom: int) -> Column:
    """Return the chi-squared log survival function. ``degrees_of_freedom`` must be even."""

    def log_survival(half_statistic: Column) -> Column:
        terms = (
            half_statistic**power / math.factorial(power)
            for power in range(degrees_of_freedom // 2)
        )
        return F.log(sum(terms)) - half_statistic

    return let(statistic / 2, log_survival)
