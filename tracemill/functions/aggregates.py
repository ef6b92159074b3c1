"""Aggregate expressions. All of them support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    log2,
    named_struct,
    try_divide,
    when,
)

# A standard deviation below this is rounding noise: the values are treated as constant.
MIN_STDDEV = 1e-9


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to the column's name."""
    return [total(column).alias(column) for column in columns]


def volume_aggregates() -> list[Column]:
    """Return the ``packets`` and ``bytes`` aggregates for a group of packets."""
    return [F.count("*").alias("packets"), total("size").alias("bytes")]


def most_frequent_value(value: Column | str, count: Column | str = "n") -> Column:
    """Return the most frequent non-null value, or the largest on a tie. Expects one row per value."""
    return F.max(
        when(isnotnull(value), named_struct(lit("n"), count, lit("v"), value))
    )["v"]


def entropy_bits(count: Column) -> Column:
    """Compute Shannon entropy in bits from one row per value. Null counts are skipped; one value gives exactly 0.

    Uses log N - sum(n log n) / N, which avoids a second pass to compute the total N.
    """
    entropy = log2(F.sum(count)) - F.sum(count * log2(count)) / F.sum(count)
    return when(F.count(count) == 1, 0.0).otherwise(entropy)


def normalised_entropy(count: Column) -> Column:
    """Divide `entropy_bits` by its maximum for the number of distinct values; null if there are fewer than two."""
    return try_divide(entropy_bits(count), log2(F.count(count)))


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of the value, or null if `stddev` is below `MIN_STDDEV`."""
    return when(stddev >= MIN_STDDEV, (value - mean) / stddev)
