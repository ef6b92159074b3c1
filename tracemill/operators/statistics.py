"""Exact statistics over frequency tables, which have one row per group and distinct ``value`` with its count ``n``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode, when

from tracemill.functions.aggregates import normalised_entropy, total
from tracemill.operators.ordering import with_running_sums
from tracemill.schema import PERCENTS


def frequency_aggregates() -> list[Column]:
    """Return order-independent aggregates that work for any value type. Rows with a null ``n`` are ignored."""
    return [
        total("n").alias("n"),
        count("n").alias("num_distinct"),
        normalised_entropy(col("n")).alias("entropy"),
        (F.max("n") / F.sum("n")).alias("frac_most_used"),
    ]


def profile_distribution(
    blocked_df: DataFrame, keys: Sequence[str], percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute summary statistics for each group of a numeric frequency table with a ``block`` column.

    Returns the `frequency_aggregates`, the mode as ``most_used`` (largest value on ties), ``total``, ``min_value``,
    ``max_value``, ``avg_value``, the population ``var_value`` and ``stdev_value``, and ``percentiles``: for each
    percent, the smallest value with at least that share of the values at or below it (nearest rank). Spark prunes
    unused columns, so they are not computed.
    """
    cumulative_df = with_running_sums(
        blocked_df.withColumn("mass", expr("n * double(value)")),
        keys,
        "value",
        "n",
        "mass",
    )
    # Sum squared deviations from the mean; E[x^2] - E[x]^2 suffers catastrophic cancellation on large values.
    variance_sql = (
        "if(count(n) = 1, 0d, sum(n * pow(value - total_mass / total_n, 2)) / sum(n))"
    )
    percentiles_sql = ", ".join(
        f"min(value) FILTER (WHERE cum_n * 100 >= total_n * {p})" for p in percents
    )
    return cumulative_df.groupBy(*keys).agg(
        *frequency_aggregates(),
        expr("max(value) FILTER (WHERE n = max_n) AS most_used"),
        total("mass").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        expr("if(count(n) = 1, double(min(value)), sum(mass) / sum(n)) AS avg_value"),
        expr(f"{variance_sql} AS var_value"),
        expr(f"sqrt({variance_sql}) AS stdev_value"),
        expr(f"if(count(n) > 0, array({percentiles_sql}), NULL) AS percentiles"),
    )


def explode_percentiles(profiles_df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``percentiles`` into one row per percentile, with `columns`, ``p``, ``n`` and ``value``."""
    exploded_df = profiles_df.select(
        "*", posexplode("percentiles").alias("index", "value")
    )
    return exploded_df.select(
        *columns, lit(list(PERCENTS))[col("index")].alias("p"), "n", "value"
    )


def counts_to_moments(counts_df: DataFrame) -> DataFrame:
    """Add the moment columns that `pool_moments` expects to each row of a frequency table."""
    value = col("value")
    return counts_df.withColumns(
        {
            "total": value * col("n"),
            "min_value": value,
            "max_value": value,
            "squares": lit(0.0),
        }
    )


def pool_moments(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``n``, ``total``, ``min_value``, ``max_value`` and ``squares`` (sum of squared deviations) by group.

    Each group is processed in one task, so aggregate in stages to limit fan-in: values, blocks, traces, days.
    """
    group_window = Window.partitionBy(*keys)
    mean_delta = col("total") / col("n") - F.sum("total").over(group_window) / F.sum(
        "n"
    ).over(group_window)
    recentred_df = moments_df.withColumn(
        "squares", col("squares") + col("n") * F.pow(mean_delta, 2)
    )
    return recentred_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        when(F.min("min_value") == F.max("max_value"), 0.0)
        .otherwise(F.sum("squares"))
        .alias("squares"),
    )
