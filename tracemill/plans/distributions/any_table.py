"""Column profiling for arbitrary tables, using the same statistics as the trace profile.

Both profiles return one row per group and ``field``. Null keys form their own group, and a group with no
valid values has zero counts and null statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    nullif,
    posexplode,
    struct,
    to_date,
    when,
)

from tracemill.functions.aggregates import most_frequent_value
from tracemill.operators.ordering import with_range_blocks
from tracemill.operators.statistics import profile_distribution, frequency_aggregates
from tracemill.sources.tables import read_table

_NUMERIC_STATISTICS = (
    "n num_distinct min_value max_value avg_value var_value stdev_value percentiles entropy most_used "
    "frac_most_used"
).split()


def profile_numbers(
    df: DataFrame, group_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compute moments, exact percentiles, normalised entropy and the mode of the finite values in `fields`.

    Makes no assumptions about cardinality or skew: all values may be distinct and belong to a single group.
    """
    numeric_values = [col(field).try_cast("double") for field in fields]
    finite_values = [
        when(F.abs(value) < float("inf"), value + 0.0) for value in numeric_values
    ]
    counts = with_range_blocks(
        _count_values(df, group_cols, fields, finite_values), ["group", "value"]
    )
    return profile_distribution(counts, ["group"]).select(
        "group.*", *_NUMERIC_STATISTICS
    )


def profile_texts(
    df: DataFrame, group_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compute the distinct count, normalised entropy and mode of `fields`, comparing values as exact strings."""
    counts = _count_values(
        df, group_cols, fields, [col(field).cast("string") for field in fields]
    )
    profiles = counts.groupBy("group").agg(
        *frequency_aggregates(), most_frequent_value("value").alias("most_used")
    )
    return profiles.select(
        "group.*", "n", "num_distinct", "entropy", "most_used", "frac_most_used"
    )


def _count_values(
    df: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[str],
    values: Sequence[Column],
) -> DataFrame:
    """Build a frequency table keyed by a ``group`` struct of `group_cols` and field. Null values get a null ``n``."""
    # Temporarily alias the grouping columns by position to avoid collisions with internal column names.
    keys = {f"key_{i}": name for i, name in enumerate(group_cols)}
    unpivoted = df.select(
        *(col(name).alias(key) for key, name in keys.items()),
        posexplode(array(*values)).alias("index", "value"),
    )
    counts = unpivoted.groupBy(*keys, "index", "value").agg(
        nullif(count("value"), lit(0)).alias("n")
    )
    field = lit(list(fields))[col("index")].alias("field")
    group = struct(*(col(key).alias(name) for key, name in keys.items()), field)
    return counts.select(group.alias("group"), "value", "n")


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the quantities, prices, discounts and taxes of order lines by return flag."""
    fields = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    return profile_numbers(
        read_table(spark, data_dir, "lineitem"), ["l_returnflag"], fields
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and properties of events by calendar date."""
    events = read_table(spark, data_dir, "events").withColumn(
        "event_date", to_date("ts")
    )
    return profile_texts(events, ["event_date"], ["event_type", "props"])
