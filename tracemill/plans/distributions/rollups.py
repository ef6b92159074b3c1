"""Exact daily, monthly and archive-wide rollups of header field statistics, computed in one pass over the packets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from tracemill.functions.names import trace_month
from tracemill.operators.counts import count_values_partial, count_tokens, value_counts
from tracemill.operators.ordering import with_magnitude_blocks, sum_by_magnitude_block
from tracemill.operators.periods import ROLLUP_LEVELS, roll_up
from tracemill.operators.statistics import (
    counts_to_moments,
    profile_distribution,
    explode_percentiles,
    pool_moments,
)
from tracemill.schema import ADDRESS_FIELDS, COUNTED_FIELDS, MEASURED_FIELDS
from tracemill.sources.tables import read_packets

_PERIOD_FIELD_KEY = ["level", "period", "field"]


def roll_up_moments(packets: DataFrame) -> DataFrame:
    """Compute count, sum, min, max, mean, and population variance and stddev per measured field at every level."""
    moments = counts_to_moments(value_counts(packets, ["trace_id"], MEASURED_FIELDS))
    per_block = pool_moments(
        with_magnitude_blocks(moments), ["trace_id", "field", "block"]
    )
    per_trace = pool_moments(per_block, ["trace_id", "field"])
    return roll_up(
        per_trace, lambda df: pool_moments(df, ["period", "field"])
    ).selectExpr(
        *_PERIOD_FIELD_KEY,
        "coalesce(n, 0) AS n",
        "coalesce(total, 0) AS total",
        "min_value",
        "max_value",
        "total / n AS avg_value",
        "squares / n AS var_value",
        "sqrt(squares / n) AS stdev_value",
    )


def roll_up_distinct_counts(packets: DataFrame) -> DataFrame:
    """Count distinct protocols, ports, TCP flag combinations and address strings at every rollup level.

    Each value is counted only at its first occurrence in a period. A single shuffle of the values (one row per
    trace and raw token) therefore serves all four levels, and the rollup reduces to a sum.
    """
    is_address = col("field").isin(*ADDRESS_FIELDS)
    # Unparseable tokens are also keyed by text. They are not counted, but must not collapse into one partition key.
    occurrences = count_tokens(packets, ["trace_id"], COUNTED_FIELDS).select(
        "trace_id",
        "field",
        when(is_address | isnull("value"), col("token")).alias("text"),
        when(~is_address, col("value")).alias("value"),
    )
    is_valid = when(is_address, isnotnull("text")).otherwise(isnotnull("value"))
    last_seen = lag("trace_id").over(
        Window.partitionBy("field", "text", "value").orderBy("trace_id")
    )
    first_seen_counts = (
        count_if(
            is_valid
            & (isnull("last_seen") | (to_period("last_seen") != to_period("trace_id")))
        ).alias(level)
        for level, to_period in ROLLUP_LEVELS.items()
    )
    per_trace = (
        occurrences.withColumn("last_seen", last_seen)
        .groupBy("trace_id", "field")
        .agg(*first_seen_counts)
    )
    period_structs = (
        struct(
            lit(level).alias("level"),
            to_period("trace_id").alias("period"),
            col(level).alias("firsts"),
        )
        for level, to_period in ROLLUP_LEVELS.items()
    )
    return (
        per_trace.select("field", inline(array(*period_structs)))
        .groupBy(*_PERIOD_FIELD_KEY)
        .agg(F.sum("firsts").alias("num_distinct"))
    )


def compute_pooled_percentiles(packets: DataFrame) -> DataFrame:
    """Compute exact percentiles of each measured field per month and across all months."""
    monthly_counts = count_values_partial(
        packets.withColumn("period", trace_month()), ["period"], MEASURED_FIELDS
    )
    levels_expr = "stack(2, 'month', period, 'all', 'all') AS (level, period)"
    counts = sum_by_magnitude_block(
        monthly_counts.selectExpr(levels_expr, "field", "value", "n"), _PERIOD_FIELD_KEY
    )
    return explode_percentiles(
        profile_distribution(counts, _PERIOD_FIELD_KEY), *_PERIOD_FIELD_KEY
    )


def field_moments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments of each measured field at the trace, day, month and archive levels."""
    return roll_up_moments(read_packets(spark, data_dir))


def distinct_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts at the trace, day, month and archive levels."""
    return roll_up_distinct_counts(read_packets(spark, data_dir))


def archive_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature vector's percentiles per month and for the whole archive."""
    return compute_pooled_percentiles(read_packets(spark, data_dir))
