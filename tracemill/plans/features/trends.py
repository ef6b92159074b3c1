"""Track features over time against rolling baselines of recent days or traces."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tracemill.functions.aggregates import z_score
from tracemill.functions.names import trace_date
from tracemill.operators.ordering import explode_trailing_windows, with_row_number
from tracemill.plans.features.extraction import trace_feature_vectors
from tracemill.plans.features.matrix import unpivot_features
from tracemill.plans.features.vector import SHARE_DENOMINATORS, count_packets_by_kind
from tracemill.schema import FEATURE_SCHEMA
from tracemill.sources.tables import read_packets

# Entropies and shares do not scale with trace size, so they are comparable across traces of any size.
SCALE_INVARIANT_FEATURES = [
    name for name in FEATURE_SCHEMA.names if name.startswith(("entropy_", "frac_"))
]


def compute_daily_shares(packets: DataFrame) -> DataFrame:
    """Compute the daily share of each packet ``kind``, and its pooled share over the last seven days with captures."""
    daily_counts = count_packets_by_kind(
        packets.withColumn("trace_date", trace_date()), ["trace_date"]
    )
    stack_args = ", ".join(
        f"'{kind}', {kind}, {denominator}"
        for kind, denominator in SHARE_DENOMINATORS.items()
    )
    counts = daily_counts.selectExpr(
        "trace_date",
        f"stack({len(SHARE_DENOMINATORS)}, {stack_args}) AS (kind, n, base)",
    )
    # Window partitions stay small: one row per day for each kind, regardless of traffic volume.
    window = (
        Window.partitionBy("kind")
        .orderBy("trace_date")
        .rowsBetween(-6, Window.currentRow)
    )
    return counts.withColumns(
        {
            "share": try_divide("n", "base"),
            "share_7": try_divide(F.sum("n").over(window), F.sum("base").over(window)),
        }
    )


def compare_with_baseline(
    vectors: DataFrame,
    window_size: int = 14,
    min_periods: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Score scale-invariant features against the previous `window_size` traces; ``alert`` if abs(z) > `z_threshold`."""
    numbered = with_row_number(
        vectors.select("trace_id", *SCALE_INVARIANT_FEATURES), [], "trace_id"
    )
    values = unpivot_features(
        numbered, SCALE_INVARIANT_FEATURES, "trace_id", "position"
    )
    prior_value = when(col("age") > 0, col("value"))
    has_min_periods = count(prior_value) >= min_periods
    baselines = (
        explode_trailing_windows(values, window_size)
        .groupBy("position", "feature")
        .agg(
            count(prior_value).cast("int").alias("baseline_n"),
            when(has_min_periods, avg(prior_value)).alias("baseline_avg"),
            when(has_min_periods, stddev_pop(prior_value)).alias("baseline_stdev"),
        )
    )
    z = z_score(col("value"), col("baseline_avg"), col("baseline_stdev"))
    return values.join(baselines, ["position", "feature"]).select(
        "trace_id",
        "feature",
        "value",
        "baseline_n",
        "baseline_avg",
        "baseline_stdev",
        z.alias("z"),
        coalesce(F.abs(F.round(z, 6)) > z_threshold, lit(False)).alias("alert"),
    )


def traffic_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily protocol, IP version and TCP flag shares."""
    return compute_daily_shares(read_packets(spark, data_dir))


def feature_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag traces whose entropies or shares deviate from the rolling baseline of preceding traces."""
    return compare_with_baseline(trace_feature_vectors(spark, data_dir))
