"""Baseline packets per minute for each destination host, with outliers removed by sigma clipping."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    lit,
    size,
    struct,
    when,
)

from tracemill.functions.traffic import minute_start
from tracemill.operators.properties import parse_packet_properties
from tracemill.sources.tables import read_packets

# Enough integer precision to compare values exactly at the clipping threshold without rounding error.
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def sigma_clip_minute_counts(packets_df: DataFrame, num_sigmas: int = 3) -> DataFrame:
    """Per destination, drop minutes more than `num_sigmas` standard deviations from the mean until convergence.

    Each host's per-minute packet counts are aggregated into a histogram, so clipping iterates within a single
    row instead of shuffling on every pass. The histogram stays small: k distinct counts require at least
    k(k+1)/2 packets and k minutes.
    """
    parsed_df = parse_packet_properties(packets_df, required=["time_us", "destination"])
    per_minute_df = parsed_df.groupBy("destination", minute_start()).agg(
        count("*").alias("packets")
    )
    bins_df = per_minute_df.groupBy("destination", "packets").agg(
        count("*").alias("minutes")
    )
    histograms_df = bins_df.groupBy("destination").agg(
        F.sum("minutes").alias("minutes"),
        collect_list(struct("packets", "minutes")).alias("bars"),
    )

    def clip_once(state: Column, _: Column) -> Column:
        n, total, scaled_variance = (
            state["sums"][name] for name in ("n", "total", "spread")
        )
        # |x - mean| <= num_sigmas * stddev, with both sides squared and multiplied by n^2.
        inliers = F.filter(
            state["bars"],
            lambda bin_: _squared(n * bin_["packets"] - total)
            <= num_sigmas**2 * scaled_variance,
        )
        return when(size(state["bars"]) == state["size_before"], state).otherwise(
            _clipping_state(inliers, size(state["bars"]), state["passes"] + 1)
        )

    # Every pass except the last removes at least one bin, so one pass per bin guarantees convergence.
    initial_state = _clipping_state(col("bars"), lit(0), lit(0))
    return histograms_df.withColumn(
        "last", aggregate("bars", initial_state, clip_once)
    ).selectExpr(
        "destination",
        "minutes",
        "bigint(last.sums.n) AS kept",
        "last.passes - 1 AS rounds",
        "double(last.sums.total) / double(last.sums.n) AS avg_packets",
        "sqrt(last.sums.spread) / double(last.sums.n) AS stdev_packets",
    )


def _clipping_state(bins: Column, prev_num_bins: Column, passes: Column) -> Column:
    """Build the iteration state: a histogram with its count ``n``, ``total`` and ``spread`` (n^2 * variance)."""

    def add_bin(acc: Column, bin_: Column) -> Column:
        minutes = bin_["minutes"].cast(_EXACT_DECIMAL_TYPE)
        packets = bin_["packets"]
        return array(
            acc[0] + minutes,
            acc[1] + minutes * packets,
            acc[2] + minutes * packets * packets,
        )

    def finish(acc: Column) -> Column:
        n, total, sum_squares = acc[0], acc[1], acc[2]
        return struct(
            n.alias("n"),
            total.alias("total"),
            (n * sum_squares - _squared(total)).alias("spread"),
        )

    sums = aggregate(
        bins, lit([0, 0, 0]).cast(f"array<{_EXACT_DECIMAL_TYPE}>"), add_bin, finish
    )
    return struct(
        bins.alias("bars"),
        sums.alias("sums"),
        prev_num_bins.alias("size_before"),
        passes.alias("passes"),
    )


def _squared(value: Column) -> Column:
    return value * value


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's baseline inbound packet rate, excluding outliers such as floods."""
    return sigma_clip_minute_counts(read_packets(spark, data_dir))
