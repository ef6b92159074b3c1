"""Packet timing reports: inter-arrival times, peak throughput and burstiness across time scales.

To avoid sorting a whole trace in one task, packets are first aggregated by timestamp. The distinct timestamps are
then partitioned into buckets of a few seconds, whose row count is bounded by the clock's microsecond resolution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log2,
    max_by,
    min_by,
    posexplode,
    regr_slope,
    shiftright,
    struct,
    when,
)

from tracemill.functions.aggregates import sum_columns, volume_aggregates
from tracemill.functions.traffic import SECOND_US, time_bucket
from tracemill.operators.ordering import (
    with_block_id,
    with_magnitude_blocks,
    with_prior_max,
    with_running_sums,
)
from tracemill.operators.properties import parse_packet_properties
from tracemill.operators.skew import lookup_join
from tracemill.operators.statistics import profile_distribution
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_packets

PEAK_SLOT_US = 50_000


def profile_interarrival_times(packets: DataFrame) -> DataFrame:
    """Compute the count, moments and exact percentiles of packet inter-arrival times for each trace."""
    time_counts = (
        parse_packet_properties(packets, required=["time_us"])
        .groupBy("trace_id", "time_us")
        .count()
    )
    lagged = with_prior_max(
        with_block_id(time_counts, time_bucket(SECOND_US)),
        ["trace_id"],
        "time_us",
        "time_us",
    )
    # Each timestamp yields one gap from the previous timestamp, plus a zero gap per additional packet sharing it.
    gaps = lagged.selectExpr(
        "trace_id", "stack(2, time_us - prior_max, 1L, 0L, count - 1) AS (value, n)"
    )
    gap_counts = (
        gaps.filter("value IS NOT NULL AND n > 0")
        .groupBy("trace_id", "value")
        .agg(F.sum("n").alias("n"))
    )
    profiles = profile_distribution(with_magnitude_blocks(gap_counts), ["trace_id"])
    return (
        packets.select("trace_id")
        .distinct()
        .join(profiles, "trace_id", "left")
        .selectExpr(
            "trace_id",
            "coalesce(n, 0) AS gaps",
            "min_value AS min_us",
            "max_value AS max_us",
            "avg_value AS avg_us",
            "stdev_value AS stdev_us",
            "percentiles AS percentiles_us",
        )
    )


def find_peaks(packets: DataFrame, spans_sec: Sequence[int] = (1, 10)) -> DataFrame:
    """Find the interval with the most bytes per trace and span. Intervals start at a packet; ties go to the earliest.

    Totals over short time slots narrow down where the peak can start. As an interval slides through a candidate slot,
    packets leave it in that slot and enter it in the slot one span later, so only those two slots need sorting.
    """
    parsed = parse_packet_properties(packets, "size", required=["time_us"])
    per_time = parsed.groupBy(
        "trace_id", time_bucket(PEAK_SLOT_US).alias("slot"), "time_us"
    ).agg(*volume_aggregates())
    per_time = materialize(per_time, "instants")
    starts = _find_candidate_starts(
        per_time.groupBy("trace_id", "slot").agg(*sum_columns("packets", "bytes")),
        spans_sec,
    )
    span_slots = col("start.span_sec") * (SECOND_US // PEAK_SLOT_US)
    edge_slots = starts.withColumn(
        "slot", explode(array("start.slot", col("start.slot") + span_slots))
    )

    is_start = col("slot") == col("start.slot")
    offset_window = Window.partitionBy("trace_id", "start").orderBy(
        col("time_us") % PEAK_SLOT_US
    )
    preceding_window = offset_window.rangeBetween(Window.unboundedPreceding, -1)

    def sliding_sum(metric: str) -> Column:
        delta = F.sum(when(is_start, -col(metric)).otherwise(col(metric))).over(
            preceding_window
        )
        return (col(f"start.{metric}") + coalesce(delta, lit(0))).alias(metric)

    interval = struct(
        sliding_sum("bytes"),
        (-col("time_us")).alias("earliness"),
        sliding_sum("packets"),
    )
    intervals = (
        lookup_join(per_time, edge_slots, ["trace_id", "slot"])
        .withColumn("interval", interval)
        .filter(is_start)
    )
    peaks = intervals.groupBy("trace_id", "start.span_sec").agg(
        F.max("interval").alias("peak")
    )
    return peaks.select("trace_id", "span_sec", "peak.*").selectExpr(
        "trace_id",
        "span_sec",
        "-earliness AS start_us",
        "packets",
        "bytes",
        "8d * bytes / span_sec AS bits_per_sec",
    )


def _find_candidate_starts(
    slot_totals: DataFrame, spans_sec: Sequence[int]
) -> DataFrame:
    """Return a ``start`` struct for each slot where a span's peak may begin, with the span's volume from that slot.

    That volume is a lower bound for the interval starting at the slot's first packet. Adding one more slot gives an
    upper bound for any interval starting in the slot.
    """
    # Overlap each block with the start of the next so that every interval fits in one window partition.
    slots_per_second = SECOND_US // PEAK_SLOT_US
    overlap = max(spans_sec) * slots_per_second
    block = time_bucket(4 * overlap, "slot")
    blocks = when(
        col("slot") % (4 * overlap) < overlap, array(block, block - 1)
    ).otherwise(array(block))
    slot_window = Window.partitionBy("trace_id", "stretch").orderBy("slot")

    def sliding_sum(metric: str, num_slots: int) -> Column:
        # Subtract two running sums, because Spark would recompute a sliding frame for every row.
        sum_to_end = F.sum(metric).over(
            slot_window.rangeBetween(Window.unboundedPreceding, num_slots - 1)
        )
        sum_to_start = F.sum(metric).over(
            slot_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return sum_to_end - sum_to_start + col(metric)

    def build_start_struct(span_sec: int) -> Column:
        volumes = (
            sliding_sum(metric, span_sec * slots_per_second).alias(metric)
            for metric in ("packets", "bytes")
        )
        upper_bound = sliding_sum("bytes", span_sec * slots_per_second + 1).alias(
            "most"
        )
        return struct(lit(span_sec).alias("span_sec"), "slot", *volumes, upper_bound)

    starts = (
        slot_totals.withColumn("stretch", explode(blocks))
        .withColumn("starts", array(*map(build_start_struct, spans_sec)))
        .filter(col("stretch") == block)
        .select("trace_id", posexplode("starts").alias("span", "start"))
    )
    lower_bounds = starts.groupBy("trace_id", "span").agg(
        F.max("start.bytes").alias("assured")
    )
    return (
        starts.join(lower_bounds, ["trace_id", "span"])
        .filter("start.most >= assured")
        .select("trace_id", "start")
    )


def estimate_hurst(
    packets: DataFrame, octaves: Sequence[int] = range(17, 25)
) -> DataFrame:
    """Estimate the Hurst exponent of packet arrivals per trace: 0.5 if independent, near 1 if clustered.

    Uses the Haar wavelet estimator (Abry and Veitch, "Wavelet analysis of long-range-dependent traffic", 1998).
    At each octave j, adjacent slots of 2^j microseconds are paired. The *dispersion* is the sum of the squared
    differences of their counts, per packet. It is 1 for independent arrivals and grows as 2^(j(2H - 1)) in general.

    A pair only partly covered by the capture would dominate the result, so pairs that overlap the first or last 1% of
    packets are excluded. These cutoffs are robust to outlier timestamps. If no pairs remain, the estimates are null.
    """
    min_octave = min(octaves)
    parsed = parse_packet_properties(packets, required=["time_us"])
    slot_counts = parsed.groupBy(
        "trace_id", time_bucket(2**min_octave).alias("slot")
    ).agg(count("*").alias("n"))
    cumulative = with_running_sums(
        with_block_id(slot_counts, shiftright("slot", 12)), ["trace_id"], "slot", "n"
    )
    pairs = (
        cumulative.withColumn(
            "octave", explode(lit([octave - min_octave for octave in octaves]))
        )
        .groupBy("trace_id", "total_n", "octave", expr("shiftright(slot, octave + 1)"))
        .agg(
            F.sum("n").alias("n"),
            expr("sum(if(getbit(slot, octave) = 0, n, -n)) AS detail"),
            expr(
                "100 * least(min(cum_n - n), total_n - max(cum_n)) > total_n AS inside"
            ),
        )
    )
    dispersions = pairs.groupBy(
        "trace_id", col("total_n").alias("packets"), "octave"
    ).agg(
        expr(
            "sum(pow(detail, 2)) FILTER (WHERE inside) / sum(n) FILTER (WHERE inside) AS dispersion"
        )
    )
    return dispersions.groupBy("trace_id", "packets").agg(
        min_by("dispersion", "octave").alias("fine_dispersion"),
        max_by("dispersion", "octave").alias("coarse_dispersion"),
        ((1 + regr_slope(log2("dispersion"), "octave")) / 2).alias("hurst"),
    )


def traffic_self_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each trace's burstiness at time scales from a tenth of a second to half a minute."""
    return estimate_hurst(read_packets(spark, data_dir))


def interarrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of packet inter-arrival times for each trace."""
    return profile_interarrival_times(read_packets(spark, data_dir))


def peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trace's peak throughput over 1-second and 10-second sliding windows."""
    return find_peaks(read_packets(spark, data_dir))
