"""Live views of a packet feed: windowed volume, field profiles, sessions and fan-out alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    timestamp_micros,
    unix_seconds,
    window,
)

from tracemill.functions.aggregates import sum_columns, volume_aggregates
from tracemill.functions.traffic import SECOND_US, is_syn, minute_start
from tracemill.operators.batches import iter_id_batches
from tracemill.operators.counts import count_values_partial
from tracemill.operators.ordering import with_magnitude_blocks, top_n_per_group
from tracemill.operators.properties import ENDPOINTS, parse_packet_properties
from tracemill.operators.sessions import bursts, join_bursts
from tracemill.operators.statistics import profile_distribution
from tracemill.schema import MEASURED_FIELDS, PROTOCOLS
from tracemill.sources.tables import Table
from tracemill.streaming.feeds import start
from tracemill.streaming.live_tables import LiveTable, TraceSummary, cached


def track_window_traffic(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain volume and protocol counts per trace over one-minute windows that slide every 20 seconds.

    A trace has only about 50 windows, so Spark can keep them all as state and needs no watermark: a late packet
    simply updates its windows.
    """
    parsed_df = parse_packet_properties(
        feed, "size", "protocol", "flags", required=["time_us"]
    )
    counts = parsed_df.groupBy(
        "trace_id", window(timestamp_micros("time_us"), "60 seconds", "20 seconds")
    ).agg(
        *volume_aggregates(),
        *(
            count_if(col("protocol") == code).alias(name)
            for name, code in PROTOCOLS.items()
        ),
        count_if(is_syn()).alias("opening"),
    )
    windows = counts.select(
        "trace_id",
        unix_seconds("window.start").alias("window_sec"),
        *counts.columns[2:],
    )
    table = Table(feed.sparkSession, f"{folder}/result", windows.schema, ["trace_id"])

    def upsert(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            for trace_ids in iter_id_batches(batch_df.select("trace_id").distinct()):
                updates_df = batch_df.filter(col("trace_id").isin(trace_ids))
                unchanged_df = table.read(trace_ids).join(
                    updates_df, ["trace_id", "window_sec"], "left_anti"
                )
                table.replace_small(unchanged_df.unionByName(updates_df))

    return LiveTable(
        start(windows, f"{folder}/checkpoint", upsert, interval, "update"), table
    )


def track_field_profiles(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain exact statistics for each trace's measured fields as its packets arrive."""
    stat_cols = [
        "n",
        "num_distinct",
        "min_value",
        "max_value",
        "avg_value",
        "var_value",
        "entropy",
        "most_used",
    ]
    keys = ["trace_id", "field"]

    def count_field_values(packets: DataFrame) -> DataFrame:
        return count_values_partial(packets, ["trace_id"], MEASURED_FIELDS)

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys, "value").agg(*sum_columns("n"))

    def compute_profiles(counts: DataFrame) -> DataFrame:
        return profile_distribution(with_magnitude_blocks(counts), keys).select(
            *keys, *stat_cols
        )

    measured_df = feed.select("trace_id", *MEASURED_FIELDS)
    return TraceSummary(
        measured_df,
        folder,
        keys,
        count_field_values,
        merge_counts,
        compute_profiles,
        ["value"],
    ).maintain(interval)


def track_sessions(
    feed: DataFrame, folder: str, interval: str | None = None, idle_sec: int = 30
) -> LiveTable:
    """Maintain bidirectional sessions per host pair, merging two sessions when a late packet bridges their gap."""
    parsed_df = parse_packet_properties(feed, "size", required=["time_us", *ENDPOINTS])
    host_pairs = parsed_df.withColumns(
        {"host_a": least(*ENDPOINTS), "host_b": greatest(*ENDPOINTS)}
    )
    keys = ["trace_id", "host_a", "host_b"]
    gap_us = idle_sec * SECOND_US

    def build_sessions(packets: DataFrame) -> DataFrame:
        packets_from_a = count_if(col("source") == col("host_a")).alias(
            "packets_from_a"
        )
        return bursts(packets, keys, gap_us, *volume_aggregates(), packets_from_a)

    def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
        return join_bursts(
            partial_sessions,
            keys,
            gap_us,
            *sum_columns("packets", "bytes", "packets_from_a"),
        )

    return TraceSummary(
        host_pairs,
        folder,
        keys,
        build_sessions,
        merge_sessions,
        lambda sessions: sessions,
    ).maintain(interval)


def track_fanout(
    feed: DataFrame, folder: str, interval: str | None = None, least_targets: int = 15
) -> LiveTable:
    """Emit one alert per source and minute with connection attempts to at least `least_targets` address/port pairs.

    ``alert_us`` is the time at which the threshold was reached. Late packets update the alert in place.
    """
    parsed_df = parse_packet_properties(
        feed, required=["time_us", *ENDPOINTS, "dst_port", "flags"]
    )
    syn_packets = parsed_df.filter(is_syn()).withColumn("minute_sec", minute_start())
    keys = ["trace_id", "minute_sec", "source"]
    target_cols = ["destination", "dst_port"]

    def get_first_attempts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, *target_cols).agg(F.min("time_us").alias("time_us"))

    def build_alerts(first_attempts: DataFrame) -> DataFrame:
        target_counts = first_attempts.groupBy(*keys).agg(
            count("time_us").alias("targets")
        )
        threshold_crossings = top_n_per_group(
            first_attempts, keys, least_targets, "time_us"
        ).filter(col("position") == least_targets)
        return target_counts.join(
            threshold_crossings.select(*keys, col("time_us").alias("alert_us")), keys
        )

    return TraceSummary(
        syn_packets,
        folder,
        keys,
        get_first_attempts,
        get_first_attempts,
        build_alerts,
        target_cols,
    ).maintain(interval)
