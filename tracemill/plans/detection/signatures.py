"""Rule-based detectors for the most common attacks: scans, SYN floods and ICMP floods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    when,
)

from tracemill.functions.aggregates import most_frequent_value, total, volume_aggregates
from tracemill.functions.traffic import is_syn, minute_start
from tracemill.operators.properties import ENDPOINTS, PORTS, parse_packet_properties
from tracemill.plans.traffic.flows import select_handshake_packets
from tracemill.schema import PROTOCOLS
from tracemill.sources.tables import read_packets


def find_scanners(packets: DataFrame, least_unanswered: int = 15) -> DataFrame:
    """Find sources in each trace that probed many targets (address and port), at least half of which never replied.

    ``kind`` is ``net_scan`` if the unanswered targets span at least as many hosts as ports, otherwise ``port_scan``.
    """
    handshakes = select_handshake_packets(
        parse_packet_properties(packets, *PORTS, required=[*ENDPOINTS, "flags"])
    )
    targets = (
        handshakes.filter(isnotnull("dst_port"))
        .groupBy("trace_id", *ENDPOINTS, "dst_port")
        .agg(bool_or("opening").alias("tried"), bool_and("opening").alias("silent"))
        .filter("tried")
    )
    is_unanswered = col("silent")
    num_unanswered = col("unanswered")
    return (
        targets.groupBy("trace_id", "source")
        .agg(
            count("*").alias("targets"),
            count_if(is_unanswered).alias("unanswered"),
            count_distinct(when(is_unanswered, col("destination"))).alias("hosts"),
            count_distinct(when(is_unanswered, col("dst_port"))).alias("ports"),
        )
        .filter(
            (num_unanswered >= least_unanswered)
            & (num_unanswered * 2 >= col("targets"))
        )
        .withColumn(
            "kind",
            when(col("hosts") >= col("ports"), "net_scan").otherwise("port_scan"),
        )
    )


def find_flooded_hosts(
    packets: DataFrame, least_sources: int = 15, least_percent: int = 80
) -> DataFrame:
    """Find the minutes in which a host's inbound TCP traffic is mostly SYN packets from many sources."""
    parsed = parse_packet_properties(
        packets, "dst_port", required=["time_us", *ENDPOINTS, "flags"]
    )
    keys = ["trace_id", "minute_sec", "destination"]
    attempts = parsed.withColumns(
        {
            "minute_sec": minute_start(),
            **{name: when(is_syn(), col(name)) for name in ("source", "dst_port")},
        }
    )
    # Grouping sets count each destination's packets by SYN source and by target port in a single pass.
    counts = attempts.groupingSets(
        [[*keys, "source"], [*keys, "dst_port"]], *keys, "source", "dst_port"
    ).agg(count("*").alias("n"), (grouping("source") == 0).alias("by_source"))
    return (
        counts.groupBy(*keys)
        .agg(
            total(when(col("by_source"), col("n"))).alias("packets"),
            total(when(isnotnull("source"), col("n"))).alias("opening_packets"),
            count("source").alias("sources"),
            most_frequent_value("dst_port").alias("top_port"),
        )
        .filter(col("sources") >= least_sources)
        .filter(col("opening_packets") * 100 >= col("packets") * least_percent)
    )


def find_pinged_hosts(
    packets: DataFrame, least_packets: int = 15, least_percent: int = 80
) -> DataFrame:
    """Find the minutes in which a host receives many ICMP packets and little else, even from a single source."""
    parsed = parse_packet_properties(
        packets, "size", required=["time_us", *ENDPOINTS, "protocol"]
    )
    icmp_source = when(col("protocol") == PROTOCOLS["icmp"], col("source")).alias(
        "pinger"
    )
    counts = parsed.groupBy("trace_id", minute_start(), "destination", icmp_source).agg(
        *volume_aggregates()
    )
    return (
        counts.groupBy("trace_id", "minute_sec", "destination")
        .agg(
            total("packets").alias("packets"),
            *(
                total(when(isnotnull("pinger"), col(name))).alias(f"icmp_{name}")
                for name in ("packets", "bytes")
            ),
            count("pinger").alias("sources"),
            most_frequent_value("pinger", "packets").alias("top_source"),
        )
        .filter(col("icmp_packets") >= least_packets)
        .filter(col("icmp_packets") * 100 >= col("packets") * least_percent)
    )


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that scan ports or networks."""
    return find_scanners(read_packets(spark, data_dir))


def syn_flood_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts targeted by a SYN flood, per minute."""
    return find_flooded_hosts(read_packets(spark, data_dir))


def ping_flood_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts targeted by an ICMP flood, per minute."""
    return find_pinged_hosts(read_packets(spark, data_dir))
