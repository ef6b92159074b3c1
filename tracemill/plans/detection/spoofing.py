"""Detect source address spoofing from unsolicited replies and inconsistent hop counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    lit,
    map_from_arrays,
    when,
)

from tracemill.functions.aggregates import total, sum_columns, volume_aggregates
from tracemill.operators.properties import ENDPOINTS, PORTS, parse_packet_properties
from tracemill.schema import PROTOCOLS
from tracemill.sources.tables import read_packets

# UDP services whose replies are much larger than their requests, keyed by port.
AMPLIFIER_PORTS = {
    19: "chargen",
    53: "dns",
    123: "ntp",
    161: "snmp",
    389: "cldap",
    1900: "ssdp",
    11211: "memcached",
}

# Default initial TTLs used by operating systems.
INITIAL_TTLS = (32, 64, 128, 255)


def find_reflection_victims(packets: DataFrame, min_reflectors: int = 15) -> DataFrame:
    """Find hosts that receive unsolicited replies from many servers, per trace and amplification ``service``.

    ``reflectors`` is the number of such servers. The volume and time range cover only their replies.
    """
    parsed = parse_packet_properties(
        packets, "protocol", "size", "time_us", required=[*ENDPOINTS, *PORTS]
    )
    ports = list(AMPLIFIER_PORTS)
    uses_amplifier_port = col("src_port").isin(ports) | col("dst_port").isin(ports)
    # Key both directions by client so that requests and replies share a group, avoiding a self-join.
    exchanges = parsed.filter(
        (col("protocol") == PROTOCOLS["udp"]) & uses_amplifier_port
    ).selectExpr(
        "*",
        "stack(2, source, destination, dst_port, true, destination, source, src_port, false)"
        " AS (victim, server, port, asked)",
    )
    unsolicited = (
        exchanges.filter(col("port").isin(ports))
        .groupBy("trace_id", "victim", "port", "server")
        .agg(
            *volume_aggregates(),
            expr("min(time_us) first_us"),
            expr("max(time_us) last_us"),
            expr("bool_or(asked) asked"),
        )
        .filter("NOT asked")
    )
    service = map_from_arrays(lit(ports), lit(list(AMPLIFIER_PORTS.values())))[
        col("port")
    ]
    return (
        unsolicited.groupBy("trace_id", "victim", service.alias("service"))
        .agg(
            count("*").alias("reflectors"),
            *sum_columns("packets", "bytes"),
            F.min("first_us").alias("first_us"),
            F.max("last_us").alias("last_us"),
        )
        .filter(col("reflectors") >= min_reflectors)
    )


def count_hops(packets: DataFrame, tolerance: int = 3) -> DataFrame:
    """Compute hop count statistics per trace and source.

    ``usual_hops`` is the most frequent hop count, with ties resolved to the largest. ``suspect_packets`` counts
    packets that deviate from it by more than `tolerance` hops. An attacker can spoof an address but not the number
    of routers on the path, which is inferred from the TTL (Jin, Wang and Shin, "Hop-count filtering", 2003).
    """
    ttl = col("ttl")
    hops = coalesce(
        *(when(ttl <= initial_ttl, initial_ttl - ttl) for initial_ttl in INITIAL_TTLS)
    )
    parsed = parse_packet_properties(packets, required=["source", "ttl"]).filter(
        ttl <= max(INITIAL_TTLS)
    )
    counts = parsed.groupBy("trace_id", "source", hops.alias("hops")).agg(
        count("*").alias("n")
    )
    # A source has at most 127 distinct hop counts, so window partitions stay small regardless of traffic volume.
    frequency_window = Window.partitionBy("trace_id", "source").orderBy(
        desc("n"), desc("hops")
    )
    with_mode = counts.withColumn("usual_hops", first("hops").over(frequency_window))
    is_suspect = F.abs(col("hops") - col("usual_hops")) > tolerance
    return with_mode.groupBy("trace_id", "source", "usual_hops").agg(
        F.min("hops").alias("min_hops"),
        F.max("hops").alias("max_hops"),
        F.sum("n").alias("packets"),
        total(when(is_suspect, col("n"))).alias("suspect_packets"),
    )


def udp_reflection_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts flooded with replies to UDP requests that spoofed their address."""
    return find_reflection_victims(read_packets(spark, data_dir))


def source_hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hop counts per source to detect addresses used from multiple network locations."""
    return count_hops(read_packets(spark, data_dir))
