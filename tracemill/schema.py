"""Schemas for packets and per-trace feature vectors."""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The tab-separated fields of a line in a trace file, in file order.
PACKET_FIELDS = tuple("""
    time_epoch frame_len ip_proto ip_len ip_ttl ip_version tcp_dstport tcp_srcport tcp_flags
    tcp_flags_ack tcp_flags_cwr tcp_flags_fin tcp_flags_ecn tcp_flags_ns tcp_flags_push tcp_flags_syn
    tcp_flags_urg tcp_len tcp_winsize udp_srcport udp_dstport ip_src ip_dst
    """.split())

# The fields whose full distribution is profiled, in feature order.
MEASURED_FIELDS = tuple("""
    frame_len ip_proto ip_len ip_ttl tcp_dstport tcp_srcport tcp_len tcp_winsize udp_dstport udp_srcport
    tcp_flags
    """.split())
PORT_FIELDS = ("tcp_dstport", "tcp_srcport", "udp_dstport", "udp_srcport")
ADDRESS_FIELDS = ("ip_src", "ip_dst")

# The fields whose distinct values are counted, in feature order.
COUNTED_FIELDS = ("ip_proto", *PORT_FIELDS, *ADDRESS_FIELDS, "tcp_flags")

# The TCP flag bitmasks, and the flags that also have a dedicated column.
FLAG_BITS = {
    "fin": 1,
    "syn": 2,
    "rst": 4,
    "push": 8,
    "ack": 16,
    "urg": 32,
    "ecn": 64,
    "cwr": 128,
    "ns": 256,
}
SINGLE_FLAGS = ("ack", "cwr", "fin", "ecn", "ns", "push", "syn", "urg")

# The IP protocol numbers that have dedicated features.
PROTOCOLS = {"icmp": 1, "tcp": 6, "udp": 17, "gre": 47}

# The percentiles reported for every distribution.
PERCENTS = (1, 2, 5, 10, 15, 20, 25, 50, 75, 90, 95, 97, 99)


def _feature_columns() -> Iterator[tuple[str, DataType]]:
    double_type = DoubleType()
    int_type = IntegerType()
    yield from [("vol", double_type), ("num_pkts", int_type)]
    for field in MEASURED_FIELDS:
        for statistic in (
            "min",
            "max",
            "avg",
            "var",
            "stdev",
            "percentiles",
            "entropy",
        ):
            yield f"{statistic}_{field}", (
                ArrayType(double_type) if statistic == "percentiles" else double_type
            )
    yield from [("frac_ipv4", double_type), ("frac_ipv6", double_type)]
    yield from ((f"num_{field}", int_type) for field in COUNTED_FIELDS)
    for field in PORT_FIELDS + ADDRESS_FIELDS:
        yield f"most_used_{field}", LongType() if field in ADDRESS_FIELDS else int_type
        yield f"frac_most_used_{field}", double_type
    yield from ((f"frac_tcp_flags_{flag}", double_type) for flag in SINGLE_FLAGS)
    for protocol in PROTOCOLS:
        yield from [
            (f"num_{protocol}_pkts", int_type),
            (f"frac_{protocol}_pkts", double_type),
        ]


def text_columns(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


PACKET_SCHEMA = StructType(text_columns("trace_id", *PACKET_FIELDS))
FEATURE_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in _feature_columns()]
)
