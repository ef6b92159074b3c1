"""Typed packet properties parsed from the outermost headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tracemill.functions.tokens import (
    address,
    first_token,
    hex_word,
    microseconds,
    evaluate_once,
    whole_number,
)
from tracemill.schema import PROTOCOLS

PROPERTIES = (
    "time_us",
    "size",
    "protocol",
    "source",
    "destination",
    "src_port",
    "dst_port",
    "flags",
)
ENDPOINTS = ("source", "destination")
PORTS = ("src_port", "dst_port")

# Properties are parsed in this order, and Spark applies each filter as early as possible. A report on connection
# attempts or UDP therefore never parses the addresses and timestamps of other packets.
_PROPERTY_PARSERS = {
    "protocol": whole_number,
    "flags": hex_word,
    "src_port": whole_number,
    "dst_port": whole_number,
    "source": address,
    "destination": address,
    "time_us": microseconds,
    "size": whole_number,
    "ttl": whole_number,
}


def parse_packet_properties(
    packets_df: DataFrame, *optional: str, required: Sequence[str] = ()
) -> DataFrame:
    """Return ``trace_id`` and the requested `PROPERTIES` or ``ttl``, dropping packets with a null `required` one.

    Unparseable values become null. Ports are only parsed for TCP and UDP, and flags only for TCP. Properties
    that already exist as columns are reused, so reports can share a single parsing pass.
    """
    names = [*required, *optional]
    missing = set(names) - set(packets_df.columns)
    if missing & {"flags", *PORTS}:
        missing.add("protocol")
    for name, parse in _PROPERTY_PARSERS.items():
        if name in missing:
            packets_df = packets_df.withColumn(
                name, _raw_property_column(name)
            ).withColumn(name, evaluate_once(parse(col(name))))
    parsed_df = packets_df.select("trace_id", *names)
    return (
        parsed_df.filter(" AND ".join(f"{name} IS NOT NULL" for name in required))
        if required
        else parsed_df
    )


def _raw_property_column(name: str) -> Column:
    protocol = col("protocol")
    match name:
        case "time_us":
            return col("time_epoch")
        case "size":
            return col("frame_len")
        case "protocol":
            return first_token(col("ip_proto"))
        case "ttl":
            return first_token(col("ip_ttl"))
        case "source":
            return first_token(col("ip_src"))
        case "destination":
            return first_token(col("ip_dst"))
        case "src_port" | "dst_port":
            suffix = name.replace("_", "")
            tcp_port = when(protocol == PROTOCOLS["tcp"], col(f"tcp_{suffix}"))
            return first_token(
                tcp_port.when(protocol == PROTOCOLS["udp"], col(f"udp_{suffix}"))
            )
        case "flags":
            return first_token(when(protocol == PROTOCOLS["tcp"], col("tcp_flags")))
