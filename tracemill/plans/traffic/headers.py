"""Typed views of the packet store's string columns: one row per packet, or one per nested IP header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    size,
)

from tracemill.functions.names import trace_date
from tracemill.functions.tokens import address, microseconds, number, tokens
from tracemill.operators.properties import PROPERTIES, parse_packet_properties
from tracemill.sources.scratch import new_scratch_path
from tracemill.sources.tables import read_packets, save_by_day

# Fields with one token per IP header, mapped to their output column name and parser.
_LAYER_FIELDS = {
    "ip_proto": ("proto", number),
    "ip_len": ("length", number),
    "ip_ttl": ("ttl", number),
    "ip_src": ("src", address),
    "ip_dst": ("dst", address),
}


def store_typed_packets(packets: DataFrame, path: str) -> DataFrame:
    """Write the parsed properties of every packet, partitioned by day, without a shuffle; return the table."""
    parsed = parse_packet_properties(packets, *PROPERTIES).withColumn(
        "trace_date", trace_date()
    )
    return save_by_day(parsed, path, clustered=True)


def explode_ip_layers(packets: DataFrame) -> DataFrame:
    """Explode tunnelled packets and ICMP errors into one row per IP header; ``layer`` 1 is the outermost."""
    nested = packets.filter(
        greatest(*(col(field).contains(",") for field in _LAYER_FIELDS))
    )
    # arrays_zip pads shorter arrays, so tokens stay aligned by layer. Nulls are treated as empty strings.
    layers = arrays_zip(
        *(tokens(coalesce(field, lit(""))).alias(field) for field in _LAYER_FIELDS)
    )
    packet_layers = nested.select(
        "trace_id",
        microseconds(col("time_epoch")).alias("time_us"),
        layers.alias("layers"),
    )
    headers = packet_layers.select(
        "trace_id",
        "time_us",
        size("layers").alias("depth"),
        posexplode("layers").alias("index", "header"),
    )
    return headers.select(
        "trace_id",
        "time_us",
        "depth",
        (col("index") + 1).alias("layer"),
        *(
            parse(col("header")[field]).alias(name)
            for field, (name, parse) in _LAYER_FIELDS.items()
        ),
    )


def typed_packet_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the packet store's string columns into a typed table for ad hoc analysis."""
    packets = read_packets(spark, data_dir)
    return store_typed_packets(
        packets, output_dir or new_scratch_path(spark, "typed_packets")
    ).drop("trace_date")


def header_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every IP header from tunnelled packets and ICMP errors."""
    return explode_ip_layers(read_packets(spark, data_dir))
