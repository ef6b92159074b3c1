"""Find traces with similar destination port distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, shiftleft

from tracemill.operators.neighbours import find_cosine_neighbours
from tracemill.operators.properties import parse_packet_properties
from tracemill.sources.tables import read_packets


def count_packets_by_port(packets: DataFrame) -> DataFrame:
    """Count packets (``n``) per trace (``item``) and combination of protocol and destination port (``dimension``)."""
    service_key = shiftleft(col("protocol").cast("long"), 32) + col("dst_port")
    return (
        parse_packet_properties(packets, "protocol", required=["dst_port"])
        .groupBy(col("trace_id").alias("item"), service_key.alias("dimension"))
        .agg(count("*").alias("n"))
    )


def find_similar_traces(packets: DataFrame, k: int = 5) -> DataFrame:
    """Return each trace's `k` nearest neighbours by cosine similarity of their `count_packets_by_port` vectors."""
    neighbours = find_cosine_neighbours(count_packets_by_port(packets), k)
    return neighbours.toDF(
        "trace_id", "position", "other_id", "similarity", "shared_ports"
    )


def similar_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five traces most similar to each trace, for example to locate earlier occurrences of an anomaly."""
    return find_similar_traces(read_packets(spark, data_dir))
