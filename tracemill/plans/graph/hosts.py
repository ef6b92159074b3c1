"""Host graph analysis: connected components, PageRank and hop distance from attackers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tracemill.functions.tokens import address
from tracemill.operators.graph import connected_components, page_rank, shortest_hops
from tracemill.operators.properties import ENDPOINTS, parse_packet_properties
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_packets, read_table


def find_connected_hosts(packets: DataFrame) -> DataFrame:
    """Return each ``address`` with its connected component's smallest address and number of ``hosts``."""
    return connected_components(
        parse_packet_properties(packets, required=ENDPOINTS)
    ).toDF("address", "component", "hosts")


def rank_hosts(packets: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each ``address`` with its packet-weighted PageRank ``score`` and number of distinct ``senders``."""
    inter_host_packets = parse_packet_properties(packets, required=ENDPOINTS).filter(
        "source != destination"
    )
    edges = inter_host_packets.groupBy(*ENDPOINTS).agg(count("*").alias("weight"))
    return page_rank(edges, iterations).toDF("address", "score", "senders")


def find_reachable_hosts(packets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``address`` reachable from a labelled sender within a trace, with the minimum number of ``hops``."""
    edges = materialize(
        parse_packet_properties(packets, required=ENDPOINTS).distinct(), "steps"
    )
    labelled_sources = labels.select("trace_id", address(col("src_ip")).alias("node"))
    attackers = labelled_sources.intersect(
        edges.select("trace_id", "source").distinct()
    )
    reachable = shortest_hops(edges, attackers, ["trace_id"])
    return reachable.selectExpr(
        "trace_id", "node AS address", "hops", "origin AS attacker"
    )


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive's hosts into connected components of the traffic graph."""
    return find_connected_hosts(read_packets(spark, data_dir))


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archive's hosts by PageRank."""
    return rank_hosts(read_packets(spark, data_dir))


def hops_from_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances from attackers to show how far an attack could have spread within its trace."""
    return find_reachable_hosts(
        read_packets(spark, data_dir), read_table(spark, data_dir, "anomaly_labels")
    )
