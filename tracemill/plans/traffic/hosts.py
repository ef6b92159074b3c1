"""Host traffic profiles, source address churn and subnet traffic matrices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    expr,
    grouping,
    isnotnull,
    lag,
    lit,
    when,
)

from tracemill.functions.aggregates import (
    most_frequent_value,
    total,
    sum_columns,
    volume_aggregates,
)
from tracemill.functions.names import trace_date
from tracemill.functions.traffic import format_ipv4, network_address
from tracemill.operators.ordering import with_row_number
from tracemill.operators.properties import ENDPOINTS, parse_packet_properties
from tracemill.operators.skew import lookup_join
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_packets


def profile_hosts(packets: DataFrame) -> DataFrame:
    """Aggregate outbound and inbound traffic per trace and ``address``, with a ``talker_rank`` by bytes sent."""
    parsed = parse_packet_properties(packets, *ENDPOINTS, "dst_port", "size")
    sender_key = ["trace_id", "source"]
    # Grouping sets count each sender's packets by destination and by port in a single scan.
    counts = parsed.groupingSets(
        [[*sender_key, "destination"], [*sender_key, "dst_port"]],
        *sender_key,
        "destination",
        "dst_port",
    ).agg(*volume_aggregates(), (grouping("dst_port") == 1).alias("by_peer"))
    directional_counts = counts.selectExpr(
        "*",
        "stack(2, source, destination, true, destination, source, false) AS (address, peer, outgoing)",
    ).filter(isnotnull("address"))

    def when_outbound(column: str) -> Column:
        return when(col("by_peer") & col("outgoing"), col(column))

    def when_inbound(column: str) -> Column:
        return when(~col("outgoing"), col(column))

    hosts = directional_counts.groupBy("trace_id", "address").agg(
        total(when_outbound("packets")).alias("packets_out"),
        total(when_outbound("bytes")).alias("bytes_out"),
        count(when_outbound("peer")).alias("peers_out"),
        count("dst_port").alias("ports_out"),
        most_frequent_value("dst_port", "packets").alias("top_port"),
        total(when_inbound("packets")).alias("packets_in"),
        total(when_inbound("bytes")).alias("bytes_in"),
        count(when_inbound("peer")).alias("peers_in"),
    )
    ranked = with_row_number(hosts, ["trace_id"], desc("bytes_out"), desc("address"))
    return ranked.withColumnRenamed("position", "talker_rank")


def measure_churn(packets: DataFrame) -> DataFrame:
    """Count each day's ``active`` senders (new, retained, returning) and those ``lost`` since the last captured day."""
    days = with_row_number(packets.select(trace_date()).distinct(), [], "trace_date")
    daily_senders = (
        parse_packet_properties(packets, required=["source"])
        .select(trace_date(), "source")
        .distinct()
    )
    # Window partitions stay small: an address has at most one row per day, regardless of its traffic volume.
    last_seen = lag("trace_date").over(
        Window.partitionBy("source").orderBy("trace_date")
    )
    transitions = (
        daily_senders.select("trace_date", last_seen.alias("last_seen"))
        .groupBy("trace_date", "last_seen")
        .count()
    )
    calendar = days.join(
        days.selectExpr("trace_date AS previous", "position + 1 AS position"),
        "position",
        "left",
    )
    counts = materialize(
        transitions.join(calendar, "trace_date")
        .groupBy("trace_date")
        .agg(
            expr("sum(count) AS active"),
            expr("sum(count) FILTER (WHERE last_seen IS NULL) AS first_seen"),
            expr("sum(count) FILTER (WHERE last_seen = previous) AS retained"),
            expr("sum(count) FILTER (WHERE last_seen < previous) AS returned"),
        ),
        "churn",
    )
    return (
        calendar.join(counts, "trace_date", "left")
        .join(
            counts.selectExpr("trace_date AS previous", "active AS active_before"),
            "previous",
            "left",
        )
        .fillna(0)
        .selectExpr(*counts.columns, "active_before - retained AS lost")
    )


def build_traffic_matrix(packets: DataFrame, prefix_len: int = 16) -> DataFrame:
    """Aggregate packets, bytes, distinct host pairs and daily byte share per day and source-destination subnet pair."""
    host_pairs = (
        parse_packet_properties(packets, "size", required=ENDPOINTS)
        .groupBy(trace_date(), *ENDPOINTS)
        .agg(*volume_aggregates())
    )
    subnet_columns = {"src_net": "source", "dst_net": "destination"}
    subnet_pairs = host_pairs.groupBy(
        "trace_date",
        *(
            network_address(col(endpoint), prefix_len).alias(name)
            for name, endpoint in subnet_columns.items()
        ),
    ).agg(*sum_columns("packets", "bytes"), count("*").alias("host_pairs"))
    subnet_pairs = materialize(subnet_pairs, "networks")
    daily_totals = subnet_pairs.groupBy("trace_date").agg(
        F.sum("bytes").alias("day_bytes")
    )
    return (
        lookup_join(subnet_pairs, daily_totals, ["trace_date"])
        .withColumns(
            {
                name: concat(format_ipv4(col(name)), lit(f"/{prefix_len}"))
                for name in subnet_columns
            }
        )
        .selectExpr(*subnet_pairs.columns, "try_divide(bytes, day_bytes) AS byte_share")
    )


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every host of every trace and rank the top talkers."""
    return profile_hosts(read_packets(spark, data_dir))


def address_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure source address churn between consecutive captured days."""
    return measure_churn(read_packets(spark, data_dir))


def subnet_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily traffic matrix between /16 subnets."""
    return build_traffic_matrix(read_packets(spark, data_dir))
