"""Aggregate packets into unidirectional flow records and TCP handshakes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    isnotnull,
    struct,
    try_divide,
    when,
)

from tracemill.functions.aggregates import sum_columns, volume_aggregates
from tracemill.functions.names import trace_date
from tracemill.functions.traffic import SECOND_US, is_syn_ack, is_syn, time_bucket
from tracemill.operators.properties import ENDPOINTS, PORTS, parse_packet_properties
from tracemill.operators.sessions import bursts, join_bursts
from tracemill.sources.scratch import new_scratch_path
from tracemill.sources.tables import read_packets, save_by_day

FLOW_KEY = ("trace_id", *ENDPOINTS, "protocol", *PORTS)
CONNECTION_KEY = ("trace_id", "source", "src_port", "destination", "dst_port")

_REVERSE_DIRECTION_COLUMNS = {
    "source": "destination",
    "destination": "source",
    "src_port": "dst_port",
    "dst_port": "src_port",
}


def assemble_flows(packets: DataFrame, idle_timeout_sec: int = 60) -> DataFrame:
    """Sessionize packets into flows by `FLOW_KEY`, splitting on gaps over `idle_timeout_sec`; null ports become 0."""
    parsed = parse_packet_properties(
        packets, *PORTS, "size", "flags", required=["time_us", *ENDPOINTS, "protocol"]
    )
    max_gap_us = idle_timeout_sec * SECOND_US
    combined_flags = bit_or("flags").alias("flags")
    partial_flows = bursts(
        parsed.fillna(0, [*PORTS, "flags"]),
        FLOW_KEY,
        max_gap_us,
        *volume_aggregates(),
        combined_flags
    )
    return join_bursts(
        partial_flows,
        FLOW_KEY,
        max_gap_us,
        *sum_columns("packets", "bytes"),
        combined_flags
    )


def classify_flow_sizes(flows: DataFrame) -> DataFrame:
    """Bucket each trace's flows by 1, 2-3, 4-7, ... packets (``least_packets``) and compute flow and byte shares."""
    size_bucket = expr("shiftleft(1L, length(bin(packets)) - 1) AS least_packets")
    buckets = flows.groupBy("trace_id", size_bucket).agg(
        count("*").alias("flows"),
        *sum_columns("packets", "bytes"),
        expr("avg(last_us - first_us) AS avg_duration_us")
    )
    # Window partitions stay small: a trace has at most a few dozen buckets.
    trace_window = Window.partitionBy("trace_id")
    shares = {"flow_share": "flows", "byte_share": "bytes"}
    return buckets.withColumns(
        {
            name: try_divide(metric, F.sum(metric).over(trace_window))
            for name, metric in shares.items()
        }
    )


def select_handshake_packets(parsed: DataFrame) -> DataFrame:
    """Select SYN (``opening``) and SYN-ACK packets, normalizing SYN-ACKs to the client-to-server direction."""
    client_to_server_columns = {
        name: when(is_syn(), col(name)).otherwise(col(opposite))
        for name, opposite in _REVERSE_DIRECTION_COLUMNS.items()
    }
    return parsed.filter(is_syn() | is_syn_ack()).withColumns(
        {**client_to_server_columns, "opening": is_syn()}
    )


def match_handshakes(packets: DataFrame) -> DataFrame:
    """Return the first SYN, first subsequent SYN-ACK, attempt count and round-trip time per attempted connection.

    A flood can heavily skew a single connection key, so events are pre-aggregated per connection and second.
    Only those per-second summaries are compared across the whole connection.
    """
    parsed = parse_packet_properties(
        packets, required=["time_us", *ENDPOINTS, *PORTS, "flags"]
    )
    events = (
        select_handshake_packets(parsed)
        .select(*CONNECTION_KEY, "opening", "time_us")
        .distinct()
    )
    event_time = col("time_us")
    syn_time = when(col("opening"), event_time)
    syn_ack_time = when(~col("opening"), event_time)

    def aggregate_outcome(response_time: Column) -> Column:
        attempt_time = when(
            response_time.isNull() | (event_time <= response_time), syn_time
        )
        attempts = count(attempt_time).alias("attempts")
        latest_attempt = F.max(attempt_time).alias("latest")
        return struct(F.min(response_time).alias("answer"), attempts, latest_attempt)

    # Compute two outcomes per second: one if it contains the connection's first SYN, and one if that SYN came earlier.
    per_second_window = Window.partitionBy(*CONNECTION_KEY, "second")
    per_second_outcomes = (
        events.withColumn("second", time_bucket(SECOND_US))
        .withColumns(
            {
                "first_request": F.min(syn_time).over(per_second_window),
                "first_grant": F.min(syn_ack_time).over(per_second_window),
            }
        )
        .withColumn(
            "grant_after",
            F.min(when(event_time >= col("first_request"), syn_ack_time)).over(
                per_second_window
            ),
        )
        .groupBy(*CONNECTION_KEY, "second", "first_request")
        .agg(
            aggregate_outcome(col("grant_after")).alias("if_first"),
            aggregate_outcome(col("first_grant")).alias("if_later"),
        )
    )
    preceding_window = (
        Window.partitionBy(*CONNECTION_KEY)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_prior_syn = count("first_request").over(preceding_window) > 0
    return (
        per_second_outcomes.withColumn(
            "outcome", when(has_prior_syn, col("if_later")).otherwise(col("if_first"))
        )
        .withColumn(
            "answered_before", count("outcome.answer").over(preceding_window) > 0
        )
        .filter(~col("answered_before"))
        .groupBy(*CONNECTION_KEY)
        .agg(
            F.min("first_request").alias("first_syn_us"),
            F.min("outcome.answer").alias("answer_us"),
            F.sum("outcome.attempts").alias("attempts"),
            (F.min("outcome.answer") - F.max("outcome.latest")).alias("rtt_us"),
        )
        .filter(isnotnull("first_syn_us"))
    )


def flow_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flows of all traces, partitioned by day, and return them."""
    flows = assemble_flows(read_packets(spark, data_dir)).withColumn(
        "trace_date", trace_date()
    )
    return save_by_day(
        flows, output_dir or new_scratch_path(spark, "flow_records")
    ).drop("trace_date")


def flow_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each trace's traffic by flow size."""
    return classify_flow_sizes(assemble_flows(read_packets(spark, data_dir)))


def tcp_handshake_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure round-trip times, retries and unanswered connection attempts."""
    return match_handshakes(read_packets(spark, data_dir))
