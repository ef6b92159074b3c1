"""Capture quality checks: duplicate and out-of-order packets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    substring_index,
    when,
)

from tracemill.functions.aggregates import total
from tracemill.functions.tokens import microseconds, whole_number
from tracemill.functions.traffic import MINUTE_US
from tracemill.operators.ordering import with_range_blocks, with_prior_max
from tracemill.schema import PACKET_SCHEMA
from tracemill.sources.tables import read_packets, read_table
from tracemill.sources.trace_files import is_valid_line


def count_duplicates(packets: DataFrame) -> DataFrame:
    """Count exact duplicate rows per trace, and the ``extra_bytes`` they add."""
    distinct_packets = packets.groupBy(*PACKET_SCHEMA.names).agg(
        count("*").alias("copies")
    )
    copies = col("copies")
    return distinct_packets.groupBy("trace_id").agg(
        F.sum(copies).alias("stored_rows"),
        count("*").alias("distinct_rows"),
        count_if(copies > 1).alias("repeated_rows"),
        F.max(copies).alias("max_copies"),
        total(when(copies > 1, (copies - 1) * whole_number(col("frame_len")))).alias(
            "extra_bytes"
        ),
    )


def measure_lateness(lines: DataFrame) -> DataFrame:
    """Per ``file_name``, count lines timestamped before a preceding line (by ``line_pos``) and report max lateness."""
    time_us = when(is_valid_line(), microseconds(substring_index("line_text", "\t", 1)))
    timestamps = lines.select("file_name", "line_pos", time_us.alias("time_us"))
    range_blocks = with_range_blocks(timestamps, ["file_name", "line_pos"])
    lateness = col("prior_max") - col("time_us")
    return (
        with_prior_max(range_blocks, ["file_name"], "line_pos", "time_us")
        .groupBy("file_name")
        .agg(
            count("time_us").alias("timed_lines"),
            count_if(lateness > 0).alias("late_lines"),
            count_if(lateness > MINUTE_US).alias("late_over_minute"),
            greatest(F.max(lateness), lit(0)).alias("max_late_us"),
        )
    )


def repeated_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate packets inflate each trace."""
    return count_duplicates(read_packets(spark, data_dir))


def capture_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of timestamp order the packets in each incoming file are."""
    return measure_lateness(read_table(spark, data_dir, "trace_lines"))
