"""Monthly traffic by TCP and UDP service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, least

from tracemill.functions.aggregates import sum_columns, volume_aggregates
from tracemill.functions.names import trace_date, trace_month
from tracemill.operators.ordering import with_magnitude_blocks
from tracemill.operators.properties import ENDPOINTS, PORTS, parse_packet_properties
from tracemill.operators.statistics import profile_distribution
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_packets

_SERVICE_KEY = ["trace_month", "protocol", "service_port"]


def profile_services(packets: DataFrame) -> DataFrame:
    """Compute traffic volume, distinct hosts, active days and median packet size per service and month.

    A packet's service is the lower of its two ports, so requests and replies are grouped together.
    """
    parsed = parse_packet_properties(
        packets, "protocol", "size", *ENDPOINTS, required=PORTS
    ).select("*", trace_month(), trace_date(), least(*PORTS).alias("service_port"))
    # Count each service's packets by day, size and host in a single scan; each stacked row sets one dimension.
    stacked = parsed.selectExpr(
        *_SERVICE_KEY,
        "size",
        "stack(4, trace_date, NULL, NULL, NULL, size, NULL, NULL, NULL, source, NULL, NULL, destination)"
        " AS (day, value, host)",
    )
    counts = materialize(
        stacked.groupBy(*_SERVICE_KEY, "day", "value", "host").agg(
            *volume_aggregates()
        ),
        "services",
    )

    daily_counts = counts.filter(isnotnull("day"))
    traffic = daily_counts.groupBy(*_SERVICE_KEY).agg(
        *sum_columns("packets", "bytes"), count("*").alias("days")
    )
    monthly_totals = daily_counts.groupBy("trace_month").agg(
        F.sum("bytes").alias("month_bytes")
    )
    host_counts = counts.groupBy(*_SERVICE_KEY).agg(count("host").alias("hosts"))
    size_counts = counts.filter(isnotnull("value")).selectExpr(
        *_SERVICE_KEY, "value", "packets AS n"
    )
    medians = profile_distribution(
        with_magnitude_blocks(size_counts), _SERVICE_KEY, percents=[50]
    )
    return (
        traffic.join(host_counts, _SERVICE_KEY)
        .join(medians, _SERVICE_KEY, "left")
        .join(monthly_totals, "trace_month")
        .selectExpr(
            *_SERVICE_KEY,
            "packets",
            "bytes",
            "try_divide(bytes, month_bytes) AS byte_share",
            "hosts",
            "days",
            "percentiles[0] AS median_size",
        )
    )


def service_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each month's traffic down by service."""
    return profile_services(read_packets(spark, data_dir))
