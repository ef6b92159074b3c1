"""Per-trace frequency tables of header fields, and statistics derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    posexplode,
    try_divide,
    when,
)

from tracemill.functions.aggregates import entropy_bits, normalised_entropy, total
from tracemill.functions.tokens import number, tokens
from tracemill.functions.traffic import flag_names
from tracemill.operators.counts import count_values_in_blocks, value_counts
from tracemill.operators.ordering import top_n_per_group, with_running_sums
from tracemill.plans.features.vector import count_value_usage
from tracemill.schema import ADDRESS_FIELDS, MEASURED_FIELDS, PORT_FIELDS
from tracemill.sources.tables import read_packets

_TRACE_FIELD_KEY = ["trace_id", "field"]


def compute_cumulative_frequencies(packets: DataFrame) -> DataFrame:
    """Compute each value's count, share and cumulative share per trace and measured field."""
    counts = count_values_in_blocks(packets, ["trace_id"], MEASURED_FIELDS)
    return with_running_sums(counts, _TRACE_FIELD_KEY, "value", "n").selectExpr(
        *_TRACE_FIELD_KEY,
        "value",
        "n",
        "n / total_n AS share",
        "cum_n / total_n AS cum_share"
    )


def count_protocols(packets: DataFrame) -> DataFrame:
    """Compute total ``headers``, outermost headers and headers per packet for each trace and IP protocol."""
    raw_counts = packets.groupBy("trace_id", "ip_proto").agg(count("*").alias("n"))
    header_counts = (
        raw_counts.select(
            "trace_id", "n", posexplode(tokens(col("ip_proto"))).alias("layer", "token")
        )
        .groupBy("trace_id", number(col("token")).alias("proto"))
        .agg(
            F.sum("n").alias("headers"),
            total(when(col("layer") == 0, col("n"))).alias("outer_headers"),
        )
        .filter(isnotnull("proto"))
    )
    totals = packets.groupBy("trace_id").agg(
        count(number(col("frame_len"))).alias("packets")
    )
    return (
        header_counts.join(totals, "trace_id")
        .withColumn("frac", try_divide("headers", "packets"))
        .drop("packets")
    )


def measure_entropy(packets: DataFrame) -> DataFrame:
    """Compute raw and normalised entropy per trace for each measured or address field.

    ``n`` is the number of values and ``k`` is the distinct count.
    """
    counts = value_counts(packets, ["trace_id"], MEASURED_FIELDS + ADDRESS_FIELDS)
    return counts.groupBy(*_TRACE_FIELD_KEY).agg(
        total("n").alias("n"),
        count("n").alias("k"),
        entropy_bits(col("n")).alias("entropy_bits"),
        normalised_entropy(col("n")).alias("entropy"),
    )


def rank_most_used_values(packets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent values of each port and address field. Position 1 matches the feature vector."""
    counts = count_value_usage(packets, ["trace_id"], PORT_FIELDS + ADDRESS_FIELDS)
    totals = counts.groupBy(*_TRACE_FIELD_KEY).agg(F.sum("n").alias("whole"))
    top_values = top_n_per_group(
        counts, _TRACE_FIELD_KEY, top_n, isnull("value"), desc("n"), desc("value")
    )
    return (
        top_values.filter(isnotnull("value"))
        .join(totals, _TRACE_FIELD_KEY)
        .selectExpr(*_TRACE_FIELD_KEY, "position", "value", "n", "n / whole AS share")
    )


def count_flag_words(packets: DataFrame) -> DataFrame:
    """Compute the count and share of each TCP flag combination per trace."""
    counts = count_values_in_blocks(packets, ["trace_id"], ["tcp_flags"])
    totals = counts.groupBy("trace_id").agg(F.sum("n").alias("whole"))
    bitmask = col("value").cast("long")
    return counts.join(totals, "trace_id").select(
        "trace_id",
        bitmask.alias("word"),
        flag_names(bitmask).alias("flag_names"),
        "n",
        expr("n / whole AS share"),
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full distributions that the feature vector summarises."""
    return compute_cumulative_frequencies(read_packets(spark, data_dir))


def protocol_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all IP protocols in each trace, not only the four in the feature vector."""
    return count_protocols(read_packets(spark, data_dir))


def field_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each field per trace."""
    return measure_entropy(read_packets(spark, data_dir))


def top_ports_and_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent ports and addresses per trace."""
    return rank_most_used_values(read_packets(spark, data_dir))


def tcp_flag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the TCP flag bitmasks in each trace and decode them into flag names."""
    return count_flag_words(read_packets(spark, data_dir))
