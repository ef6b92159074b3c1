"""Approximate percentiles in one pass and one small shuffle, for traces with too many distinct values to count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, coalesce, col, expr, inline, lit

from tracemill.functions.tokens import hex_word, number, evaluate_once, tokens
from tracemill.operators.statistics import explode_percentiles
from tracemill.schema import MEASURED_FIELDS, PERCENTS
from tracemill.sources.tables import read_packets


def estimate_percentiles(packets: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate percentiles per trace and measured field, as observed values with rank error at most n / `accuracy`.

    Each task keeps one Greenwald-Khanna summary per field for each of the few traces that it reads.
    """
    token_arrays = (
        tokens(coalesce(field, lit(""))).alias(field) for field in MEASURED_FIELDS
    )
    values = packets.select("trace_id", inline(arrays_zip(*token_arrays)))
    # Parsing all eleven fields in one projection would generate a method too large for the JVM to compile.
    for field in MEASURED_FIELDS:
        parse = hex_word if field == "tcp_flags" else number
        values = values.withColumn(field, evaluate_once(parse(col(field))))
    fractions = ", ".join(f"{p / 100}d" for p in PERCENTS)
    summaries_sql = ", ".join(
        f"struct('{field}' AS field, count({field}) AS n, "
        f"percentile_approx(double({field}), array({fractions}), {accuracy}) AS percentiles)"
        for field in MEASURED_FIELDS
    )
    per_trace = values.groupBy("trace_id").agg(
        expr(f"array({summaries_sql})").alias("fields")
    )
    return explode_percentiles(
        per_trace.select("trace_id", inline("fields")), "trace_id", "field"
    )


def approx_field_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feature vector's percentiles for every trace, with a rank error of at most 0.1%."""
    return estimate_percentiles(read_packets(spark, data_dir))
