"""Per-field distribution drift between consecutive traces."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, log2, try_divide, when

from tracemill.operators.counts import count_values_partial
from tracemill.operators.ordering import (
    sum_by_magnitude_block,
    explode_trailing_windows,
    with_row_number,
    with_running_sums,
)
from tracemill.operators.skew import lookup_join
from tracemill.schema import MEASURED_FIELDS
from tracemill.sources.scratch import materialize_counted
from tracemill.sources.tables import read_packets


def measure_trace_drift(packets: DataFrame) -> DataFrame:
    """Compute three drift metrics in [0, 1] between each trace and the previous one, per measured field.

    ``ks`` is the Kolmogorov-Smirnov statistic, ``js_bits`` the Jensen-Shannon divergence and ``total_variation``
    the total variation distance. All three are null if either trace has no values for the field.
    """
    traces, size = materialize_counted(
        with_row_number(packets.select("trace_id").distinct(), [], "trace_id"), "traces"
    )
    counts = lookup_join(
        count_values_partial(packets, ["trace_id"], MEASURED_FIELDS),
        traces,
        ["trace_id"],
        size=size,
    )
    keys = ["position", "field"]
    count_cols = ["now", "past"]
    paired_counts = explode_trailing_windows(counts, 1).selectExpr(
        "*", "if(age = 0, n, 0) AS now", "if(age = 1, n, 0) AS past"
    )
    cumulative = with_running_sums(
        sum_by_magnitude_block(paired_counts, keys, count_cols),
        keys,
        "value",
        *count_cols
    )
    p = try_divide("now", "total_now")
    q = try_divide("past", "total_past")
    distances = cumulative.groupBy(*keys).agg(
        F.max(
            F.abs(
                try_divide("cum_now", "total_now")
                - try_divide("cum_past", "total_past")
            )
        ).alias("ks"),
        _clamp_to_unit_interval(F.sum(F.abs(p - q)) / 2).alias("total_variation"),
        _clamp_to_unit_interval(
            F.sum(_js_divergence_term(p, q) + _js_divergence_term(q, p)) / 2
        ).alias("js_bits"),
    )
    previous = traces.selectExpr("trace_id AS previous_id", "position + 1 AS position")
    trace_pairs = traces.join(previous, "position").withColumn(
        "field", explode(lit(list(MEASURED_FIELDS)))
    )
    return trace_pairs.join(distances, keys, "left").select(
        "trace_id", "field", "previous_id", "ks", "total_variation", "js_bits"
    )


def _js_divergence_term(p: Column, q: Column) -> Column:
    """Return one value's contribution to the KL divergence of `p` from the mixture ``(p + q) / 2``."""
    return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))


def _clamp_to_unit_interval(distance: Column) -> Column:
    return when(distance < 0, 0.0).when(distance > 1, 1.0).otherwise(distance)


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the link's traffic distributions between consecutive traces."""
    return measure_trace_drift(read_packets(spark, data_dir))
