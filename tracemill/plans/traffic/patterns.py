"""Heavy-hitter source prefixes and frequent header patterns per trace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tracemill.functions.aggregates import sum_columns, volume_aggregates
from tracemill.functions.traffic import network_address
from tracemill.operators.properties import parse_packet_properties
from tracemill.operators.skew import lookup_join
from tracemill.sources.scratch import materialize
from tracemill.sources.tables import read_packets

PATTERN_COLUMNS = ("source", "src_port", "destination", "dst_port", "protocol")

# Sentinel for a missing or infrequent value, which only a wildcard can match. Real values are never negative.
_INFREQUENT_VALUE = -1


def find_heavy_prefixes(
    packets: DataFrame,
    one_in: int = 20,
    prefix_lens: Sequence[int] = (32, 24, 16, 8, 0),
) -> DataFrame:
    """Find hierarchical heavy hitters: source prefixes whose residual packets are at least 1 / `one_in` of a trace.

    Residual packets are those not covered by a longer reported prefix. Only prefixes whose total count meets the
    threshold can qualify, at most `one_in` per length, so the hierarchy is resolved on that small candidate set.
    """
    sources = (
        parse_packet_properties(packets, "size", required=["source"])
        .groupBy("trace_id", "source")
        .agg(*volume_aggregates())
    )
    ancestors = [
        struct(
            lit(length).alias("prefix_len"),
            network_address(col("source"), length).alias("prefix"),
        )
        for length in sorted({0, *prefix_lens})
    ]
    prefixes = materialize(
        sources.select("*", inline(array(*ancestors)))
        .groupBy("trace_id", "prefix_len", "prefix")
        .agg(*sum_columns("packets", "bytes")),
        "prefixes",
    )
    trace_totals = prefixes.filter(col("prefix_len") == 0).selectExpr(
        "trace_id", "packets AS whole"
    )
    is_heavy_hitter = col("own_packets") * one_in >= col("whole")
    candidates = (
        lookup_join(prefixes, trace_totals, ["trace_id"])
        .withColumns({"own_packets": col("packets"), "own_bytes": col("bytes")})
        .filter(is_heavy_hitter)
        .repartition("trace_id")
    )
    for length in sorted(prefix_lens, reverse=True)[1:]:
        prefix_window = Window.partitionBy(
            "trace_id", network_address(col("prefix"), length)
        )
        is_reported_descendant = is_heavy_hitter & (col("prefix_len") > length)
        residuals = {}
        for name in ("own_packets", "own_bytes"):
            descendant_total = F.sum(
                when(is_reported_descendant, col(name)).otherwise(0)
            ).over(prefix_window)
            residuals[name] = col(name) - when(
                col("prefix_len") == length, descendant_total
            ).otherwise(0)
        candidates = candidates.withColumns(residuals)
    return candidates.filter(
        is_heavy_hitter & col("prefix_len").isin(*prefix_lens)
    ).drop("whole", "bytes")


def find_frequent_patterns(packets: DataFrame, one_in: int = 20) -> DataFrame:
    """Find closed frequent itemsets over `PATTERN_COLUMNS` matching at least two rows and 1 / `one_in` of a trace.

    A pattern is excluded if a more specific one matches exactly the same rows. Individually infrequent values
    are first replaced with a sentinel, which reduces millions of flows to a few rows before they are cubed.
    """
    parsed = parse_packet_properties(packets, *PATTERN_COLUMNS, "size")
    key_columns = [
        coalesce(col(name).cast("long"), lit(_INFREQUENT_VALUE)).alias(name)
        for name in PATTERN_COLUMNS
    ]
    flows = materialize(
        parsed.groupBy("trace_id", *key_columns).agg(*volume_aggregates()), "flows"
    )
    trace_totals = flows.groupBy("trace_id").agg(F.sum("packets").alias("whole"))
    is_frequent = (col("packets") >= 2) & (col("packets") * one_in >= col("whole"))

    values = flows.unpivot(
        ["trace_id", "packets"], list(PATTERN_COLUMNS), "place", "value"
    )
    # Each column has at most `one_in` frequent values, which bounds the size of the collected lists.
    frequent_values = (
        lookup_join(
            values.groupBy("trace_id", "place", "value").agg(*sum_columns("packets")),
            trace_totals,
            ["trace_id"],
        )
        .filter(is_frequent)
        .groupBy("trace_id", "whole")
        .agg(
            *(
                expr(
                    f"collect_list(value) FILTER (WHERE place = '{c}') AS frequent_{c}"
                )
                for c in PATTERN_COLUMNS
            )
        )
    )
    masked_columns = [
        expr(f"if(array_contains(frequent_{c}, {c}), {c}, {_INFREQUENT_VALUE}) AS {c}")
        for c in PATTERN_COLUMNS
    ]
    aggregated = (
        lookup_join(flows, frequent_values, ["trace_id"])
        .groupBy("trace_id", "whole", *masked_columns)
        .agg(*sum_columns("packets", "bytes"))
    )

    # `shape` is a bitmask of the pattern's non-wildcard columns. A pattern is closed if those are exactly the
    # columns in which all matching rows share the same non-sentinel value.
    exploded = aggregated.withColumn(
        "shape", explode(sequence(lit(1), lit(2 ** len(PATTERN_COLUMNS) - 1)))
    )
    pattern_parts = (
        expr(f"if(getbit(shape, {i}) = 1, string({c}), '*')")
        for i, c in enumerate(PATTERN_COLUMNS)
    )
    closure_mask_sql = " + ".join(
        f"if(min({c}) = max({c}) AND min({c}) != {_INFREQUENT_VALUE}, {2**i}, 0)"
        for i, c in enumerate(PATTERN_COLUMNS)
    )
    return (
        exploded.groupBy(
            "trace_id",
            "whole",
            "shape",
            concat_ws("|", *pattern_parts).alias("pattern"),
        )
        .agg(*sum_columns("packets", "bytes"), expr(closure_mask_sql).alias("agreed"))
        .filter(is_frequent & (col("agreed") == col("shape")))
        .selectExpr(
            "trace_id", "pattern", "packets", "bytes", "packets / whole AS share"
        )
    )


def heavy_source_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts and networks that each send at least 5% of a trace's packets, without double counting."""
    return find_heavy_prefixes(read_packets(spark, data_dir))


def frequent_header_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trace's frequent header combinations, as candidate anomaly signatures."""
    return find_frequent_patterns(read_packets(spark, data_dir))
