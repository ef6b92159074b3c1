"""Persist a random sample of the archive and compare its per-trace volume estimates with exact totals."""

from pyspark.sql import DataFrame, SparkSession

from tracemill.functions.aggregates import volume_aggregates
from tracemill.operators.properties import parse_packet_properties
from tracemill.sources.scratch import save, new_scratch_path
from tracemill.sources.tables import read_packets

SAMPLE_ONE_IN = 10


def store_sample(
    packets: DataFrame, path: str, one_in: int = SAMPLE_ONE_IN, seed: int = 1
) -> DataFrame:
    """Sample rows with probability 1 / `one_in`, write them unchanged and return the stored sample."""
    return save(packets.sample(fraction=1 / one_in, seed=seed), path)


def estimate_volumes(sample: DataFrame, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Scale the sampled totals up to ``est_packets`` and ``est_bytes`` for each trace present in the sample."""
    scaled_exprs = (f"{name} * {one_in} AS est_{name}" for name in ("packets", "bytes"))
    return _aggregate_volumes(sample).selectExpr("trace_id", *scaled_exprs)


def _aggregate_volumes(packets: DataFrame) -> DataFrame:
    return (
        parse_packet_properties(packets, "size")
        .groupBy("trace_id")
        .agg(*volume_aggregates())
    )


def sampled_volume_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 10% sample and join its estimates to each trace's exact packet and byte counts."""
    packets = read_packets(spark, data_dir)
    sample = store_sample(
        packets, output_dir or new_scratch_path(spark, "packet_sample")
    )
    return (
        _aggregate_volumes(packets)
        .join(estimate_volumes(sample), "trace_id", "left")
        .fillna(0)
    )
