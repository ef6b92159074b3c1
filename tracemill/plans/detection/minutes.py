"""Per-minute traffic volume and entropy, with threshold-based and PCA-based anomaly detection.

Scans disperse the destination or port distribution and floods concentrate it, often without changing the volume
(Lakhina, Crovella and Diot, "Mining anomalies using traffic feature distributions", 2005).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    lit,
    log1p,
    posexplode,
    when,
)

from tracemill.functions.aggregates import (
    MIN_STDDEV,
    entropy_bits,
    sum_columns,
    volume_aggregates,
)
from tracemill.functions.traffic import minute_start
from tracemill.operators.properties import ENDPOINTS, PORTS, parse_packet_properties
from tracemill.sources.scratch import materialize, save, new_scratch_path
from tracemill.sources.tables import read_packets

MINUTE_KEY = ("trace_id", "minute_sec")
ENTROPY_PROPERTIES = (*ENDPOINTS, *PORTS)
SIGNALS = ("log_packets", "log_bytes", *(f"{name}_bits" for name in ENTROPY_PROPERTIES))


def minute_counts(packets: DataFrame) -> DataFrame:
    """Count packets and bytes per minute, ``property`` and ``value``, including nulls. The counts are additive."""
    parsed = parse_packet_properties(
        packets, "size", *ENTROPY_PROPERTIES, required=["time_us"]
    )
    unpivoted = parsed.select(
        "trace_id",
        minute_start(),
        "size",
        posexplode(array(*ENTROPY_PROPERTIES)).alias("index", "value"),
    )
    counts = unpivoted.groupBy(*MINUTE_KEY, "index", "value").agg(*volume_aggregates())
    return counts.withColumn(
        "property", lit(list(ENTROPY_PROPERTIES))[col("index")]
    ).drop("index")


def compute_minute_entropies(counts: DataFrame) -> DataFrame:
    """Compute the non-null count ``n`` and entropy per minute and property, along with the minute's total volume."""
    non_null_count = when(isnotnull("value"), col("packets"))
    return counts.groupBy(*MINUTE_KEY, "property").agg(
        F.sum(non_null_count).alias("n"),
        entropy_bits(non_null_count).alias("entropy_bits"),
        *sum_columns("packets", "bytes"),
    )


def minute_signals(counts: DataFrame) -> DataFrame:
    """Compute ``packets`` and the six `SIGNALS` per minute. An all-null property has 0 bits of entropy."""
    entropy_cols = (
        F.max(when(col("property") == name, col("entropy_bits")).otherwise(0.0)).alias(
            f"{name}_bits"
        )
        for name in ENTROPY_PROPERTIES
    )
    return (
        compute_minute_entropies(counts)
        .groupBy(*MINUTE_KEY)
        .agg(
            F.max("packets").alias("packets"),
            log1p(F.max("packets")).alias("log_packets"),
            log1p(F.max("bytes")).alias("log_bytes"),
            *entropy_cols,
        )
    )


def flag_entropy_jumps(packets: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Set ``alert`` where a minute's entropy differs from its trace's lower median by more than `threshold` bits."""
    entropies = (
        compute_minute_entropies(minute_counts(packets))
        .filter(isnotnull("n"))
        .drop("packets", "bytes")
    )
    # Each window partition has one row per minute of the trace, regardless of traffic volume.
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY entropy_bits)")
    with_median = entropies.withColumn(
        "median_bits", median.over(Window.partitionBy("trace_id", "property"))
    )
    return with_median.withColumn(
        "alert", F.round(F.abs(col("entropy_bits") - col("median_bits")), 6) > threshold
    )


@dataclass(frozen=True)
class NormalSubspace:
    """PCA model of normal variation in the standardised `SIGNALS`, with one principal component per column."""

    means: np.ndarray
    deviations: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, signals: DataFrame, n_components: int = 2) -> "NormalSubspace":
        """Compute the six means and 6 x 6 covariance matrix in Spark. Only the decomposition runs on the driver."""
        moments = signals.selectExpr(
            *(f"coalesce(avg({name}), 0)" for name in SIGNALS),
            *(f"coalesce(covar_pop({a}, {b}), 0)" for a in SIGNALS for b in SIGNALS),
        )
        means, *covariances = np.reshape(moments.first(), (-1, len(SIGNALS)))
        stddevs = np.sqrt(np.diag(covariances))
        scales = _scaling_factors(stddevs)
        _, eigenvectors = np.linalg.eigh(covariances * np.outer(scales, scales))
        return cls(means, stddevs, eigenvectors[:, ::-1][:, :n_components])

    def residual(self) -> Column:
        """Return the squared distance of a minute's standardised signals from the subspace."""
        projection = (
            np.eye(len(SIGNALS)) - self.components @ self.components.T
        ) * _scaling_factors(self.deviations)
        centred = [col(name) - mean for name, mean in zip(SIGNALS, self.means.tolist())]
        return sum(
            sum(value * weight for value, weight in zip(centred, row)) ** 2
            for row in projection.tolist()
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "mean": self.means,
            "deviation": self.deviations,
            "components": self.components.tolist(),
        }
        return spark.createDataFrame(pa.table({"signal": SIGNALS, **columns})).coalesce(
            1
        )


def score_against_subspace(packets: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a `NormalSubspace`, and return each minute's ``residual``."""
    signals = materialize(minute_signals(minute_counts(packets)), "signals")
    subspace = NormalSubspace.fit(signals)
    save(subspace.as_table(packets.sparkSession), model_path)
    return signals.select(*MINUTE_KEY, "packets", subspace.residual().alias("residual"))


def _scaling_factors(stddevs: np.ndarray) -> np.ndarray:
    """Return the inverse standard deviation of each signal, or 0 for constant signals."""
    return np.divide(
        1, stddevs, out=np.zeros_like(stddevs), where=stddevs >= MIN_STDDEV
    )


def minute_entropy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes with unusually high or low address or port entropy."""
    return flag_entropy_jumps(read_packets(spark, data_dir))


def minute_subspace_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each minute by the PCA reconstruction error of its volume and entropy signals."""
    packets = read_packets(spark, data_dir)
    return score_against_subspace(
        packets, output_dir or new_scratch_path(spark, "subspace")
    )
