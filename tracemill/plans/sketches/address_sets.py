"""Persisted address sketches for estimating distinct counts and overlap across periods without rescanning packets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)
from pyspark.sql.types import StructType

from tracemill.functions.names import trace_date
from tracemill.functions.tokens import address, evaluate_once, tokens
from tracemill.operators.batches import BATCH_SIZE, iter_id_batches
from tracemill.operators.ordering import top_n_per_group, with_row_number
from tracemill.operators.periods import roll_up
from tracemill.schema import ADDRESS_FIELDS
from tracemill.sources.coverage import Coverage
from tracemill.sources.scratch import materialize, new_scratch_path
from tracemill.sources.stores import PacketStore, Warehouse
from tracemill.sources.tables import Table

# 2^14 HyperLogLog registers: at most 16 KB for a standard error of 0.8%.
HLL_BITS = 14

# 2^15 hashes per theta sketch: at most 256 KB, for a standard error of at most 0.003 in the Jaccard overlap.
THETA_BITS = 15

# Compare days in square tiles of this size to limit both the sketches per task and their replication in the shuffle.
DAYS_PER_TILE = 16


class AddressSketches:
    """Sketch table with one bounded-size row per trace delivery. A trace's latest ``version`` is its current row.

    Each row has a HyperLogLog sketch of the raw tokens in each address field and a theta sketch of the ``senders``.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema_ddl = "trace_id string, delivery string, version long, ip_src binary, ip_dst binary, senders binary"
        self.table = Table(spark, path, StructType.fromDDL(schema_ddl))

    def update(self, store: PacketStore, batch_size: int = BATCH_SIZE) -> None:
        """Append sketches for new or replaced traces, creating the table if needed."""
        changes = materialize(
            Coverage(store.spark, self.table.path).changes(store), "changes"
        )
        version = (self.table.read().agg(F.max("version")).first()[0] or 0) + 1
        for trace_ids in iter_id_batches(changes.select("trace_id"), batch_size):
            sketches = _sketch_traces(store.traces(trace_ids)).join(changes, "trace_id")
            self.table.append(sketches.withColumn("version", lit(version).cast("long")))

    def current(self) -> DataFrame:
        return top_n_per_group(
            self.table.read(), ["trace_id"], 1, desc("version")
        ).drop("delivery", "version", "position")

    def estimates(self) -> DataFrame:
        """Count ``traces`` and estimate distinct tokens in each address field, per trace, day, month and archive."""

        def merge_sketches(sketches: DataFrame) -> DataFrame:
            unions = (hll_union_agg(field).alias(field) for field in ADDRESS_FIELDS)
            return sketches.groupBy("period").agg(
                *unions, F.sum("traces").alias("traces")
            )

        periods = roll_up(
            self.current().select("trace_id", *ADDRESS_FIELDS, expr("1L AS traces")),
            merge_sketches,
        )
        return periods.withColumns(
            {field: hll_sketch_estimate(field) for field in ADDRESS_FIELDS}
        )

    def senders_by_day(self) -> DataFrame:
        """Return a theta ``sketch`` of each day's source addresses, or null for days with none."""
        days = (
            self.current()
            .groupBy(trace_date())
            .agg(theta_union_agg("senders", THETA_BITS).alias("sketch"))
        )
        return days.withColumn(
            "sketch", when(theta_sketch_estimate("sketch") > 0, col("sketch"))
        )

    def report(self) -> DataFrame:
        """Return `estimates` plus each day's sender ``overlap`` with the previous captured day."""
        days = with_row_number(self.senders_by_day(), [], "trace_date")
        previous_days = days.selectExpr("sketch AS a", "position + 1 AS position")
        pairs = days.withColumnRenamed("sketch", "b").join(previous_days, "position")
        overlaps = _with_overlap(pairs).selectExpr(
            "'day' AS level", "trace_date AS period", "overlap"
        )
        return (
            self.estimates()
            .join(overlaps, ["level", "period"], "left")
            .selectExpr(
                "level",
                "period",
                "traces",
                "ip_src AS src_estimate",
                "ip_dst AS dst_estimate",
                "overlap",
            )
        )


def estimate_day_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the senders' Jaccard ``overlap`` and ``union_size`` for every pair of days, using only sketches.

    The result is a day-by-day matrix; neither its size nor its cost grows with traffic volume.
    """
    numbered = with_row_number(sketches, [], "trace_date")
    days = numbered.selectExpr(
        "trace_date", "sketch", f"position div {DAYS_PER_TILE} AS band"
    )
    last_band = lit(days.count() // DAYS_PER_TILE)
    earlier = days.toDF("day_a", "a", "row").withColumn(
        "column", explode(sequence("row", last_band))
    )
    later = days.toDF("day_b", "b", "column").withColumn(
        "row", explode(sequence(lit(0), "column"))
    )
    pairs = earlier.join(later.hint("shuffle_hash"), ["row", "column"]).filter(
        col("day_a") < col("day_b")
    )
    return _with_overlap(pairs).select("day_a", "day_b", "overlap", "union_size")


def _sketch_traces(packets: DataFrame) -> DataFrame:
    layers = arrays_zip(
        *(
            coalesce(tokens(col(field)), array()).alias(field)
            for field in ADDRESS_FIELDS
        )
    )
    exploded = packets.select(
        "trace_id", posexplode_outer(layers).alias("layer", "tokens")
    )
    # Sketches ignore empty strings, so prefix every token to ensure the empty token is counted.
    prefixed_tokens = {
        field: concat(lit("#"), f"tokens.{field}") for field in ADDRESS_FIELDS
    }
    hll_sketches = (
        hll_sketch_agg(token, HLL_BITS).alias(field)
        for field, token in prefixed_tokens.items()
    )
    source = when(col("layer") == 0, address(col("tokens.ip_src")))
    sender_sketch = theta_sketch_agg("source", THETA_BITS).alias("senders")
    return (
        exploded.withColumn("source", evaluate_once(source))
        .groupBy("trace_id")
        .agg(*hll_sketches, sender_sketch)
    )


def _with_overlap(pairs: DataFrame) -> DataFrame:
    # Intersect with the union sketch so that both estimates use the same sample of hashes.
    intersection_size = theta_sketch_estimate(
        theta_intersection(theta_intersection("a", "b"), col("either"))
    )
    metrics = {
        "union_size": theta_sketch_estimate("either"),
        "overlap": intersection_size / theta_sketch_estimate("either"),
    }
    return pairs.withColumn("either", theta_union("a", "b", THETA_BITS)).withColumns(
        metrics
    )


def _load_address_sketches(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> AddressSketches:
    sketches = AddressSketches(
        spark, output_dir or new_scratch_path(spark, "address_summaries")
    )
    sketches.update(Warehouse.open(spark, data_dir).packets)
    return sketches


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or update the per-trace sketches and use them to estimate distinct addresses per period."""
    estimates = _load_address_sketches(spark, data_dir, output_dir).estimates()
    return estimates.unpivot(
        ["level", "period"], list(ADDRESS_FIELDS), "field", "estimate"
    )


def approx_day_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or update the per-trace sketches and use them to estimate sender overlap between days."""
    return estimate_day_overlap(
        _load_address_sketches(spark, data_dir, output_dir).senders_by_day().dropna()
    )
