"""Feature store maintenance: refresh the features of reloaded traces and backfill new features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_union,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    size,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tracemill.functions.names import table_name
from tracemill.operators.batches import BATCH_SIZE, iter_id_batches, isolate_failures
from tracemill.operators.counts import count_values_partial
from tracemill.operators.properties import ENDPOINTS, parse_packet_properties
from tracemill.plans.features.extraction import (
    open_warehouse_with_ledger,
    extract_features,
    refresh_features,
    open_warehouse,
)
from tracemill.plans.features.vector import feature_rows
from tracemill.schema import FLAG_BITS
from tracemill.sources.ledger import OK, parse_entry_trace_ids
from tracemill.sources.scratch import materialize
from tracemill.sources.stores import FeatureStore, PacketStore, Warehouse
from tracemill.sources.tables import Table, read_table


@dataclass(frozen=True)
class AddedFeature:
    """A feature column to backfill. `count` aggregates packets into ``n`` per trace, and `formula` derives the value.

    The formula is a SQL expression over the stored features and ``n``, which is 0 if `count` returns no row for a trace.
    """

    name: str
    kind: DataType
    count: Callable[[DataFrame], DataFrame]
    formula: str = "n"


def _count_resets(packets: DataFrame) -> DataFrame:
    flag_counts = count_values_partial(packets, ["trace_id"], ["tcp_flags"])
    return (
        flag_counts.filter(f"bigint(value) & {FLAG_BITS['rst']} != 0")
        .groupBy("trace_id")
        .agg(F.sum("n").alias("n"))
    )


def _count_host_pairs(packets: DataFrame) -> DataFrame:
    return (
        parse_packet_properties(packets, required=ENDPOINTS)
        .distinct()
        .groupBy("trace_id")
        .agg(F.count("*").alias("n"))
    )


EXTRA_FEATURES = (
    AddedFeature(
        "frac_tcp_flags_rst", DoubleType(), _count_resets, "try_divide(n, num_tcp_pkts)"
    ),
    AddedFeature("num_host_pairs", LongType(), _count_host_pairs),
)


def backfill_features(
    packets: PacketStore,
    store: FeatureStore,
    new_features: Sequence[AddedFeature],
    batch_size: int = BATCH_SIZE,
) -> dict[str, str]:
    """Add `new_features` to the store's schema and compute only those features for each trace missing any of them.

    The new columns are null until backfilled. Each row tracks its progress in ``backfilled``, so an interrupted run
    is safe to restart and a re-extracted trace is backfilled again. Returns failure reasons by trace ID.
    """
    store.extend([StructField(feature.name, feature.kind) for feature in new_features])
    base_table = store.table()
    feature_names = lit([feature.name for feature in new_features])
    schema = StructType(
        [*base_table.schema, StructField("backfilled", ArrayType(StringType()))]
    )
    table = Table(store.spark, base_table.path, schema, base_table.partition_by)
    backfilled = coalesce("backfilled", array())

    def backfill_batch(rows: DataFrame, trace_ids: Sequence[str]) -> None:
        rows = rows.filter(col("trace_id").isin(list(trace_ids)))
        for feature in new_features:
            with_counts = rows.join(
                feature.count(packets.traces(trace_ids)), "trace_id", "left"
            ).fillna(0, "n")
            rows = with_counts.withColumn(
                feature.name, expr(feature.formula).cast(feature.kind)
            ).drop("n")
        table.replace_small(
            rows.withColumn("backfilled", array_union(backfilled, feature_names))
        )

    pending = table.read().filter(size(array_except(feature_names, backfilled)) > 0)
    pending = materialize(
        pending.join(packets.trace_ids(), "trace_id", "left_semi"), "lacking"
    )
    failures = {}
    for trace_ids in iter_id_batches(pending.select("trace_id"), batch_size):
        failures |= isolate_failures(trace_ids, partial(backfill_batch, pending))
    return failures


def find_stale_traces(loads: DataFrame, extractions: DataFrame) -> DataFrame:
    """Return traces whose last successful load (``loaded_at``) is later than their last extraction (``extracted_at``).

    A null timestamp is treated as earlier than any other. A trace that was never extracted is pending, not stale.
    """
    succeeded = col("outcome") == OK
    latest_loads = (
        loads.filter(succeeded)
        .groupBy("trace_id", table_name())
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    latest_extractions = (
        extractions.filter(succeeded)
        .groupBy("table_name")
        .agg(F.max("processed_at").alias("extracted_at"))
    )
    is_stale = coalesce(col("loaded_at") > col("extracted_at"), isnotnull("loaded_at"))
    return (
        latest_loads.join(latest_extractions, "table_name")
        .filter(is_stale)
        .drop("table_name")
    )


def refresh_stale_traces(
    loads: DataFrame, warehouse: Warehouse, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Re-extract the traces from `find_stale_traces`, and return those that have packets, with both timestamps.

    Each new ledger entry is timestamped no earlier than its load, so clock skew cannot leave a trace permanently
    stale. A stale trace without packets is recorded as failed.
    """
    warehouse.features.create()
    ledger = warehouse.feature_ledger
    stored = warehouse.packets.trace_ids().withColumn("stored", lit(True))
    stale = materialize(
        find_stale_traces(loads, ledger.read()).join(stored, "trace_id", "left"),
        "stale",
    )
    for trace_ids in iter_id_batches(stale.select("trace_id"), batch_size):
        batch_df = stale.filter(col("trace_id").isin(trace_ids))
        batch_rows = batch_df.selectExpr(
            "trace_id", "string(loaded_at)", "stored"
        ).collect()
        failures = {
            trace.trace_id: "the trace has no packets"
            for trace in batch_rows
            if not trace.stored
        }
        failures |= refresh_features(
            [trace.trace_id for trace in batch_rows if trace.stored], warehouse
        )
        ledger.record(
            trace_ids,
            failures,
            not_before={trace.trace_id: trace.loaded_at for trace in batch_rows},
        )
    return stale.filter("stored").drop("stored")


def _to_microseconds(column_name: str) -> Column:
    seconds = expr(f"{column_name} - TIMESTAMP_NTZ '1970-01-01 00:00:00'").cast(
        "decimal(20, 6)"
    )
    return (seconds * 1_000_000).cast("long")


def refresh_redelivered_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute features for traces reloaded after extraction, detected using only the load and feature ledgers."""
    warehouse = open_warehouse_with_ledger(spark, data_dir, output_dir)
    loads = read_table(spark, data_dir, "load_ledger")
    if "table_name" in loads.columns:
        loads = parse_entry_trace_ids(loads).withColumnRenamed(
            "processed_at", "loaded_at"
        )
    timestamps = {
        "loaded_us": _to_microseconds("loaded_at"),
        "extracted_us": _to_microseconds("extracted_at"),
    }
    refreshed = (
        refresh_stale_traces(loads, warehouse)
        .withColumns(timestamps)
        .join(warehouse.features.read(), "trace_id")
    )
    return feature_rows(refreshed, "trace_id", "trace_date", *timestamps)


def backfill_new_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the features of every trace, then backfill the TCP reset share and the host pair count."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    extract_features(warehouse)
    backfill_features(warehouse.packets, warehouse.features, EXTRA_FEATURES)
    schema = warehouse.features.feature_schema
    rows = feature_rows(
        warehouse.features.read(), "trace_id", "trace_date", schema=schema
    )
    position = (
        array_position(lit(schema.names), col("feature")).cast("int").alias("position")
    )
    return rows.select(*rows.columns[:2], position, *rows.columns[2:])
