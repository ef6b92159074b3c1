"""Main feature extraction job: compute each stored trace's vector once, write it and record it in the ledger."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tracemill.functions.names import DAY_LENGTH, table_name
from tracemill.operators.batches import BATCH_SIZE, iter_id_batches, isolate_failures
from tracemill.plans.features.setup import prepare_capture_days
from tracemill.plans.features.vector import feature_rows, compute_feature_vectors
from tracemill.sources.scratch import new_scratch_path
from tracemill.sources.stores import FeatureStore, Warehouse
from tracemill.sources.tables import read_table
from tracemill.sources.trace_files import parse_packets, read_line_table


def extract_features(
    warehouse: Warehouse, prepared_days_only: bool = False, batch_size: int = BATCH_SIZE
) -> None:
    """Compute features for the traces returned by `find_pending_traces` and write them to the feature store.

    Vectors are upserted before their ledger entries are written, so an interrupted run is safe to restart.
    A trace that cannot be read or written is recorded as failed and retried on the next run.
    With `prepared_days_only`, this also applies to traces whose day has no partition in the store.
    """
    warehouse.features.create()
    for trace_ids in iter_id_batches(find_pending_traces(warehouse), batch_size):
        failures = (
            _find_unprepared_traces(trace_ids, warehouse.features)
            if prepared_days_only
            else {}
        )
        failures |= refresh_features(
            [t for t in trace_ids if t not in failures], warehouse
        )
        warehouse.feature_ledger.record(trace_ids, failures)


def find_pending_traces(warehouse: Warehouse) -> DataFrame:
    """Return the stored traces that have no successful extraction or were reloaded since their last one."""
    return warehouse.feature_ledger.pending(
        warehouse.packets.trace_ids(), upstream=warehouse.load_ledger
    )


def refresh_features(trace_ids: Sequence[str], warehouse: Warehouse) -> dict[str, str]:
    """Compute and upsert the vectors of the given traces, and return failure reasons by trace ID."""

    def upsert_batch(batch_ids: Sequence[str]) -> None:
        warehouse.features.upsert(
            compute_feature_vectors(warehouse.packets.traces(batch_ids))
        )

    return isolate_failures(trace_ids, upsert_batch)


def get_or_compute_vectors(warehouse: Warehouse) -> DataFrame:
    """Return every stored trace's vector, computing pending ones and reading the rest from the feature store."""
    if not warehouse.features.exists():
        return compute_feature_vectors(warehouse.packets.read())
    pending = find_pending_traces(warehouse)
    stored = (
        warehouse.features.read()
        .join(pending, "trace_id", "left_anti")
        .drop("trace_date")
    )
    computed = (
        compute_feature_vectors(warehouse.packets.traces(trace_ids))
        for trace_ids in iter_id_batches(pending)
    )
    return reduce(DataFrame.unionByName, computed, stored)


def build_extraction_report(warehouse: Warehouse) -> DataFrame:
    """Return the latest entry, ``ok_entries`` and a summary of the stored features for each trace in the ledger."""
    latest_entries = warehouse.feature_ledger.latest().select(
        "trace_id", table_name(), "outcome", "reason", "ok_entries"
    )
    feature_summary = (
        warehouse.features.read()
        .groupBy("trace_id")
        .agg(
            count("*").alias("feature_rows"),
            F.max("vol").alias("vol"),
            F.max("num_pkts").alias("num_pkts"),
        )
    )
    return latest_entries.join(feature_summary, "trace_id", "left").fillna(
        0, "feature_rows"
    )


def open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Warehouse:
    """Open a warehouse in `output_dir` that reads packets directly from `data_dir` without copying them."""
    warehouse = Warehouse.at(spark, output_dir or new_scratch_path(spark, "warehouse"))
    return replace(warehouse, packets=Warehouse.open(spark, data_dir).packets)


def open_warehouse_with_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Warehouse:
    """Call `open_warehouse` and, if its feature ledger is empty, seed it from ``trace_ledger`` in `data_dir`."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    ledger = warehouse.feature_ledger
    if ledger.read().isEmpty():
        ledger.append(read_table(spark, data_dir, "trace_ledger").to(ledger.schema))
    return warehouse


def _find_unprepared_traces(
    trace_ids: Sequence[str], store: FeatureStore
) -> dict[str, str]:
    prepared_days = set(store.days())
    return {
        t: f"day {t[:DAY_LENGTH]} is not prepared"
        for t in trace_ids
        if t[:DAY_LENGTH] not in prepared_days
    }


def trace_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trace with one column per feature. Nothing is written."""
    return get_or_compute_vectors(Warehouse.open(spark, data_dir))


def extract_trace_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the features of every trace, and return them as one row per trace and feature."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    extract_features(warehouse)
    return feature_rows(warehouse.features.read(), "trace_id", "trace_date")


def extract_features_with_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store features only for days that have a raw capture, and report the outcome of each trace."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    prepare_capture_days(
        read_table(spark, data_dir, "file_listing"), warehouse.features
    )
    extract_features(warehouse, prepared_days_only=True)
    return build_extraction_report(warehouse).drop("ok_entries")


def extract_pending_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume extraction from a copy of ``trace_ledger``, and return the features of the traces that were pending."""
    warehouse = open_warehouse_with_ledger(spark, data_dir, output_dir)
    extract_features(warehouse)
    return feature_rows(warehouse.features.read(), "trace_id", "trace_date")


def upsert_trace_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract pending features, then upsert those of the incoming files without recomputing other traces."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    extract_features(warehouse)
    incoming_packets = parse_packets(read_line_table(spark, data_dir))
    warehouse.features.upsert(compute_feature_vectors(incoming_packets))

    existing = warehouse.feature_ledger.finished().select(
        "trace_id", lit("updated").alias("action")
    )
    actions = (
        incoming_packets.select("trace_id")
        .distinct()
        .join(existing, "trace_id", "left")
        .fillna("inserted", "action")
    )
    vectors = warehouse.features.read().join(actions, "trace_id", "left")
    return feature_rows(
        vectors, "trace_id", "trace_date", "coalesce(action, 'kept') AS action"
    )
