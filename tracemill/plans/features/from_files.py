"""End-to-end job that loads a folder of trace files and stores their features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tracemill.functions.names import trace_date
from tracemill.plans.features.extraction import extract_features, find_pending_traces
from tracemill.plans.features.setup import prepare_capture_days
from tracemill.plans.features.vector import feature_rows
from tracemill.plans.ingest.loading import load_whole_traces
from tracemill.sources.ledger import FAILED, OK
from tracemill.sources.stores import Warehouse


def update_warehouse(input_dir: str, listing: DataFrame, warehouse: Warehouse) -> None:
    """Prepare the listing's day partitions, load new files from `input_dir` and extract missing features."""
    prepare_capture_days(listing, warehouse.features)
    load_whole_traces(input_dir, warehouse)
    extract_features(warehouse, prepared_days_only=True)


def get_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the ``status`` and any failure ``reason`` of each file in the load ledger or the packet store.

    The status is load_failed, write_failed, pending (awaiting extraction), empty (no valid lines) or ok.
    """
    status = (
        when(col("load") == FAILED, "load_failed")
        .when(col("outcome") == FAILED, "write_failed")
        .when(col("pending"), "pending")
        .when(col("outcome") == OK, "ok")
        .otherwise("empty")
    )
    return (
        warehouse.load_ledger.latest()
        .selectExpr("trace_id", "outcome AS load", "reason AS load_reason")
        .join(warehouse.packets.trace_ids(), "trace_id", "full")
        .join(warehouse.feature_ledger.latest(), "trace_id", "left")
        .join(
            find_pending_traces(warehouse).withColumn("pending", lit(True)),
            "trace_id",
            "left",
        )
        .select(
            "trace_id",
            trace_date(),
            status.alias("status"),
            coalesce("load_reason", "reason").alias("reason"),
        )
    )


def get_features_by_file(warehouse: Warehouse) -> DataFrame:
    """Return one row per file and feature with its `get_file_outcomes` status. Values are null for failed files."""
    file_features = get_file_outcomes(warehouse).join(
        warehouse.features.read(), ["trace_id", "trace_date"], "left"
    )
    return feature_rows(file_features, "trace_id", "trace_date", "status")
