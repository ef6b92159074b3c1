"""Delivery reconciliation: record an outcome for every listed or received file."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from tracemill.functions.names import file_name, folder_name
from tracemill.operators.batches import BATCH_SIZE, iter_id_batches
from tracemill.plans.ingest.archive import TEXT_FOLDER
from tracemill.plans.ingest.loading import StrictLoadResult, load_files_strict
from tracemill.sources.filesystem import FileInfo, list_file_info
from tracemill.sources.ledger import utc_now
from tracemill.sources.scratch import materialize
from tracemill.sources.stores import Warehouse
from tracemill.sources.tables import create_small_df, create_string_df

_NOT_DELIVERED_REASON = "the file is listed but was not delivered"
_OUTCOME_SCHEMA = "file_name string, listed boolean, outcome string, lines long, ragged_lines long, reason string"


class DeliveryReport(NamedTuple):
    """The per-file `outcomes` of one run and the number of `failed` files."""

    outcomes: DataFrame
    failed: int


def reconcile_delivery(
    listing: DataFrame, folder: str, warehouse: Warehouse, batch_size: int = BATCH_SIZE
) -> DeliveryReport:
    """Load each new file in `folder` all-or-nothing, and reconcile the folder with the archive's `listing`.

    Each ``file_name`` has one ``outcome``: skipped (already stored), missing, empty, ragged, unreadable or loaded.
    Each row also includes the ``listed`` flag, ``lines``, ``ragged_lines``, ``stored_rows`` and any failure ``reason``.
    """
    spark = warehouse.spark
    files = list_file_info(warehouse.spark, folder)
    run_id = uuid4().hex
    failed_count = 0
    listed = (
        listing.filter(folder_name() == TEXT_FOLDER)
        .select(file_name().alias("trace_id"))
        .distinct()
    )
    stored = warehouse.packets.trace_ids().withColumn("stored", lit(True))
    traces = listed.withColumn("listed", lit(True)).join(
        create_string_df(spark, trace_id=files), "trace_id", "full"
    )
    traces = materialize(traces.join(stored, "trace_id", "left").fillna(False), "names")

    for trace_ids in iter_id_batches(traces.select("trace_id"), batch_size):
        batch = traces.filter(col("trace_id").isin(trace_ids)).collect()
        new_ids = [row.trace_id for row in batch if not row.stored]
        new_files = {name: files[name] for name in new_ids if name in files}
        result = (
            load_files_strict(folder, new_files, warehouse)
            if new_files
            else StrictLoadResult({}, {})
        )
        if missing_ids := [name for name in new_ids if name not in files]:
            warehouse.load_ledger.record(
                missing_ids, dict.fromkeys(missing_ids, _NOT_DELIVERED_REASON)
            )
        failed_count += len(result.failures) + len(missing_ids)
        rows = [
            (
                row.trace_id,
                row.listed,
                *_classify_outcome(row, files.get(row.trace_id), result),
            )
            for row in batch
        ]
        audit_columns = {"run": lit(run_id), "recorded_at": utc_now()}
        warehouse.deliveries.append(
            create_small_df(spark, rows, _OUTCOME_SCHEMA)
            .withColumns(audit_columns)
            .coalesce(1)
        )

    row_counts = (
        warehouse.packets.read()
        .groupBy("trace_id")
        .count()
        .toDF("file_name", "stored_rows")
    )
    outcomes = (
        warehouse.deliveries.read()
        .filter(col("run") == run_id)
        .join(row_counts, "file_name", "left")
    )
    columns = [
        "file_name",
        "listed",
        "outcome",
        "lines",
        "ragged_lines",
        "stored_rows",
        "reason",
    ]
    return DeliveryReport(
        outcomes.fillna(0, "stored_rows").select(columns), failed_count
    )


def _classify_outcome(
    row: Row, file: FileInfo | None, result: StrictLoadResult
) -> tuple[str, int | None, int | None, str | None]:
    if row.stored:
        return "skipped", None, None, None
    if file is None:
        return "missing", None, None, _NOT_DELIVERED_REASON
    (line_count, ragged_count), reason = result.line_counts.get(
        row.trace_id, (0, 0)
    ), result.failures.get(row.trace_id)
    if ragged_count:
        return "ragged", line_count, ragged_count, reason
    if reason and file.size:
        return "unreadable", None, None, reason
    return "loaded" if line_count else "empty", line_count, 0, reason
