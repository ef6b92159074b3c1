"""Watch a folder and process each trace file once, as it arrives.

Each file holds a complete trace and belongs to a single batch, so these jobs are stateless. Each write overwrites
the trace's partition and the ledgers track completed work, which makes batch retries idempotent.

The stream contains only file names; the batch loader reads the contents. Spark's file source skips empty and hidden
files, so the folder is scanned for those at startup and on every batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracemill.operators.batches import iter_id_batches
from tracemill.plans.features.extraction import extract_features
from tracemill.plans.ingest.loading import find_unrecorded_deliveries, store_files
from tracemill.sources.filesystem import list_file_info
from tracemill.sources.scratch import scratch_scope
from tracemill.sources.stores import Warehouse
from tracemill.sources.trace_files import is_hidden, stream_traces
from tracemill.streaming.feeds import FILES_PER_BATCH, start


def watch_and_load(
    folder: str,
    warehouse: Warehouse,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Store the valid lines of each arriving file and quarantine the invalid ones."""
    return _start_file_stream(
        folder, warehouse, checkpoint_path, interval, files_per_batch, lambda: None
    )


def watch_and_extract(
    folder: str,
    warehouse: Warehouse,
    checkpoint_path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load files as `watch_and_load` does, then store their features and update the feature ledger.

    Files with no valid lines are recorded as failed.
    """

    def run_extraction() -> None:
        extract_features(warehouse)
        _record_files_without_packets(warehouse)

    warehouse.features.create()
    return _start_file_stream(
        folder, warehouse, checkpoint_path, interval, files_per_batch, run_extraction
    )


def _start_file_stream(
    folder: str,
    warehouse: Warehouse,
    checkpoint_path: str,
    interval: str | None,
    files_per_batch: int,
    post_load_hook: Callable[[], None],
) -> StreamingQuery:
    spark = warehouse.spark
    ledger = warehouse.load_ledger

    def load_batches(batches: list[list[str]]) -> bool:
        files = list_file_info(spark, folder)
        if hidden_or_empty_files := {
            name: info
            for name, info in files.items()
            if is_hidden(name) or not info.size
        }:
            batches = [
                *batches,
                *iter_id_batches(
                    ledger.pending(
                        find_unrecorded_deliveries(
                            hidden_or_empty_files, ledger.entries()
                        )
                    )
                ),
            ]
        for trace_ids in batches:
            with scratch_scope(spark):
                store_files(
                    folder,
                    {name: files[name] for name in trace_ids if name in files},
                    warehouse,
                )
            if missing_files := [name for name in trace_ids if name not in files]:
                ledger.record(
                    missing_files, dict.fromkeys(missing_files, "the file is gone")
                )
        return bool(batches)

    def on_batch(batch_df: DataFrame, _: int) -> None:
        load_batches(
            list(iter_id_batches(ledger.pending(batch_df), files_per_batch + 1))
        )
        post_load_hook()

    if load_batches([]):
        post_load_hook()
    return start(
        stream_traces(spark, folder, files_per_batch),
        checkpoint_path,
        on_batch,
        interval,
    )


def _record_files_without_packets(warehouse: Warehouse) -> None:
    empty_traces = warehouse.load_ledger.finished().join(
        warehouse.packets.trace_ids(), "trace_id", "left_anti"
    )
    unrecorded_traces = empty_traces.join(
        warehouse.feature_ledger.entries(), "trace_id", "left_anti"
    )
    for trace_ids in iter_id_batches(unrecorded_traces.select("trace_id")):
        warehouse.feature_ledger.record(
            trace_ids, dict.fromkeys(trace_ids, "the file has no good line")
        )
