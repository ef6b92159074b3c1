"""Load folders of trace files into the packet store.

Three load modes share one write path. `load_whole_traces` is strict: one ragged line fails the file.
`load_good_lines` is permissive: ragged lines are quarantined. `replace_traces` is also permissive, and lets a
redelivered file overwrite its trace. Large files are read and written in parallel without shuffling
their packets. Every job can be safely interrupted and restarted.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from tracemill.functions.aggregates import volume_aggregates
from tracemill.operators.batches import BATCH_SIZE, iter_id_batches, isolate_failures
from tracemill.operators.properties import parse_packet_properties
from tracemill.sources.filesystem import FileInfo, list_file_info
from tracemill.sources.ledger import OK
from tracemill.sources.scratch import new_scratch_path
from tracemill.sources.stores import PacketStore, Quarantine, Warehouse
from tracemill.sources.tables import Table, create_small_df, create_string_df
from tracemill.sources.trace_files import (
    is_valid_line,
    is_copy_in_progress,
    list_traces,
    parse_packets,
    filter_ragged_lines,
    read_lines,
)

_RAGGED_LINES_PREFIX = "ragged lines: "
_WRITTEN_SCHEMA = "trace_id string, rows_before long"


class StrictLoadResult(NamedTuple):
    """The (total, ragged) line counts of each non-empty file, and the failure reason for each rejected file."""

    line_counts: dict[str, tuple[int, int]]
    failures: dict[str, str]


def load_whole_traces(
    folder: str, warehouse: Warehouse, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Load each file not yet in the store all-or-nothing, continuing past files that fail.

    Returns the ``status`` of every stored or delivered trace (untouched, skipped, loaded or failed), its
    ``stored_rows`` and, for files that were validated, their ``ragged_lines``.
    """
    store = warehouse.packets
    files = list_file_info(warehouse.spark, folder)
    delivered_ids = create_string_df(warehouse.spark, trace_id=files)
    existing_ids = store.trace_ids()
    for trace_ids in iter_id_batches(
        delivered_ids.join(existing_ids, "trace_id", "left_anti"), batch_size
    ):
        load_files_strict(folder, {name: files[name] for name in trace_ids}, warehouse)

    status = (
        when(isnull("delivered"), "untouched")
        .when(col("stored_before"), "skipped")
        .when(col("outcome") == OK, "loaded")
        .otherwise("failed")
    )
    ragged_count = regexp_extract(
        "reason", rf"\A{_RAGGED_LINES_PREFIX}(\d+)\z", 1
    ).try_cast("long")
    return (
        delivered_ids.withColumn("delivered", lit(True))
        .join(existing_ids.withColumn("stored_before", lit(True)), "trace_id", "full")
        .join(warehouse.load_ledger.latest(), "trace_id", "left")
        .join(measure_stored_volumes(store), "trace_id", "left")
        .select(
            "trace_id",
            status.alias("status"),
            coalesce("stored_rows", lit(0)).alias("stored_rows"),
            when(status == "loaded", 0)
            .when(status == "failed", ragged_count)
            .alias("ragged_lines"),
        )
    )


def load_files_strict(
    folder: str, files: Mapping[str, FileInfo], warehouse: Warehouse
) -> StrictLoadResult:
    """Load the `files` that have no ragged lines, and record every file's outcome in the load ledger."""
    spark, line_counts = warehouse.spark, {}

    def load_batch(ids: Sequence[str]) -> None:
        counts = (
            read_lines(spark, folder, ids)
            .groupBy("trace_id")
            .agg(count("*"), count_if(~is_valid_line()))
        )
        line_counts.update(
            (trace_id, (total, ragged)) for trace_id, total, ragged in counts.collect()
        )
        if valid_ids := [
            trace_id
            for trace_id in ids
            if trace_id in line_counts and not line_counts[trace_id][1]
        ]:
            warehouse.packets.replace(
                parse_packets(read_lines(spark, folder, valid_ids)), clustered=True
            )

    failures = _try_load(files, load_batch)
    failures |= {
        trace_id: f"{_RAGGED_LINES_PREFIX}{ragged}"
        for trace_id, (_, ragged) in line_counts.items()
        if ragged
    }
    warehouse.load_ledger.record(list(files), failures, _fingerprint_files(files))
    return StrictLoadResult(line_counts, failures)


def load_good_lines(
    folder: str, warehouse: Warehouse, batch_size: int = BATCH_SIZE
) -> None:
    """Load valid lines and quarantine the rest, for each file still pending in the load ledger."""
    files = list_file_info(warehouse.spark, folder)
    for trace_ids in iter_id_batches(
        warehouse.load_ledger.pending(
            create_string_df(warehouse.spark, trace_id=files)
        ),
        batch_size,
    ):
        store_files(folder, {name: files[name] for name in trace_ids}, warehouse)


def replace_traces(
    folder: str, warehouse: Warehouse, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Overwrite each trace with its file's valid lines; a file with none leaves the trace unchanged.

    Files whose size and modification time match the trace's last load are skipped. Returns each stored
    trace's ``action`` (added, replaced or kept) and its size before and after.
    """
    spark = warehouse.spark
    store = warehouse.packets
    files = list_file_info(warehouse.spark, folder)
    successful_loads = warehouse.load_ledger.latest().filter(col("outcome") == OK)
    write_log = Table(
        spark, new_scratch_path(spark, "written"), StructType.fromDDL(_WRITTEN_SCHEMA)
    )
    for trace_ids in iter_id_batches(
        find_unrecorded_deliveries(files, successful_loads), batch_size
    ):
        rows_before = dict(store.read(trace_ids).groupBy("trace_id").count().collect())
        stored_ids = store_files(
            folder, {name: files[name] for name in trace_ids}, warehouse
        )
        write_log.append(
            create_small_df(
                spark,
                [(name, rows_before.get(name, 0)) for name in stored_ids],
                _WRITTEN_SCHEMA,
            )
        )

    return (
        measure_stored_volumes(store)
        .join(write_log.read(), "trace_id", "left")
        .selectExpr(
            "trace_id",
            "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_before > 0 THEN 'replaced' ELSE 'kept' END AS action",
            "coalesce(rows_before, stored_rows) AS rows_before",
            "stored_rows AS rows_after",
            "bytes AS bytes_after",
        )
    )


def find_unrecorded_deliveries(
    files: Mapping[str, FileInfo], entries: DataFrame
) -> DataFrame:
    """Return the ``trace_id`` of each file whose name and fingerprint match none of the ledger `entries`."""
    deliveries = create_string_df(
        entries.sparkSession,
        trace_id=files,
        delivery=_fingerprint_files(files).values(),
    )
    return deliveries.join(entries, ["trace_id", "delivery"], "left_anti").select(
        "trace_id"
    )


def validate_files(
    folder: str, quarantine: Quarantine, batch_size: int = BATCH_SIZE
) -> None:
    """Quarantine the ragged lines of every file without loading anything."""
    for trace_ids in iter_id_batches(list_traces(quarantine.spark, folder), batch_size):
        quarantine.keep(
            filter_ragged_lines(read_lines(quarantine.spark, folder, trace_ids)),
            trace_ids,
        )


def store_files(
    folder: str, files: Mapping[str, FileInfo], warehouse: Warehouse
) -> list[str]:
    """Load valid lines, quarantine the rest and update the ledger. Returns the ids of `files` with valid lines."""
    stored_ids = set()

    def load_batch(ids: Sequence[str]) -> None:
        # Observe which files have ragged lines on the first pass, so that only those are read a second time.
        lines = read_lines(warehouse.spark, folder, ids)
        metrics = Observation()
        valid_ids, ragged_ids = (
            collect_set(when(cond, col("trace_id")))
            for cond in (is_valid_line(), ~is_valid_line())
        )
        observed_lines = lines.observe(
            metrics, valid_ids.alias("good"), ragged_ids.alias("ragged")
        )
        warehouse.packets.replace(parse_packets(observed_lines), clustered=True)
        stored_ids.update(metrics.get["good"])
        warehouse.quarantine.keep(
            filter_ragged_lines(
                lines.filter(col("trace_id").isin(metrics.get["ragged"]))
            ),
            ids,
        )

    warehouse.load_ledger.record(
        list(files), _try_load(files, load_batch), _fingerprint_files(files)
    )
    return sorted(stored_ids)


def measure_stored_volumes(store: PacketStore) -> DataFrame:
    """Return ``stored_rows`` and ``bytes`` for each stored trace."""
    volumes = (
        parse_packet_properties(store.read(), "size")
        .groupBy("trace_id")
        .agg(*volume_aggregates())
    )
    return volumes.withColumnRenamed("packets", "stored_rows")


def build_load_audit(warehouse: Warehouse) -> DataFrame:
    """Return warehouse counts for each file in the load ledger, for reconciliation with the source files.

    Includes ``finished_marks``, ``stored_rows``, ``bytes``, ``distinct_rows`` and ``ragged_lines``.
    Spark prunes the computation of any count that is not selected.
    """
    audit = warehouse.load_ledger.latest().select(
        "trace_id", col("ok_entries").alias("finished_marks")
    )
    for counts in (
        measure_stored_volumes(warehouse.packets),
        warehouse.packets.read()
        .distinct()
        .groupBy("trace_id")
        .agg(count("*").alias("distinct_rows")),
        warehouse.quarantine.lines()
        .groupBy("trace_id")
        .agg(count("*").alias("ragged_lines")),
    ):
        audit = audit.join(counts, "trace_id", "left")
    return audit.fillna(0)


def _fingerprint_files(files: Mapping[str, FileInfo]) -> dict[str, str]:
    return {
        name: f"{info.size} bytes at {info.modified_ms}" for name, info in files.items()
    }


def _try_load(
    files: Mapping[str, FileInfo], load_batch: Callable[[Sequence[str]], None]
) -> dict[str, str]:
    """Run `load_batch` on fully copied, non-empty files, and return the reason for each rejected or failed file."""
    rejected = {
        name: "the file is still being copied"
        for name in files
        if is_copy_in_progress(name)
    }
    rejected |= {
        name: "the file is empty" for name, info in files.items() if not info.size
    }
    return rejected | isolate_failures(
        [name for name in files if name not in rejected], load_batch
    )
