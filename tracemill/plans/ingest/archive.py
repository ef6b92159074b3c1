"""Ingestion status: which traces have been captured, extracted, stored and processed, and which are missing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from tracemill.functions.aggregates import total
from tracemill.functions.names import (
    file_name,
    folder_name,
    is_trace_id,
    strip_whitespace,
    table_name,
    trace_date,
)
from tracemill.operators.ordering import with_row_number
from tracemill.sources.ledger import FAILED, OK, parse_entry_trace_ids
from tracemill.sources.stores import PacketStore, Warehouse
from tracemill.sources.tables import read_packets, read_table

# Archive folders for raw captures and the text files extracted from them.
CAPTURE_FOLDER = "unzipped"
TEXT_FOLDER = "extracted"


def find_unloaded_files(listing: DataFrame, store: PacketStore) -> DataFrame:
    """Return extracted files not yet in the store, numbered in name order. Non-trace files are flagged."""
    files = (
        listing.filter(folder_name() == TEXT_FOLDER)
        .groupBy(strip_whitespace(file_name()).alias("trace_id"))
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )
    unloaded_files = files.join(store.trace_ids(), "trace_id", "left_anti")
    is_trace = is_trace_id(col("trace_id"))
    return with_row_number(unloaded_files, [], "trace_id").select(
        "trace_id",
        is_trace.alias("is_trace"),
        when(is_trace, trace_date()).alias("trace_date"),
        table_name(),
        "size_bytes",
        col("position").cast("int"),
    )


def summarise_ledger(entries: DataFrame, packets: DataFrame) -> DataFrame:
    """Return each trace's ``state``: done if any ledger entry is ok, else failed if any failed, else pending."""
    is_failed = col("outcome") == FAILED
    ledger_stats = (
        parse_entry_trace_ids(entries)
        .groupBy("trace_id")
        .agg(
            count_if(col("outcome") == OK).alias("ok_entries"),
            count_if(is_failed).alias("failed_entries"),
            F.max(when(is_failed, struct("processed_at", "reason")))["reason"].alias(
                "last_reason"
            ),
        )
    )
    count_columns = ["stored_rows", "ok_entries", "failed_entries"]
    state = when(col("ok_entries") > 0, "done").when(
        col("failed_entries") > 0, "failed"
    )
    traces = (
        _count_stored_rows(packets)
        .join(ledger_stats, "trace_id", "full")
        .fillna(0, count_columns)
    )
    return traces.select(
        "trace_id",
        *count_columns,
        state.otherwise("pending").alias("state"),
        "last_reason",
    )


def reconcile_stages(
    listing: DataFrame, packets: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count the traces that reached each pipeline stage per day, and list the ``incomplete`` ones."""
    files = listing.select(folder_name().alias("folder"), file_name().alias("trace_id"))
    captures = files.filter(col("folder") == CAPTURE_FOLDER)
    stages = {
        "captured": captures.select(
            substring_index("trace_id", ".", 1).alias("trace_id")
        ),
        "extracted": files.filter(col("folder") == TEXT_FOLDER).select("trace_id"),
        "stored": _count_stored_rows(packets),
        "processed": parse_entry_trace_ids(entries)
        .filter(col("outcome") == OK)
        .select("trace_id"),
    }
    trace_stages = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (traces.withColumn("stage", lit(stage)) for stage, traces in stages.items()),
    )
    per_trace = (
        trace_stages.filter(is_trace_id(col("trace_id")))
        .groupBy("trace_id")
        .agg(
            *(bool_or(col("stage") == stage).alias(stage) for stage in stages),
            total("stored_rows").alias("stored_rows"),
        )
    )
    # A trace id is a date plus four digits, so each collected list is bounded at 10,000 ids.
    incomplete_ids = sort_array(collect_list(when(~least(*stages), col("trace_id"))))
    return per_trace.groupBy(trace_date()).agg(
        *(count_if(stage).alias(stage) for stage in stages),
        F.sum("stored_rows").alias("stored_rows"),
        incomplete_ids.alias("incomplete"),
    )


def _count_stored_rows(packets: DataFrame) -> DataFrame:
    return packets.groupBy("trace_id").agg(count("*").alias("stored_rows"))


def discover_new_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extracted files that the next load would pick up."""
    return find_unloaded_files(
        read_table(spark, data_dir, "file_listing"),
        Warehouse.open(spark, data_dir).packets,
    )


def ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which traces are done, failed or pending, and which were processed more than once."""
    return summarise_ledger(
        read_table(spark, data_dir, "trace_ledger"), read_packets(spark, data_dir)
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traces that stalled between capture and feature extraction, grouped by day."""
    listing = read_table(spark, data_dir, "file_listing")
    entries = read_table(spark, data_dir, "trace_ledger")
    return reconcile_stages(listing, read_packets(spark, data_dir), entries)
