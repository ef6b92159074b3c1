"""Deduplicate packets from the network tap before storing them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    is_valid_utf8,
    isnull,
    left,
    lit,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tracemill.operators import skew
from tracemill.operators.batches import iter_id_batches
from tracemill.schema import PACKET_FIELDS, PACKET_SCHEMA
from tracemill.sources.scratch import materialize_counted, scratch_scope
from tracemill.sources.stores import PacketStore
from tracemill.sources.tables import Table
from tracemill.streaming.feeds import start
from tracemill.streaming.live_tables import LiveTable, with_batch_id

# Maximum number of time buckets in an IN filter. A batch with more reads all stored hashes for its traces.
MAX_FILTER_RANGES = 200


def store_distinct_packets(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Write the first occurrence of each row to a packet store, regardless of how late its duplicates arrive.

    Spark's streaming ``dropDuplicates`` would hold the whole archive as state and send all duplicates of a row
    to one task, so this job deduplicates against the store instead. Duplicates share a trace and timestamp, so each
    batch reads only the row hashes in its own time buckets and compares full rows only when hashes match. Rows are
    shuffled and sorted as single delimited strings, which are much smaller than their many short columns.
    """
    path = f"{folder}/result"
    schema = (
        StructType([*PACKET_SCHEMA])
        .add("stretch", "string")
        .add("row_hash", "long")
        .add("batch_id", "long")
    )
    table = Table(feed.sparkSession, path, schema, ["trace_id", "batch_id"])
    # The first eight digits of a ten-digit epoch timestamp give 100-second buckets.
    time_bucket = coalesce(left("time_epoch", lit(8)), lit(""))
    dedup_cols = {"stretch": time_bucket, "row_hash": xxhash64(*PACKET_SCHEMA.names)}

    def write_new_packets(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            incoming_df = batch_df.withColumns(dedup_cols)
            hashes, row_count = materialize_counted(
                incoming_df.select("trace_id", *dedup_cols), "hashes"
            )
            for trace_ids in iter_id_batches(hashes.select("trace_id").distinct()):
                # A retried batch must not be deduplicated against the output of its own previous attempt.
                history_df = table.read(trace_ids).filter(col("batch_id") < batch_id)
                trace_filter = col("trace_id").isin(trace_ids)
                new_df = with_batch_id(
                    _deduplicate_against_history(
                        incoming_df.filter(trace_filter),
                        hashes.filter(trace_filter),
                        history_df,
                    ),
                    batch_id,
                )
                sorted_df = table.clustered(new_df, row_count).sortWithinPartitions(
                    *table.partition_by
                )
                table.replace(
                    _unpack_fields(sorted_df).withColumns(dedup_cols), clustered=True
                )

    query = start(
        feed.select(*PACKET_SCHEMA.names),
        f"{folder}/checkpoint",
        write_new_packets,
        interval,
    )
    return LiveTable(query, PacketStore(feed.sparkSession, path))


def _deduplicate_against_history(
    incoming_df: DataFrame, incoming_hashes: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the distinct rows of `incoming_df` that are not in `history_df`, in `_pack_fields` format."""
    time_buckets = [
        row.stretch
        for row in incoming_hashes.select("stretch")
        .distinct()
        .take(MAX_FILTER_RANGES + 1)
    ]
    if len(time_buckets) <= MAX_FILTER_RANGES:
        history_df = history_df.filter(col("stretch").isin(time_buckets))

    def union_with_history(df: DataFrame) -> DataFrame:
        return df.withColumn("is_new", lit(True)).union(
            history_df.select(*df.columns, lit(False))
        )

    hash_counts = (
        union_with_history(incoming_hashes)
        .groupBy("row_hash")
        .agg(count("*").alias("n"), bool_or("is_new").alias("is_new"))
    )
    candidate_hashes, candidate_count = materialize_counted(
        hash_counts.filter("is_new AND n > 1").select("row_hash"), "suspects"
    )
    if candidate_count > skew.MOST_BROADCAST_ROWS:
        # Without a broadcast, filtering to candidate duplicates needs the same shuffle as comparing all rows.
        return _keep_new_distinct_rows(union_with_history(incoming_df))
    unique_df = incoming_df.join(broadcast(candidate_hashes), "row_hash", "left_anti")
    return _pack_fields(unique_df).union(
        _keep_new_distinct_rows(
            union_with_history(incoming_df).join(
                broadcast(candidate_hashes), "row_hash", "left_semi"
            )
        )
    )


def _keep_new_distinct_rows(packets: DataFrame) -> DataFrame:
    """Return one packed row per group of identical packets, keeping only groups where every row has ``is_new`` set."""
    grouped = _pack_fields(packets, "is_new").groupBy("trace_id", "line", "cells")
    return (
        grouped.agg(bool_and("is_new").alias("is_new")).filter("is_new").drop("is_new")
    )


def _pack_fields(packets: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Pack the packet fields into a tab-separated ``line``.

    Rows containing a null, a tab or invalid UTF-8 would not round-trip, so they use a ``cells`` array instead.
    """
    line = concat_ws("\t", *PACKET_FIELDS)
    is_tsv_safe = ~concat(*PACKET_FIELDS).contains("\t") & is_valid_utf8(line)
    lines = packets.withColumn("line", when(is_tsv_safe, line))
    return lines.select(
        "trace_id",
        "line",
        when(isnull("line"), array(*PACKET_FIELDS)).alias("cells"),
        *passthrough_cols,
    )


def _unpack_fields(packed_df: DataFrame) -> DataFrame:
    split_df = packed_df.withColumn("cells", coalesce(split("line", "\t"), "cells"))
    return split_df.withColumns(
        {name: col("cells")[index] for index, name in enumerate(PACKET_FIELDS)}
    )
