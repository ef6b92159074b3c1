"""Incrementally maintained result tables that stay exact regardless of how late a packet arrives.

A watermark would drop late packets, and without one Spark's state store would keep every host and value
forever. State is therefore stored in a table partitioned by trace. Each batch is pre-aggregated and merged into the
state of the affected keys, and only their results are recomputed. Other rows in the same traces are copied without a
shuffle, and other traces are skipped. A batch with too many keys to broadcast re-aggregates the full state of its
traces instead, since separating affected from unaffected rows would shuffle and sort all of it three times.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tracemill.operators import skew
from tracemill.operators.batches import iter_id_batches
from tracemill.sources.scratch import materialize, materialize_counted, scratch_scope
from tracemill.sources.tables import MOST_ROWS_PER_WRITER, Table, create_empty_df
from tracemill.streaming.feeds import start

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the table it maintains."""

    query: StreamingQuery
    table: Table


class TraceSummary:
    """An incremental aggregation of a feed, backed by a ``state`` table and a ``result`` table.

    `summarise` turns packets into partial aggregates, `fold` merges them (leaving already merged rows unchanged), and
    `finish` computes the result from the merged state. All three operate within the groups defined by `keys`. Merged
    rows are tagged with their batch ID so that a retried batch can detect which traces it has already updated.

    State compresses to a few bytes per row, so partitions sized by bytes would hold millions of rows. Merge and write
    partitions are sized by row count instead. `detail_cols` lists the columns that `fold` groups by in addition to
    `keys`; they are used to spread a hot key across several partitions.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        keys: Sequence[str],
        summarise: Transform,
        fold: Transform,
        finish: Transform,
        detail_cols: Sequence[str] = (),
    ):
        spark = stream.sparkSession
        empty_state_df = summarise(create_empty_df(spark, stream.schema))
        self.stream = stream
        self.folder = folder
        self.keys = list(keys)
        self.grain = [*keys, *detail_cols]
        self.summarise = summarise
        self.fold = fold
        self.finish = finish
        self.state = Table(
            spark,
            f"{folder}/state",
            with_batch_id(empty_state_df, 0).schema,
            ["trace_id"],
        )
        self.result = Table(
            spark, f"{folder}/result", finish(empty_state_df).schema, ["trace_id"]
        )

    def maintain(self, interval: str | None) -> LiveTable:
        """Start the streaming query that keeps the result table up to date."""
        return LiveTable(
            start(self.stream, f"{self.folder}/checkpoint", self.absorb, interval),
            self.result,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            partial_df, partial_row_count = materialize_counted(
                self.summarise(batch_df), "part"
            )
            for trace_ids in iter_id_batches(partial_df.select("trace_id").distinct()):
                self.update(
                    trace_ids,
                    partial_df.filter(col("trace_id").isin(trace_ids)),
                    partial_row_count,
                    batch_id,
                )

    def update(
        self,
        trace_ids: list[str],
        partial_df: DataFrame,
        partial_row_count: int,
        batch_id: int,
    ) -> None:
        state_df = self.state.read(trace_ids)
        affected_keys = self._keys_if_few(partial_df, partial_row_count)
        trace_stats = (
            state_df.groupBy("trace_id")
            .agg(F.max("batch_id").alias("latest"), count("*").alias("rows"))
            .collect()
        )
        processed_trace_ids = [
            trace.trace_id for trace in trace_stats if trace.latest == batch_id
        ]
        state_row_count = sum(trace.rows for trace in trace_stats)
        num_copy_partitions = len(trace_ids) + state_row_count // MOST_ROWS_PER_WRITER
        existing_df = (
            state_df
            if affected_keys is None
            else state_df.join(affected_keys, self.keys, "left_semi")
        ).drop("batch_id")
        new_df = partial_df.filter(~col("trace_id").isin(processed_trace_ids))
        combined_df = self._for_folding(
            existing_df.unionByName(new_df), state_row_count + partial_row_count
        )
        merged_df, merged_row_count = materialize_counted(
            self.fold(combined_df), "folded"
        )
        for table, output_df in (
            (self.state, with_batch_id(merged_df, batch_id)),
            (self.result, self.finish(merged_df)),
        ):
            output_df = self._for_writing(table, output_df, merged_row_count)
            if affected_keys is not None:
                unchanged_df = (
                    table.read(trace_ids)
                    .join(affected_keys, self.keys, "left_anti")
                    .coalesce(num_copy_partitions)
                )
                output_df = unchanged_df.unionByName(output_df)
            table.replace(output_df, clustered=True)

    def _keys_if_few(self, partial_df: DataFrame, size: int) -> DataFrame | None:
        """Return the distinct keys with a broadcast hint, or None if there are too many to broadcast.

        `size` is an upper bound on the row count. Spark decides by compressed file size and would otherwise broadcast
        millions of keys. An approximate distinct count uses negligible memory, and its error cannot affect the results.
        """
        keys_df = partial_df.select(self.keys)
        broadcast_limit = skew.MOST_BROADCAST_ROWS
        if (
            size > broadcast_limit
            and keys_df.agg(approx_count_distinct(xxhash64(*self.keys))).first()[0]
            > broadcast_limit
        ):
            return None
        return broadcast(materialize(keys_df.distinct(), "touched"))

    def _for_folding(self, rows: DataFrame, size: int) -> DataFrame:
        """Repartition a large input of at most `size` rows before `fold`.

        The rows are already partial aggregates, so map-side aggregation would barely reduce them.
        """
        return (
            rows
            if size <= MOST_ROWS_PER_WRITER
            else rows.repartition(self._tasks(size), *self.grain)
        )

    def _for_writing(self, table: Table, rows: DataFrame, size: int) -> DataFrame:
        """Repartition at most `size` rows by trace, splitting large traces so that no write task sorts a whole one."""
        if size <= MOST_ROWS_PER_WRITER:
            return table.clustered(rows, size)
        range_cols = (
            name for name in self.grain if name != "trace_id" and name in rows.columns
        )
        return rows.repartitionByRange(self._tasks(size), "trace_id", *range_cols)

    def _tasks(self, size: int) -> int:
        return max(
            self.stream.sparkSession.sparkContext.defaultParallelism,
            size // MOST_ROWS_PER_WRITER + 1,
        )


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id).cast("long"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
