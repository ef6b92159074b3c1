"""Change tracking for incremental summaries: which delivery (version) of each trace has been processed."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tracemill.operators.batches import iter_id_batches
from tracemill.schema import text_columns
from tracemill.sources.scratch import materialize
from tracemill.sources.stores import PacketStore
from tracemill.sources.tables import Table


class Coverage(Table):
    """State table with one row per processed ``trace_id`` and ``delivery``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, StructType(text_columns("trace_id", "delivery")))

    def changes(self, store: PacketStore) -> DataFrame:
        """Return the store's new or replaced traces, with their ``delivery``."""
        return store.deliveries().join(self.read(), self.schema.names, "left_anti")

    def work_through(
        self, store: PacketStore, batch_size: int, batch_key: Column | None = None
    ) -> Iterator[list[str]]:
        """Yield batches of changed trace ids, or of their distinct `batch_key` values, such as the trace date.

        A batch is committed only when the next is requested, so an interrupted batch is retried on the next run.
        """
        batch_key = col("trace_id") if batch_key is None else batch_key
        changes = materialize(
            self.changes(store).withColumn("unit", batch_key), "changes"
        )
        for batch in iter_id_batches(changes.select("unit").distinct(), batch_size):
            yield batch
            self.append(changes.filter(col("unit").isin(batch)).coalesce(1))
