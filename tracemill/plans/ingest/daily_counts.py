"""A table of daily value counts, updated incrementally without reprocessing old packets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.types import StructType

from tracemill.functions.names import DAY_LENGTH, trace_date
from tracemill.operators.batches import BATCH_SIZE, iter_id_batches
from tracemill.operators.counts import count_values_partial
from tracemill.schema import MEASURED_FIELDS, text_columns
from tracemill.sources.scratch import materialize, new_scratch_path
from tracemill.sources.tables import Table, read_packets, create_string_df
from tracemill.sources.trace_files import parse_packets, read_line_table

_SCHEMA = (
    StructType(text_columns("trace_date", "trace_id", "field"))
    .add("value", "double")
    .add("n", "long")
)


class DailyCounts:
    """Daily value counts for each measured field.

    Each date partition holds the counts and one marker row per counted trace. Both are replaced together,
    so an interrupted run cannot leave a trace counted without a marker and double-count it on retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, ["trace_date"])

    def counts(self) -> DataFrame:
        return self.table.read().filter(isnull("trace_id")).drop("trace_id")

    def counted_traces(self) -> DataFrame:
        return self.table.read().select("trace_id").filter(isnotnull("trace_id"))

    def merge(self, packets: DataFrame, batch_size: int = BATCH_SIZE) -> None:
        """Merge counts for the uncounted traces in `packets`, overwriting only the affected date partitions."""
        # Materialize the pending ids, because the first batch overwrites files they are computed from.
        pending_ids = materialize(
            packets.select("trace_id").distinct().exceptAll(self.counted_traces()),
            "pending",
        )
        for trace_ids in iter_id_batches(pending_ids, batch_size):
            new_packets = packets.filter(col("trace_id").isin(trace_ids)).withColumn(
                "trace_date", trace_date()
            )
            markers = create_string_df(self.table.spark, trace_id=trace_ids).withColumn(
                "trace_date", trace_date()
            )
            rows = (
                self.table.read({trace_id[:DAY_LENGTH] for trace_id in trace_ids})
                .unionByName(
                    count_values_partial(new_packets, ["trace_date"], MEASURED_FIELDS),
                    allowMissingColumns=True,
                )
                .unionByName(markers, allowMissingColumns=True)
            )
            merged = rows.groupBy("trace_date", "trace_id", "field", "value").agg(
                F.sum("n").alias("n")
            )
            self.table.replace(merged)


def merge_daily_value_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count values in the stored traces, merge in new incoming files, and return the daily counts.

    Incoming files are merged twice to simulate a retried delivery; the second merge is a no-op.
    """
    table = DailyCounts(spark, output_dir or new_scratch_path(spark, "daily_counts"))
    incoming_packets = parse_packets(read_line_table(spark, data_dir))
    for packets in (read_packets(spark, data_dir), incoming_packets, incoming_packets):
        table.merge(packets)
    return table.counts()
