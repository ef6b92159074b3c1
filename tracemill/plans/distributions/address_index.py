"""Persistent index of all address strings in the archive, updated incrementally without rescanning old packets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.types import StructType

from tracemill.functions.aggregates import total, sum_columns
from tracemill.functions.names import MONTH_LENGTH, trace_month
from tracemill.functions.tokens import address
from tracemill.operators.batches import BATCH_SIZE
from tracemill.operators.counts import count_tokens
from tracemill.schema import ADDRESS_FIELDS
from tracemill.sources.coverage import Coverage
from tracemill.sources.scratch import new_scratch_path
from tracemill.sources.stores import PacketStore, Warehouse
from tracemill.sources.tables import Table

_USAGE_COLUMNS = "token string, as_src long, as_dst long"
_TRACE_SCHEMA = f"trace_id string, {_USAGE_COLUMNS}"
_PERIOD_SCHEMA = f"period string, {_USAGE_COLUMNS}, traces long, first_trace string, last_trace string"

# Longer than any month key, so it cannot collide with one.
_ARCHIVE_PERIOD = "archive"


class AddressIndex:
    """Usage counts per address string and trace, rolled up by month and then across the whole archive.

    When a trace changes, its counts are recomputed and only the affected rollups are rebuilt, removing stale data.
    Empty tokens are counted as null so that every trace has at least one row to overwrite its partition with.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.by_trace = Table(
            spark, f"{path}/traces", StructType.fromDDL(_TRACE_SCHEMA), ["trace_id"]
        )
        self.by_period = Table(
            spark, f"{path}/periods", StructType.fromDDL(_PERIOD_SCHEMA), ["period"]
        )
        self.coverage = Coverage(spark, f"{path}/coverage")

    def update(self, store: PacketStore, batch_size: int = BATCH_SIZE) -> None:
        """Create the index, or process the traces added or replaced since the last update."""
        for trace_ids in self.coverage.work_through(store, batch_size):
            self.by_trace.replace(_count_address_usage(store.traces(trace_ids)))
            months = {trace_id[:MONTH_LENGTH] for trace_id in trace_ids}
            counts = self.by_trace.read(
                [
                    name
                    for name in self.by_trace.sections()
                    if name[:MONTH_LENGTH] in months
                ]
            )
            trace_stats = {
                "traces": lit(1),
                "first_trace": col("trace_id"),
                "last_trace": col("trace_id"),
            }
            self._add_up(counts.withColumns({"period": trace_month(), **trace_stats}))
            monthly_counts = self.by_period.read(
                set(self.by_period.sections()) - {_ARCHIVE_PERIOD}
            )
            self._add_up(monthly_counts.withColumn("period", lit(_ARCHIVE_PERIOD)))

    def read(self) -> DataFrame:
        """Return each non-empty address with its numeric value, source and destination counts, and trace coverage."""
        index = self.by_period.read([_ARCHIVE_PERIOD]).filter("token IS NOT NULL")
        return index.select(
            "token", address(col("token")).alias("address"), *index.columns[2:]
        )

    def _add_up(self, counts: DataFrame) -> None:
        trace_range = F.min("first_trace").alias("first_trace"), F.max(
            "last_trace"
        ).alias("last_trace")
        totals = counts.groupBy("period", "token").agg(
            *sum_columns("as_src", "as_dst", "traces"), *trace_range
        )
        self.by_period.replace(totals, clustered=True)


def _count_address_usage(packets: DataFrame) -> DataFrame:
    counts = count_tokens(packets, ["trace_id"], ADDRESS_FIELDS)
    return counts.groupBy("trace_id", nullif("token", lit("")).alias("token")).agg(
        total(when(col("field") == "ip_src", col("n"))).alias("as_src"),
        total(when(col("field") == "ip_dst", col("n"))).alias("as_dst"),
    )


def address_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create or update an index of where and how often each address appears in the archive."""
    index = AddressIndex(spark, output_dir or new_scratch_path(spark, "address_index"))
    index.update(Warehouse.open(spark, data_dir).packets)
    return index.read()
