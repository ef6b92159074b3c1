"""Compute feature vectors at day and minute granularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull
from pyspark.sql.types import LongType, StructField, StructType

from tracemill.functions.names import trace_date
from tracemill.functions.tokens import microseconds, evaluate_once
from tracemill.functions.traffic import minute_start
from tracemill.plans.features.vector import feature_rows, compute_feature_vectors
from tracemill.schema import FEATURE_SCHEMA, text_columns
from tracemill.sources.coverage import Coverage
from tracemill.sources.scratch import new_scratch_path
from tracemill.sources.stores import PacketStore, Warehouse
from tracemill.sources.tables import Table, read_packets, create_string_df


def compute_day_vectors(packets: DataFrame) -> DataFrame:
    """Compute one vector per day over the packets of all its traces, along with the number of ``traces``."""
    with_date = packets.withColumn("trace_date", trace_date())
    trace_counts = with_date.groupBy("trace_date").agg(
        count_distinct("trace_id").alias("traces")
    )
    return trace_counts.join(
        compute_feature_vectors(with_date, ["trace_date"]), "trace_date"
    )


def compute_minute_vectors(packets: DataFrame) -> DataFrame:
    """Compute one vector per trace and minute of packet time, dropping packets without a valid timestamp."""
    with_time = packets.withColumn(
        "time_us", evaluate_once(microseconds(col("time_epoch")))
    )
    with_minute = with_time.filter(isnotnull("time_us")).withColumn(
        "minute_sec", minute_start()
    )
    return compute_feature_vectors(with_minute, ["trace_id", "minute_sec"])


class DailyFeatures:
    """A table of an archive's `compute_day_vectors` output, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType(
            [
                *text_columns("trace_date"),
                StructField("traces", LongType()),
                *FEATURE_SCHEMA,
            ]
        )
        self.table = Table(spark, f"{path}/days", schema, ["trace_date"])
        self.coverage = Coverage(spark, f"{path}/coverage")

    def update(self, store: PacketStore, days_per_batch: int = 100) -> DataFrame:
        """Create the table, or recompute only the days with an added or replaced trace.

        Returns the table with this run's ``action`` for each day: inserted, updated or kept.
        """
        existing_days = set(self.table.sections())
        actions = {}
        for days in self.coverage.work_through(store, days_per_batch, trace_date()):
            self.table.replace_small(compute_day_vectors(store.days(days)))
            actions |= {
                day: "updated" if day in existing_days else "inserted" for day in days
            }
        actions_df = create_string_df(
            store.spark, trace_date=actions, action=actions.values()
        )
        return (
            self.table.read()
            .join(actions_df, "trace_date", "left")
            .fillna("kept", "action")
        )


def daily_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one vector per day, and return the table as one row per day and feature."""
    daily_store = DailyFeatures(
        spark, output_dir or new_scratch_path(spark, "daily_features")
    )
    return feature_rows(
        daily_store.update(Warehouse.open(spark, data_dir).packets),
        "trace_date",
        "traces",
    )


def minute_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one vector per trace and minute, so that short anomalies are not averaged out."""
    vectors = compute_minute_vectors(read_packets(spark, data_dir)).withColumn(
        "trace_date", trace_date()
    )
    table = Table(
        spark,
        output_dir or new_scratch_path(spark, "minute_features"),
        vectors.schema,
        ["trace_date"],
    )
    table.replace_small(vectors)
    return feature_rows(table.read(), "trace_id", "minute_sec")
