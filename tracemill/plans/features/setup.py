"""Set up the feature store: create its schema and a partition for every day that has a raw capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracemill.functions.names import file_name, folder_name, trace_date
from tracemill.operators.batches import iter_id_batches
from tracemill.plans.ingest.archive import CAPTURE_FOLDER
from tracemill.sources.scratch import new_scratch_path
from tracemill.sources.stores import FeatureStore
from tracemill.sources.tables import read_table, create_string_df


def list_capture_days(listing: DataFrame) -> DataFrame:
    """Return the distinct ``trace_date`` values of the raw captures in a file listing, ignoring unrelated files."""
    days = listing.filter(folder_name() == CAPTURE_FOLDER).select(
        trace_date(file_name())
    )
    return days.filter(col("trace_date").rlike(r"\A\d{8}\z")).distinct()


def prepare_capture_days(listing: DataFrame, store: FeatureStore) -> None:
    """Create the schema and the listing's day partitions if missing. Existing data is left unchanged."""
    store.create()
    for days in iter_id_batches(list_capture_days(listing)):
        store.prepare_days(days)


def describe_days(store: FeatureStore) -> DataFrame:
    """Describe the store's schema with one row per prepared day and feature column."""
    column_structs = ", ".join(
        f"struct({position}, '{field.name}', '{field.dataType.simpleString()}')"
        for position, field in enumerate(store.feature_schema, start=1)
    )
    days = create_string_df(store.spark, trace_date=store.days())
    return days.selectExpr(
        "trace_date",
        f"inline(array({column_structs})) AS (position, column_name, column_type)",
    )


def create_feature_schema_and_day_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare a feature store for the captures in ``file_listing`` and describe its day partitions."""
    store = FeatureStore(spark, output_dir or new_scratch_path(spark, "features"))
    prepare_capture_days(read_table(spark, data_dir, "file_listing"), store)
    return describe_days(store)
