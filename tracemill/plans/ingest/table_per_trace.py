"""Migrate from a legacy warehouse with one catalog table per trace and one per day, named ``a<id>a``.

Thousands of tables cannot be scanned in one query plan, so they are copied into the packet store once. Views with
the legacy names keep existing SQL working.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tracemill.functions.names import extract_trace_id
from tracemill.operators.batches import iter_id_batches, isolate_failures
from tracemill.schema import PACKET_FIELDS
from tracemill.sources.stores import Warehouse

# Each table adds a UNION ALL branch to its batch's query plan.
TABLES_PER_BATCH = 100

INVALID_NAME_REASON = (
    "a catalog name can only have digits, small letters and underscores"
)


def fits_catalog(name: str) -> bool:
    return bool(re.fullmatch("[0-9a-z_]+", name))


def list_trace_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the ``trace_id`` of each table in the database that is named after a trace."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").filter(
        "NOT isTemporary"
    )
    return tables.select(extract_trace_id("tableName")).dropna()


def import_tables(
    database: str, warehouse: Warehouse, batch_size: int = TABLES_PER_BATCH
) -> None:
    """Copy each trace table that is not loaded yet, mapping its 23 columns by position.

    Source tables are not modified. Unreadable tables are recorded as failed.
    """
    spark = warehouse.spark
    aliases = ", ".join(PACKET_FIELDS)
    casts = ", ".join(f"string({field}) AS {field}" for field in PACKET_FIELDS)

    def copy_batch(trace_ids: Sequence[str]) -> None:
        params = {f"id{index}": trace_id for index, trace_id in enumerate(trace_ids)}
        query = " UNION ALL ".join(
            f"SELECT :{param} AS trace_id, {casts} FROM {_quote_identifier(database, f'a{trace_id}a')} AS t({aliases})"
            for param, trace_id in params.items()
        )
        warehouse.packets.replace(spark.sql(query, args=params), clustered=True)

    for trace_ids in iter_id_batches(
        warehouse.load_ledger.pending(list_trace_tables(spark, database)), batch_size
    ):
        warehouse.load_ledger.record(trace_ids, isolate_failures(trace_ids, copy_batch))


def publish_views(warehouse: Warehouse, database: str) -> dict[str, str]:
    """Register the warehouse, and create a packet view per trace and a feature view per day.

    Returns the failure reason for each trace or day with an invalid view name. Its rows remain in the registered tables.
    """
    warehouse.register(database)
    packet_columns = ["time_epoch AS timestamp", *PACKET_FIELDS[1:]]
    failures = {}
    for table, columns, partition_key, partitions in (
        ("packets", packet_columns, "trace_id", warehouse.packets.sections()),
        (
            "features",
            warehouse.features.feature_schema.names,
            "trace_date",
            warehouse.features.days(),
        ),
    ):
        failures |= {
            partition: INVALID_NAME_REASON
            for partition in partitions
            if not fits_catalog(partition)
        }
        for partition in filter(fits_catalog, partitions):
            warehouse.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {_quote_identifier(database, f'a{partition}a')} AS "
                f"SELECT {', '.join(columns)} FROM {_quote_identifier(database, table)} WHERE {partition_key} = '{partition}'"
            )
    return failures


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)
