"""Import features and ledgers from a legacy warehouse with one feature table per day, named ``a<day>a``.

Legacy feature rows have no trace ID. They are matched to traces on a join key of the day and three packet counts,
which are much cheaper to recompute than the full features.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tracemill.functions.names import (
    DAY_LENGTH,
    folder_name,
    trace_date,
    extract_trace_id,
)
from tracemill.operators.batches import JOB_FAILURES
from tracemill.plans.features.vector import feature_rows, count_packets_by_kind
from tracemill.schema import FEATURE_SCHEMA, text_columns
from tracemill.sources import filesystem
from tracemill.sources.ledger import (
    FAILED,
    IMPORTED,
    IMPORTED_WITHOUT_DATA,
    OK,
    parse_entry_trace_ids,
    utc_now,
)
from tracemill.sources.scratch import materialize, materialize_counted
from tracemill.sources.stores import Warehouse
from tracemill.sources.tables import Table, create_empty_df, create_string_df

AMBIGUOUS_REASON = "its counts are not those of exactly one trace and one row"

_COUNT_COLUMNS = {"num_pkts": "packets", "num_tcp_pkts": "tcp", "num_udp_pkts": "udp"}
_QUARANTINE_SCHEMA = StructType(text_columns("name", "reason") + FEATURE_SCHEMA.fields)


@dataclass(frozen=True)
class OldWarehouse:
    """A `folder` of Parquet tables: the daily feature tables and two single-column ledgers of names like ``a<id>a``."""

    folder: str
    successes: str = "succeeded"
    failures: str = "failed"


def import_history(legacy: OldWarehouse, warehouse: Warehouse) -> None:
    """Store legacy feature rows under their trace IDs, and append the legacy ledger entries to the feature ledger.

    Malformed names, tables with a mismatched schema and rows without a unique matching trace are quarantined (see
    `get_history_quarantine`). Existing features are not overwritten, and a trace left without features stays pending
    for the next extraction. The import is idempotent and does not modify the legacy warehouse.
    """
    spark = warehouse.spark
    store = warehouse.features
    ledger = warehouse.feature_ledger
    store.create()
    successes, failures = (
        spark.read.parquet(f"{legacy.folder}/{name}")
        .toDF("table_name")
        .withColumn("outcome", lit(outcome))
        for name, outcome in ((legacy.successes, OK), (legacy.failures, FAILED))
    )
    rows, invalid_tables = _read_day_tables(spark, legacy)
    processed_packets = warehouse.packets.read().join(
        parse_entry_trace_ids(successes), "trace_id", "left_semi"
    )
    counts = {
        feature: col(count_column).try_cast("int")
        for feature, count_column in _COUNT_COLUMNS.items()
    }
    traces = count_packets_by_kind(processed_packets, ["trace_id"]).withColumns(
        {"trace_date": trace_date(), **counts}
    )

    join_key = struct("trace_date", *_COUNT_COLUMNS).alias("key")
    traces, rows = materialize(
        traces.select("trace_id", join_key), "traces"
    ), materialize(rows.select("*", join_key), "rows")
    unique_keys = [
        df.groupBy("key").count().filter("count = 1").select("key")
        for df in (traces, rows)
    ]
    matches = materialize(
        traces.join(unique_keys[0].intersect(unique_keys[1]), "key"), "owners"
    )
    new_rows = rows.join(matches, "key").join(store.read(), "trace_id", "left_anti")
    new_rows, new_row_count = materialize_counted(new_rows, "fresh")
    if new_row_count:
        store.upsert(new_rows)

    entries = successes.union(failures)
    rejected_by_reason = {
        "the name is malformed": entries.filter(extract_trace_id().isNull()).selectExpr(
            "table_name AS name"
        ),
        "the table does not have the feature columns": create_string_df(
            spark, name=invalid_tables
        ),
        "the row fits no single trace": rows.join(
            matches, "key", "left_anti"
        ).withColumnRenamed("trace_date", "name"),
        AMBIGUOUS_REASON: traces.subtract(matches.select(traces.columns))
        .join(rows, "key", "left_semi")
        .toDF("key", "name"),
    }
    quarantined = create_empty_df(spark, _QUARANTINE_SCHEMA)
    for reason, rejected in rejected_by_reason.items():
        quarantined = quarantined.unionByName(
            rejected.withColumn("reason", lit(reason)), allowMissingColumns=True
        )
    get_history_quarantine(warehouse).append_missing(
        materialize(quarantined, "rejected")
    )

    existing_entries = _get_imported_entries(warehouse).select(
        "trace_id", *entries.columns
    )
    new_entries, new_entry_count = materialize_counted(
        parse_entry_trace_ids(entries).exceptAll(existing_entries), "entries"
    )
    if new_entry_count:
        delivery = when(isnull("trace_date"), IMPORTED_WITHOUT_DATA).otherwise(IMPORTED)
        audit_columns = {
            "reason": lit(None).cast("string"),
            "processed_at": utc_now(),
            "delivery": delivery,
        }
        ledger.append(
            new_entries.join(store.read(), "trace_id", "left").withColumns(
                audit_columns
            )
        )


def get_history_quarantine(warehouse: Warehouse) -> Table:
    """Return the table of rejected import records: a ``name``, the ``reason`` and, for feature rows, their values."""
    return Table(
        warehouse.spark, f"{warehouse.features.path}/quarantine", _QUARANTINE_SCHEMA
    )


def build_history_report(warehouse: Warehouse) -> DataFrame:
    """Report each imported trace's ``status`` (failed, no_row, ambiguous or imported), entry counts and features."""
    entry_counts = (
        _get_imported_entries(warehouse)
        .groupBy("trace_id")
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(f"{outcome}_entries")
                for outcome in (OK, FAILED)
            )
        )
    )
    ambiguous = (
        get_history_quarantine(warehouse)
        .read()
        .filter(col("reason") == AMBIGUOUS_REASON)
    )
    status = (
        when(col("ok_entries") == 0, "failed")
        .when(isnotnull("trace_date"), "imported")
        .when(isnotnull("reason"), "ambiguous")
        .otherwise("no_row")
    )
    traces = (
        entry_counts.join(
            ambiguous.selectExpr("name AS trace_id", "reason"), "trace_id", "left"
        )
        .join(warehouse.features.read(), "trace_id", "left")
        .withColumn("status", status)
    )
    return feature_rows(traces, "trace_id", "status", "ok_entries", "failed_entries")


def _get_imported_entries(warehouse: Warehouse) -> DataFrame:
    return warehouse.feature_ledger.entries().filter(
        col("delivery").isin(IMPORTED, IMPORTED_WITHOUT_DATA)
    )


def _read_day_tables(
    spark: SparkSession, legacy: OldWarehouse
) -> tuple[DataFrame, list[str]]:
    """Return the daily tables' distinct rows with ``trace_date``, and the names of tables failing schema validation."""

    def has_feature_schema(name: str) -> bool:
        try:
            schema = spark.read.parquet(f"{legacy.folder}/{name}").schema
            return schema.simpleString().lower() == FEATURE_SCHEMA.simpleString()
        except JOB_FAILURES:
            return False

    names = set(filesystem.list_child_names(spark, legacy.folder)) - {
        legacy.successes,
        legacy.failures,
    }
    names = sorted(
        filter(re.compile(f"a.{{1,{DAY_LENGTH}}}a", re.DOTALL).fullmatch, names)
    )
    with ThreadPoolExecutor(8) as pool:
        is_valid = dict(zip(names, pool.map(has_feature_schema, names)))
    paths = [f"{legacy.folder}/{name}" for name in names if is_valid[name]]
    rows = (
        spark.read.schema(FEATURE_SCHEMA).parquet(*paths)
        if paths
        else create_empty_df(spark, FEATURE_SCHEMA)
    )
    source_table = url_decode(
        replace(folder_name(input_file_name()), lit("+"), lit("%2B"))
    )
    return rows.withColumn("trace_date", extract_trace_id(source_table)).distinct(), [
        name for name in names if not is_valid[name]
    ]
