"""Retention: copy expired traces to cold storage and report which can be removed from the packet store.

Nothing is deleted here. The result lists the traces with verified copies, for the store's owner to remove.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    struct,
    try_to_date,
    unix_date,
    when,
    xxhash64,
)

from tracemill.functions.names import trace_date
from tracemill.operators.batches import BATCH_SIZE, iter_id_batches
from tracemill.plans.ingest.loading import measure_stored_volumes
from tracemill.schema import PACKET_FIELDS
from tracemill.sources.ledger import Ledger
from tracemill.sources.scratch import materialize, new_scratch_path
from tracemill.sources.stores import PacketStore, Warehouse

RETENTION_DAYS = 30


def archive_old_traces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy expired traces with up-to-date features to cold storage, and verify the copies.

    Returns each trace's ``action`` from `build_retention_plan`, and its ``cold_rows`` and ``cold_bytes``.
    """
    warehouse = Warehouse.open(spark, data_dir)
    cold_store = PacketStore(spark, output_dir or new_scratch_path(spark, "cold"))
    plan = build_retention_plan(
        warehouse.packets, warehouse.feature_ledger, warehouse.load_ledger
    )
    copy_and_verify(
        warehouse.packets,
        cold_store,
        plan.filter("action = 'archived'").select("trace_id"),
    )
    volumes = measure_stored_volumes(cold_store).selectExpr(
        "trace_id", "stored_rows AS cold_rows", "bytes AS cold_bytes"
    )
    return plan.join(volumes, "trace_id", "left").fillna(0)


def build_retention_plan(
    store: PacketStore,
    feature_ledger: Ledger,
    load_ledger: Ledger,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the retention ``action`` for each stored ``trace_id``.

    A trace expires when its date is more than `retention_days` before the latest date in the store. It is then
    ``archived``, or ``held`` while its features are missing or older than its last load. All other traces,
    including those without a valid date, are ``kept``.
    """
    day = when(
        trace_date().rlike(r"\A(?!0000)\d{8}\z"), try_to_date(trace_date(), "yyyyMMdd")
    )
    traces = materialize(store.trace_ids().withColumn("day", day), "traces")
    (latest_day,) = traces.agg(F.max(unix_date("day"))).first()
    is_expired = lit(latest_day) - unix_date("day") > retention_days
    pending = feature_ledger.pending(traces.select("trace_id"), load_ledger).withColumn(
        "pending", lit(True)
    )
    action = (
        when(is_expired & col("pending"), "held")
        .when(is_expired, "archived")
        .otherwise("kept")
    )
    return materialize(
        traces.join(pending, "trace_id", "left").select(
            "trace_id", action.alias("action")
        ),
        "plan",
    )


def copy_and_verify(
    source: PacketStore,
    target: PacketStore,
    trace_ids: DataFrame,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Copy the given traces from `source` to `target`, and raise if a copy fails checksum verification.

    Traces whose checksums already match are skipped, so an interrupted run can be safely retried.
    """
    for batch in iter_id_batches(trace_ids, batch_size):
        expected, actual = _compute_checksums(source.traces(batch)), _compute_checksums(
            target.read(batch)
        )
        if ids_to_copy := [
            trace_id
            for trace_id in expected
            if actual.get(trace_id) != expected[trace_id]
        ]:
            target.replace(source.traces(ids_to_copy))
            actual = _compute_checksums(target.read(ids_to_copy))
            if mismatched_ids := [
                trace_id
                for trace_id in ids_to_copy
                if actual.get(trace_id) != expected[trace_id]
            ]:
                raise OSError(
                    f"The copies of {sorted(mismatched_ids)} in {target.path} differ from the stored traces."
                )


def _compute_checksums(packets: DataFrame) -> dict[str, tuple]:
    """Return an order-independent checksum for each trace in a batch: its row count and sum of row hashes."""
    # xxhash64 skips nulls, so hash each column's null indicator too.
    row_hash = xxhash64(*PACKET_FIELDS, *map(isnull, PACKET_FIELDS)).cast("decimal(20)")
    return dict(
        packets.groupBy("trace_id").agg(struct(count("*"), F.sum(row_hash))).collect()
    )
