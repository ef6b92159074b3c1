"""Append-only ledger of a job's successes and failures for each trace."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    struct,
    when,
)
from pyspark.sql.types import StructType, TimestampNTZType

from tracemill.functions.names import table_name, extract_trace_id
from tracemill.schema import text_columns
from tracemill.sources.tables import Table, create_string_df

OK = "ok"
FAILED = "failed"

# ``delivery`` values for entries imported from another ledger. The second does not guarantee that the data exists.
IMPORTED = "imported"
IMPORTED_WITHOUT_DATA = "imported without data"

LEDGER_SCHEMA = (
    StructType(text_columns("table_name", "outcome", "reason"))
    .add("processed_at", TimestampNTZType())
    .add("delivery", "string")
)

log = logging.getLogger(__name__)


def utc_now() -> Column:
    return convert_timezone(None, lit("UTC"), localtimestamp())


def parse_entry_trace_ids(entries: DataFrame) -> DataFrame:
    """Add the ``trace_id`` parsed from each entry's table name, dropping entries with a malformed name."""
    return entries.select(extract_trace_id(), "*").filter(isnotnull("trace_id"))


class Ledger(Table):
    """Job status table. Jobs write data before its entries, so an ``ok`` entry guarantees the data was written.

    An entry's optional ``delivery`` identifies the input version that the job processed. `failures` counts the
    failures recorded through this instance.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LEDGER_SCHEMA)
        self.failures = 0

    def entries(self) -> DataFrame:
        return parse_entry_trace_ids(self.read())

    def latest(self) -> DataFrame:
        """Return each trace's latest ``outcome``, ``reason`` and ``delivery``, plus its ``ok_entries`` count."""
        latest_entry = F.max(struct("processed_at", "outcome", "reason", "delivery"))
        return (
            self.entries()
            .groupBy("trace_id")
            .agg(
                *(
                    latest_entry[name].alias(name)
                    for name in ("outcome", "reason", "delivery")
                ),
                count_if(col("outcome") == OK).alias("ok_entries"),
            )
        )

    def finished(self) -> DataFrame:
        """Return each successfully processed ``trace_id``, with its latest success time as ``finished_at``."""
        is_success = (col("outcome") == OK) & ~col("delivery").eqNullSafe(
            IMPORTED_WITHOUT_DATA
        )
        successes = self.entries().filter(is_success)
        return successes.groupBy("trace_id").agg(
            F.max("processed_at").alias("finished_at")
        )

    def pending(self, traces: DataFrame, upstream: "Ledger | None" = None) -> DataFrame:
        """Return the rows of `traces` whose ``trace_id`` was never attempted or has only failed.

        `upstream` is the upstream job's ledger. A trace that finished more recently there becomes pending again.
        """
        finished = self.finished()
        if upstream:
            upstream_finished = upstream.finished().withColumnRenamed(
                "finished_at", "changed_at"
            )
            is_up_to_date = isnull("changed_at") | (
                col("changed_at") <= col("finished_at")
            )
            finished = finished.join(upstream_finished, "trace_id", "left").filter(
                is_up_to_date
            )
        return traces.join(finished, "trace_id", "left_anti")

    def record(
        self,
        trace_ids: Sequence[str],
        failures: Mapping[str, str],
        deliveries: Mapping[str, str] | None = None,
        not_before: Mapping[str, str] | None = None,
    ) -> None:
        """Append one entry per trace: ``failed`` with its reason if it is in `failures`, otherwise ``ok``.

        Entries are timestamped with the current time, or the trace's UTC time in `not_before` if that is later.
        """
        for trace_id, reason in failures.items():
            log.warning("Trace %s failed: %s", trace_id, reason)
        self.failures += len(failures)
        lookups = {
            "reason": failures,
            "delivery": deliveries or {},
            "not_before": not_before or {},
        }
        columns = {name: map(lookup.get, trace_ids) for name, lookup in lookups.items()}
        entries = create_string_df(self.spark, trace_id=trace_ids, **columns).select(
            table_name(),
            when(isnull("reason"), OK).otherwise(FAILED).alias("outcome"),
            "reason",
            greatest(utc_now(), col("not_before").cast("timestamp_ntz")).alias(
                "processed_at"
            ),
            "delivery",
        )
        # Write one file per batch so that its entries are committed atomically.
        self.append(entries.coalesce(1))
        log.info(
            "Recorded %d traces, %d of them failed, in %s",
            len(trace_ids),
            len(failures),
            self.path,
        )
