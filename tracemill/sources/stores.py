"""Trace warehouse stores for packets, quarantined lines and feature vectors."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, isnotnull, lit
from pyspark.sql.types import StructField, StructType

from tracemill.functions.names import DAY_LENGTH, file_name, trace_date
from tracemill.schema import FEATURE_SCHEMA, PACKET_SCHEMA, text_columns
from tracemill.sources import filesystem
from tracemill.sources.ledger import Ledger
from tracemill.sources.tables import (
    Table,
    create_empty_df,
    table_path,
    create_string_df,
)
from tracemill.sources.trace_files import FILE_COLUMNS

QUARANTINE_SCHEMA = StructType(text_columns("trace_id", "line_text")).add(
    "n_fields", "integer"
)
DELIVERY_SCHEMA = (
    StructType(text_columns("run", "file_name", "outcome", "reason"))
    .add("listed", "boolean")
    .add("lines", "long")
    .add("ragged_lines", "long")
    .add("recorded_at", "timestamp_ntz")
)


class PacketStore(Table):
    """Packets stored as raw strings, partitioned by trace.

    An unpartitioned Parquet table with a ``trace_id`` column is also supported for reading.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PACKET_SCHEMA, ["trace_id"])

    def trace_ids(self) -> DataFrame:
        if partitions := self.sections():
            return create_string_df(self.spark, trace_id=partitions)
        return self.read().select("trace_id").distinct()

    def traces(self, trace_ids: Collection[str]) -> DataFrame:
        if self.sections():
            return self.read(trace_ids)
        return self.read().filter(col("trace_id").isin(list(trace_ids)))

    def days(self, days: Collection[str]) -> DataFrame:
        """Read the packets of all traces for the given days."""
        if partitions := self.sections():
            return self.read(
                [trace_id for trace_id in partitions if trace_id[:DAY_LENGTH] in days]
            )
        return self.read().filter(trace_date().isin(list(days)))

    def deliveries(self) -> DataFrame:
        """Return each ``trace_id`` with its ``delivery`` version: its first file name, which changes on every write."""
        if self.sections():
            files = self.spark.read.load(
                self.path, "binaryFile", f"{FILE_COLUMNS}, trace_id string"
            )
        else:
            files = (
                self.read()
                .select("trace_id", input_file_name().alias("path"))
                .distinct()
            )
        return files.groupBy("trace_id").agg(F.min(file_name("path")).alias("delivery"))


class Quarantine(Table):
    """Ragged lines (wrong field count) from each file's latest delivery, partitioned by trace."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, QUARANTINE_SCHEMA, ["trace_id"])

    def lines(self) -> DataFrame:
        return self.read().filter(isnotnull("line_text"))

    def keep(self, ragged_lines: DataFrame, trace_ids: Collection[str]) -> None:
        """Overwrite the quarantined lines of the given traces with `ragged_lines`."""
        # A repaired file has no ragged lines, so write a null placeholder row to overwrite its old partition.
        placeholders = create_string_df(
            self.spark, trace_id=set(self.sections()).intersection(trace_ids)
        )
        self.replace(ragged_lines.unionByName(placeholders, allowMissingColumns=True))


class FeatureStore:
    """One feature vector per trace, partitioned by day and trace.

    ``schema`` is an empty table that defines the order and types of the features; ``days`` has a partition for
    every prepared day. Each trace has its own subpartition, so writing a vector is an upsert that never
    rewrites another trace's row and therefore cannot lose it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return any(
            name.endswith(".parquet")
            for name in filesystem.list_child_names(self.spark, f"{self.path}/schema")
        )

    def create(self) -> None:
        """Write the feature schema if it does not exist yet."""
        if not self.exists():
            self._store_schema(FEATURE_SCHEMA)

    def extend(self, fields: Iterable[StructField]) -> None:
        """Append any missing `fields` to the schema. Existing vectors read as null in the new columns."""
        if new_fields := [
            field for field in fields if field.name not in self.feature_schema.names
        ]:
            self._store_schema(StructType([*self.feature_schema, *new_fields]))

    @cached_property
    def feature_schema(self) -> StructType:
        return self.spark.read.parquet(f"{self.path}/schema", mergeSchema=True).schema

    def table(self) -> Table:
        schema = StructType(
            text_columns("trace_id", "trace_date") + self.feature_schema.fields
        )
        return Table(
            self.spark, f"{self.path}/days", schema, ["trace_date", "trace_id"]
        )

    def days(self) -> list[str]:
        return self.table().sections()

    def prepare_days(self, days: Iterable[str]) -> None:
        """Create an empty partition for each ``YYYYMMDD`` day, leaving existing partitions unchanged."""
        filesystem.make_folders(
            self.spark, f"{self.path}/days", [f"trace_date={day}" for day in days]
        )

    def upsert(self, vectors: DataFrame) -> None:
        """Upsert `vectors` by trace. Features added by `extend` but missing from `vectors` are set to null."""
        expected_columns = {*FEATURE_SCHEMA.names, *vectors.columns}
        missing_fields = (
            field for field in self.feature_schema if field.name not in expected_columns
        )
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        self.table().replace_small(
            vectors.withColumns({"trace_date": trace_date(), **null_columns})
        )

    def read(self) -> DataFrame:
        return self.table().read()

    def _store_schema(self, schema: StructType) -> None:
        Table(self.spark, f"{self.path}/schema", schema).append(
            create_empty_df(self.spark, schema)
        )
        self.feature_schema = schema


@dataclass(frozen=True)
class Warehouse:
    """All stores and ledgers for a trace archive. Its root can also be used as the `data_dir` for reports."""

    packets: PacketStore
    quarantine: Quarantine
    load_ledger: Ledger
    features: FeatureStore
    feature_ledger: Ledger
    deliveries: Table

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return the warehouse under `root`. Its stores are created on first write."""
        return cls(
            PacketStore(spark, table_path(root, "packets")),
            Quarantine(spark, table_path(root, "quarantine")),
            Ledger(spark, table_path(root, "load_ledger")),
            FeatureStore(spark, f"{root}/features"),
            Ledger(spark, table_path(root, "trace_ledger")),
            Table(spark, table_path(root, "deliveries"), DELIVERY_SCHEMA),
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Like `at`, but require the packet store to exist, so a mistyped path raises instead of reading as empty."""
        warehouse = cls.at(spark, root)
        if not filesystem.exists(spark, warehouse.packets.path):
            raise FileNotFoundError(
                f"There are no packets at {warehouse.packets.path}."
            )
        return warehouse

    @property
    def spark(self) -> SparkSession:
        return self.packets.spark

    @property
    def failures(self) -> int:
        """The number of failed loads and feature extractions recorded through this instance."""
        return self.load_ledger.failures + self.feature_ledger.failures

    def register(self, database: str) -> None:
        """Register the stores as tables in a catalog database; call again to pick up new traces."""
        self.features.create()
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
        )
        self.packets.register(f"{database}.packets")
        self.quarantine.register(f"{database}.quarantine")
        self.load_ledger.register(f"{database}.load_ledger")
        self.features.table().register(f"{database}.features")
        self.feature_ledger.register(f"{database}.feature_ledger")
