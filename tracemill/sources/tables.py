"""Parquet tables with partition-level reads and overwrites."""

from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracemill.schema import PACKET_SCHEMA
from tracemill.sources import filesystem

# One task writes this many rows in about a second.
MOST_ROWS_PER_WRITER = 250_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``packets`` from a data folder or warehouse. The explicit schema keeps partition values as strings."""
    packets = spark.read.schema(PACKET_SCHEMA).parquet(table_path(data_dir, "packets"))
    return packets.selectExpr(*PACKET_SCHEMA.names)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def create_string_df(spark: SparkSession, **columns: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from short lists of strings, such as the trace ids of one batch."""
    return spark.createDataFrame(
        pa.table(
            {
                name: pa.array(list(values), pa.string())
                for name, values in columns.items()
            }
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as one per trace in a batch. `columns` is a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


class Table:
    """A Parquet table with a fixed schema. It reads as empty until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def sections(self) -> list[str]:
        """Return the sorted values of the first partition column, using one folder listing and no data scan."""
        return sorted(self._section_folders())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given top-level partitions without listing files in the others."""
        reader = self.spark.read.schema(self.schema)
        if partitions is None:
            paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        else:
            reader = reader.option("basePath", self.path)
            folders = self._section_folders()
            paths = [
                f"{self.path}/{folders[partition]}"
                for partition in sorted(folders.keys() & set(partitions))
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        rows.selectExpr(*self.schema.names).write.parquet(
            self.path, "append", self.partition_by
        )

    def append_missing(self, rows: DataFrame) -> None:
        """Append the rows not yet in the table, counting duplicates (EXCEPT ALL). Skip the write if there are none."""
        missing_rows = rows.selectExpr(*self.schema.names).exceptAll(self.read())
        if not missing_rows.isEmpty():
            self.append(missing_rows)

    def replace(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

        The write is idempotent, and nothing is visible until every task has finished. Rows are first
        rebalanced to produce well-sized files, splitting large partitions across tasks; pass
        `clustered` to skip that shuffle when each task already holds only a few partitions.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace.")
        if any(
            name[0] not in "_." and "=" not in name
            for name in filesystem.list_child_names(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} is not partitioned, and sections would hide its rows."
            )
        rows = rows.selectExpr(*self.schema.names)
        if not clustered:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", self.partition_by)

    def replace_small(self, rows: DataFrame) -> None:
        """Overwrite many small partitions in parallel, since a single task would write their files too slowly."""
        self.replace(self.clustered(rows, 0), clustered=True)

    def clustered(self, rows: DataFrame, size: int) -> DataFrame:
        """Repartition about `size` rows by partition key: across all cores if few, else into well-sized files."""
        if size <= MOST_ROWS_PER_WRITER:
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        return rows.hint("rebalance", *self.partition_by)

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as `name`."""
        filesystem.make_folders(self.spark, self.path, ["."])
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION :path",
            args={"name": name, "path": self.path},
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def _section_folders(self) -> dict[str, str]:
        prefix = f"{self.partition_by[0]}="
        names = filesystem.list_child_names(self.spark, self.path)
        return {
            unquote(name.removeprefix(prefix)): name
            for name in names
            if name.startswith(prefix)
        }


def save_by_day(rows: DataFrame, path: str, clustered: bool = False) -> DataFrame:
    """Overwrite the ``trace_date`` partitions present in `rows` and return the stored table."""
    table = Table(rows.sparkSession, path, rows.schema, ["trace_date"])
    table.replace(rows, clustered)
    return table.read()
