"""Helpers for running NumPy code in Spark tasks on size-bounded slices of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracemill.llm.arrays import slice_by_size
from tracemill.session import ship_library

# Keep slices small: processing a text takes tens of times its size in memory.
SLICE_BYTES = 2 << 20

Columns = Sequence[pa.Array]


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, replacing existing columns with the same names.

    `compute` receives a slice of `inputs` as Arrow arrays and returns one array per output column. The first input must
    be a text column.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in slice_text_batches(batch.flatten() for batch in batches):
            yield _make_record_batch(compute(*columns), output_schema).to_struct_array()

    computed = arrow_udf(compute_slices, output_schema)(struct(*inputs))
    return df.withColumns({name: computed[name] for name in output_schema.names})


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[Columns]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It receives batches as lists of columns and yields batches matching `schema`."""
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _make_record_batch(columns, output_schema)
            for columns in func(batch.columns for batch in batches)
        )

    return df.mapInArrow(process_batches, output_schema)


def slice_text_batches(
    batches: Iterable[Columns], limit: int = SLICE_BYTES
) -> Iterator[Columns]:
    """Split batches into slices of about `limit` bytes or token ids, without splitting any row.

    Size is measured on the first column, which must hold text or lists of token ids.
    """
    for columns in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(columns[0].type)
            else pc.binary_length
        )
        for row_slice in slice_by_size(
            length_func(columns[0]).fill_null(0).to_numpy(), limit
        ):
            yield [column[row_slice] for column in columns]


def _make_record_batch(columns: Sequence, spark_schema: StructType) -> pa.RecordBatch:
    arrow_schema = to_arrow_schema(spark_schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
