"""Batch processing of a trace backlog, with one distributed job per batch."""

import re
from collections.abc import Callable, Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

BATCH_SIZE = 1000

# Exceptions that Spark raises when a job fails during planning or execution.
JOB_FAILURES = (PySparkException, Py4JJavaError)

# Errors a single bad input can cause: an unreadable file, a missing table, a schema mismatch or invalid values
# (SQLSTATE class 22).
_INPUT_ERROR = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|TABLE_OR_VIEW_NOT_FOUND|ASSIGNMENT_ARITY_MISMATCH|SQLSTATE: 22"
)


def iter_id_batches(
    ids_df: DataFrame, batch_size: int = BATCH_SIZE
) -> Iterator[list[str]]:
    """Yield ascending batches of up to `batch_size` ids from a single-column DataFrame of distinct ids.

    Filtering on literal ids lets Spark prune the files of other traces, and an interrupted run loses at most one batch.
    """
    (id_col,) = ids_df.columns
    remaining_df = ids_df
    while batch := [
        row[id_col] for row in remaining_df.orderBy(id_col).take(batch_size)
    ]:
        yield batch
        if len(batch) < batch_size:
            return
        remaining_df = ids_df.filter(col(id_col) > batch[-1])


def isolate_failures(
    ids: Sequence[str], process_batch: Callable[[Sequence[str]], object]
) -> dict[str, str]:
    """Run the idempotent `process_batch` on `ids` and return an error message for each failed id.

    A batch that fails with an input error, or on one trace's partition, is bisected until the failing ids are
    isolated, so they do not block the rest. Any other error is treated as an outage and re-raised immediately.
    """
    if not ids:
        return {}
    try:
        process_batch(ids)
    except JOB_FAILURES as error:
        message = str(error)
        if not (
            _INPUT_ERROR.search(message)
            or any(f"trace_id={trace_id}" in message for trace_id in ids)
        ):
            raise
        if len(ids) == 1:
            return {ids[0]: _summarise_error(error)}
        middle = len(ids) // 2
        return isolate_failures(ids[:middle], process_batch) | isolate_failures(
            ids[middle:], process_batch
        )
    return {}


def _summarise_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
