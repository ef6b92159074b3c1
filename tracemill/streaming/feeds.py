"""Read a live packet feed and start the streaming queries that consume it.

Every streaming job takes a trigger `interval` such as ``"1 minute"`` to keep running; without one it processes
all available data and stops. When restarted with the same folders, it resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracemill.schema import PACKET_SCHEMA
from tracemill.sources.trace_files import build_file_stream_reader

FILES_PER_BATCH = 1000


def stream_packets(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream packets from Parquet files as they arrive in `folder` or its subfolders."""
    reader = build_file_stream_reader(spark, files_per_batch).schema(PACKET_SCHEMA)
    return reader.option("recursiveFileLookup", True).parquet(folder)


def start(
    stream: DataFrame,
    checkpoint_path: str,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. `on_batch` must be idempotent, since a restart can replay the last batch."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()
