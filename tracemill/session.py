"""SparkSession setup tuned for this library. The tuning is optional and does not affect results."""

import io
import uuid
import zipfile
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import SparkSession

from tracemill.sources import filesystem
from tracemill.sources.scratch import get_shared_folder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Packet text compresses well and is expensive to parse, so split even a few megabytes across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few hundred partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A task reads only one or a few trace files, so it can write their partitions without sorting the packets.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Feature plans are wide: cache their generated code, and skip Python call-site capture for each column.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `DEFAULT_SETTINGS`, overridden by `settings`; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tracemill").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and make it importable on all executors, including replacements for lost executors."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    folders = [("tracemill", files("tracemill"))]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for prefix, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    path = filesystem.qualify_path(
        spark, f"{get_shared_folder(spark)}/tracemill-{uuid.uuid4().hex}.zip"
    )
    filesystem.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)
