"""Scratch tables for intermediate results in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and has a known size for
planning broadcast joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tracemill.sources import filesystem

_RUN_FOLDER = f"tracemill-{uuid.uuid4().hex}"
_used_roots: set[str] = set()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. In local mode, fall back to a temporary folder deleted on exit."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{_local_fallback_folder().name}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch folder."""
    return (
        f"{_scope_folder.get() or _get_run_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to a path that must not exist yet, and read the result back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads from it."""
    return save(rows, new_scratch_path(rows.sparkSession, label))


def materialize_counted(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    materialized, metrics = IterationCheckpoints(label).advance(rows)
    return materialized, metrics["rows"]


class IterationCheckpoints:
    """Checkpoints for the state of an iterative job. Only the latest is kept on disk."""

    def __init__(self, label: str):
        self.label = label
        self._latest: str | None = None

    def advance(
        self, rows: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint the next state and return it with its observed metrics: ``rows`` and the named `aggregates`."""
        spark = rows.sparkSession
        observation = Observation()
        path = new_scratch_path(spark, self.label)
        materialized = save(
            rows.observe(observation, count("*").alias("rows"), *aggregates), path
        )
        if self._latest:
            _delete_folder(spark, self._latest)
        self._latest = path
        return materialized, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so they do not accumulate in long-running jobs."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_folder(spark, folder)


def clear_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables created by this process. DataFrames that depend on them can no longer be read."""
    while _used_roots:
        _delete_folder(spark, _used_roots.pop())


def _get_run_root(spark: SparkSession) -> str:
    root = f"{get_shared_folder(spark)}/{_RUN_FOLDER}"
    _used_roots.add(root)
    return root


@cache
def _local_fallback_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tracemill-", ignore_cleanup_errors=True)


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = filesystem.resolve_filesystem(spark, scratch_folder)
    fs.delete(hadoop_path, True)
