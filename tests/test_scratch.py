"""Tests that scratch tables are written to the shared checkpoint directory and cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tracemill.sources.scratch import (
    IterationCheckpoints,
    clear_scratch,
    materialize,
    new_scratch_path,
    scratch_scope,
)


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_clear_scratch_removes_tables_but_keeps_checkpoint_dir(spark):
    checkpoint_dir = Path(
        urlparse(
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        ).path
    )
    table_dir = get_table_dir(materialize(spark.range(3), "numbers"))
    assert table_dir.is_relative_to(checkpoint_dir)

    clear_scratch(spark)

    assert checkpoint_dir.exists() and not table_dir.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "numbers")


def test_scratch_scope_removes_only_tables_created_inside_it(spark):
    outer_table_dir = get_table_dir(materialize(spark.range(3), "numbers"))
    with scratch_scope(spark):
        scoped_table_dir = get_table_dir(materialize(spark.range(3), "numbers"))
    assert outer_table_dir.exists() and not scoped_table_dir.exists()


def test_only_latest_iteration_checkpoint_is_retained(spark):
    checkpoints = IterationCheckpoints("numbers")
    first_df, _ = checkpoints.advance(spark.range(4))
    second_df, metrics = checkpoints.advance(
        first_df.filter("id > 0"), F.sum("id").alias("total")
    )
    assert metrics == {"rows": 3, "total": 6}
    assert get_table_dir(second_df).exists() and not get_table_dir(first_df).exists()
