"""Tests for the CLI that runs a job on a data directory."""

import pytest

from tracemill.llm.__main__ import main
from tracemill.sources.tables import read_table


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("pack", "documents", "doc_id"),
        ("fingerprints", "documents", "doc_id"),
        ("chat", "conversations", "conv_id"),
    ],
)
def test_job_writes_one_row_per_key(spark, sample_dir, tmp_path, job, table, key):
    main([job, sample_dir, str(tmp_path)])
    keys_df = read_table(spark, sample_dir, table).select(key).distinct()
    assert spark.read.parquet(f"{tmp_path}/result").count() == keys_df.count()
    assert (tmp_path / "kept" / "manifest").exists() == (job == "pack")
