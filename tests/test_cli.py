"""End-to-end CLI tests, from ingesting a directory of trace files to generating a report."""

import pytest

from tests.builders import (
    TRACE_ID,
    write_text_files,
    to_tsv_line,
    make_packet_df,
    make_tcp_packet,
    collect_sorted_tuples,
)
from tracemill.catalog import LIVE_TABLES, REPORTS
from tracemill.cli import main

LATER_TRACE_ID = "202301101300"
LINES = [to_tsv_line(make_tcp_packet(0, 1, 2)), to_tsv_line(make_tcp_packet(1, 1, 2))]


@pytest.fixture
def paths(spark, tmp_path):
    """Return the directories for the warehouse, the trace files (one valid, one malformed) and their raw captures."""
    captures_dir = write_text_files(
        tmp_path / "unzipped",
        {f"{trace_id}.dump": ["raw"] for trace_id in (TRACE_ID, LATER_TRACE_ID)},
    )
    input_dir = write_text_files(
        tmp_path / "extracted", {TRACE_ID: LINES, LATER_TRACE_ID: [*LINES, "cut"]}
    )
    return str(tmp_path / "warehouse"), input_dir, captures_dir


@pytest.fixture
def lasting_catalog(monkeypatch):
    """Bypass the persistent catalog check, since the session catalog lives for the whole test run."""
    monkeypatch.setattr("tracemill.cli._require_lasting_catalog", lambda spark: None)


@pytest.mark.parametrize("command", ["publish", "migrate"])
def test_rejects_in_memory_catalog(paths, command):
    with pytest.raises(SystemExit, match="--hive"):
        main([command, paths[0], "fleeting"])


def test_status_reports_failed_update_until_repaired(warehouse, paths, capsys):
    warehouse_dir, input_dir, _ = paths
    assert main(["update", *paths]) == 1
    assert main(["status", warehouse_dir]) == 1
    assert "ragged lines: 1" in capsys.readouterr().out

    assert main(["load", warehouse_dir, input_dir, "--policy", "good-lines"]) == 0
    assert main(["extract", warehouse_dir, "--prepared-days-only"]) == 0
    assert main(["extend", warehouse_dir]) == 0

    assert main(["status", warehouse_dir]) == 0
    assert collect_sorted_tuples(
        warehouse.features.read(), "trace_id", "vol", "num_host_pairs"
    ) == [(TRACE_ID, 120, 1), (LATER_TRACE_ID, 120, 1)]


def test_prepare_and_validate_do_not_load_packets(warehouse, paths):
    warehouse_dir, input_dir, captures_dir = paths
    main(["prepare", warehouse_dir, captures_dir])
    main(["validate", warehouse_dir, input_dir])
    assert (warehouse.features.days(), warehouse.packets.sections()) == (
        [TRACE_ID[:8], LATER_TRACE_ID[:8]],
        [],
    )
    assert collect_sorted_tuples(warehouse.quarantine.lines()) == [
        (LATER_TRACE_ID, "cut", 1)
    ]


def test_reports_and_sql_run_on_warehouse_loaded_by_watch(
    spark, paths, tmp_path, lasting_catalog
):
    warehouse_dir, input_dir, _ = paths
    main(["watch", warehouse_dir, input_dir])
    main(["report", "flow_records", warehouse_dir, "--output", f"{tmp_path}/flows"])
    main(["publish", warehouse_dir, "watched"])

    expected = [(TRACE_ID, 2), (LATER_TRACE_ID, 2)]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/flows/result"), "trace_id", "packets"
        )
        == expected
    )
    assert (tmp_path / "flows" / "kept" / f"trace_date={TRACE_ID[:8]}").is_dir()
    assert (
        collect_sorted_tuples(
            spark.sql("SELECT trace_id, num_pkts FROM watched.features")
        )
        == expected
    )


def test_migrate_copies_per_trace_tables(
    spark, warehouse, paths, tmp_path, lasting_catalog
):
    spark.sql(f"CREATE DATABASE per_trace LOCATION '{tmp_path}/per_trace'")
    make_packet_df(spark, [make_tcp_packet(0, 1, 2)]).drop(
        "trace_id"
    ).write.saveAsTable(f"per_trace.a{TRACE_ID}a")
    main(["migrate", paths[0], "per_trace"])
    assert collect_sorted_tuples(warehouse.packets.read(), "trace_id", "frame_len") == [
        (TRACE_ID, "60")
    ]


def test_follow_processes_available_feed_data(spark, tmp_path):
    make_packet_df(
        spark, [make_tcp_packet(0, 1, 2), make_tcp_packet(1, 2, 1)]
    ).write.parquet(f"{tmp_path}/feed/first")
    main(["follow", "sessions", f"{tmp_path}/feed", f"{tmp_path}/live"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/live/result"), "host_a", "host_b", "packets"
    ) == [(1, 2, 2)]


def test_list_describes_every_job(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == [*REPORTS, *LIVE_TABLES]
