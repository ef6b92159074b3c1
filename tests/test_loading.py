"""Tests that trace loading never alters, drops or duplicates data, even when a run is interrupted."""

import gzip
from dataclasses import replace

import pytest

from tests.builders import (
    TRUNCATED_GZIP,
    TRACE_ID,
    Stopped,
    FailingLedger,
    list_parquet_files,
    write_text_files,
    to_tsv_line,
    packet,
    make_packet_df,
    make_tcp_packet,
    collect_sorted_tuples,
)
from tracemill.operators.batches import JOB_FAILURES, isolate_failures
from tracemill.plans.ingest import loading
from tracemill.plans.ingest.daily_counts import DailyCounts
from tracemill.plans.ingest.table_per_trace import import_tables
from tracemill.schema import PACKET_FIELDS
from tracemill.sources.trace_files import read_lines

VALID_LINE = to_tsv_line(make_tcp_packet(0, 1, 2))
OTHER_VALID_LINE = to_tsv_line(make_tcp_packet(1, 3, 4, size=99))

# Synthetic lines covering parsing edge cases.
EDGE_CASE_LINES = [
    to_tsv_line(packet(frame_len='"6', ip_len=" 1,,2 ", ip_src="é\\N", ip_dst="null")),
    "\t" * 22,
    VALID_LINE,
    VALID_LINE,
]
MALFORMED_LINES = ["", "", "one\ttwo", VALID_LINE + "\t", "x" * 100_000]


def read_stored_lines(warehouse):
    return sorted(
        (row.trace_id, "\t".join(row[1:])) for row in warehouse.packets.read().collect()
    )


def test_every_line_is_preserved_in_store_or_quarantine(warehouse, tmp_path):
    files = {
        "000123": EDGE_CASE_LINES + MALFORMED_LINES,
        "a b+c%41": [VALID_LINE],
        "junk": MALFORMED_LINES,
    }
    files |= dict.fromkeys(
        ["_hidden", ".hidden", "plain.gz", "plain.zst", "12:00", "[a]*?"],
        [VALID_LINE, OTHER_VALID_LINE],
    )
    files |= dict.fromkeys(["marked", "_marked.bz2"], [f"\ufeff{VALID_LINE}"] * 2)
    loading.load_good_lines(write_text_files(tmp_path / "in", files), warehouse)

    quarantined = collect_sorted_tuples(
        warehouse.quarantine.lines(), "trace_id", "line_text"
    )
    assert quarantined == sorted(
        (name, text) for name in ("000123", "junk") for text in MALFORMED_LINES
    )
    assert sorted(read_stored_lines(warehouse) + quarantined) == sorted(
        (name, text) for name in files for text in files[name]
    )


def test_strict_load_is_all_or_nothing_per_file(spark, warehouse, tmp_path):
    warehouse.packets.replace(make_packet_df(spark, [packet("old"), packet("again")]))
    input_dir = write_text_files(
        tmp_path / "in",
        {
            "again": [VALID_LINE, VALID_LINE],
            "bad": [VALID_LINE, "", "cut"],
            "new": EDGE_CASE_LINES,
        },
    )

    assert collect_sorted_tuples(
        loading.load_whole_traces(input_dir, warehouse, batch_size=1)
    ) == [
        ("again", "skipped", 1, None),
        ("bad", "failed", 0, 2),
        ("new", "loaded", 4, 0),
        ("old", "untouched", 1, None),
    ]
    files_before = list_parquet_files(warehouse.packets.path)
    loading.load_whole_traces(input_dir, warehouse)
    assert list_parquet_files(warehouse.packets.path) == files_before

    write_text_files(tmp_path / "in", {"bad": [VALID_LINE]})
    assert ("bad", "loaded", 1, 0) in collect_sorted_tuples(
        loading.load_whole_traces(input_dir, warehouse)
    )


@pytest.mark.parametrize(
    "load", [loading.load_whole_traces, loading.load_good_lines, loading.replace_traces]
)
def test_corrupt_file_does_not_block_other_files(warehouse, tmp_path, load):
    input_dir = write_text_files(tmp_path / "in", {"a": [VALID_LINE]})
    (tmp_path / "in" / "b.gz").write_bytes(TRUNCATED_GZIP)
    (tmp_path / "in" / "c.gz").write_bytes(
        gzip.compress(f"{OTHER_VALID_LINE}\n".encode())
    )

    report = load(input_dir, warehouse)

    assert report is None or report.collect()
    assert read_stored_lines(warehouse) == [
        ("a", VALID_LINE),
        ("c.gz", OTHER_VALID_LINE),
    ]
    assert collect_sorted_tuples(
        warehouse.load_ledger.latest().filter("reason IS NOT NULL"), "trace_id"
    ) == [("b.gz",)]


@pytest.mark.parametrize("finished", [0, 1, 2])
def test_interrupted_load_resumes_without_reloading_completed_files(
    warehouse, tmp_path, finished
):
    input_dir = write_text_files(
        tmp_path / "in", {name: [VALID_LINE, "cut", VALID_LINE] for name in "abc"}
    )
    failing_warehouse = replace(
        warehouse, load_ledger=FailingLedger(warehouse.load_ledger, finished)
    )
    with pytest.raises(Stopped):
        loading.load_good_lines(input_dir, failing_warehouse, batch_size=1)
    files_before = list_parquet_files(warehouse.packets.path)

    loading.load_good_lines(input_dir, warehouse)

    count_columns = ["finished_marks", "stored_rows", "distinct_rows", "ragged_lines"]
    assert collect_sorted_tuples(
        loading.build_load_audit(warehouse), "trace_id", *count_columns
    ) == [(name, 1, 2, 1, 1) for name in "abc"]
    assert (
        len(files_before),
        len(files_before & list_parquet_files(warehouse.packets.path)),
    ) == (finished + 1, finished)


def test_redelivered_file_replaces_only_its_own_trace(spark, warehouse, tmp_path):
    loading.load_good_lines(
        write_text_files(
            tmp_path / "first",
            {name: [VALID_LINE, VALID_LINE, "cut"] for name in "abc"},
        ),
        warehouse,
    )
    input_dir = write_text_files(
        tmp_path / "second",
        {"a": [OTHER_VALID_LINE], "b": ["no good line"], "d": [OTHER_VALID_LINE]},
    )

    assert collect_sorted_tuples(loading.replace_traces(input_dir, warehouse)) == [
        ("a", "replaced", 2, 1, 99),
        ("b", "kept", 2, 2, 120),
        ("c", "kept", 2, 2, 120),
        ("d", "added", 0, 1, 99),
    ]
    assert collect_sorted_tuples(warehouse.quarantine.lines()) == [
        ("b", "no good line", 1),
        ("c", "cut", 1),
    ]
    files_before = list_parquet_files(str(tmp_path / "warehouse"))
    assert (
        collect_sorted_tuples(loading.replace_traces(input_dir, warehouse), "action")
        == [("kept",)] * 4
    )
    assert list_parquet_files(str(tmp_path / "warehouse")) == files_before
    write_text_files(tmp_path / "second", {"d": [VALID_LINE, VALID_LINE]})
    assert collect_sorted_tuples(
        loading.replace_traces(input_dir, warehouse).filter("action != 'kept'")
    ) == [("d", "replaced", 1, 2, 120)]


def test_incomplete_files_fail_then_load_once_complete(warehouse, tmp_path):
    loading.load_good_lines(
        write_text_files(tmp_path / "in", {"a": [], "b._COPYING_": [VALID_LINE]}),
        warehouse,
    )
    expected_reasons = [("the file is empty",), ("the file is still being copied",)]
    assert (
        collect_sorted_tuples(warehouse.load_ledger.latest(), "reason")
        == expected_reasons
    )
    loading.load_good_lines(
        write_text_files(tmp_path / "in", {"a": [VALID_LINE]}), warehouse
    )
    assert read_stored_lines(warehouse) == [("a", VALID_LINE)]


def test_unpartitioned_store_is_rejected_without_data_loss(spark, warehouse, tmp_path):
    make_packet_df(spark, [packet("a"), packet("b")]).write.parquet(
        warehouse.packets.path
    )
    with pytest.raises(ValueError, match="not partitioned"):
        loading.load_whole_traces(
            write_text_files(tmp_path / "in", {"c": [VALID_LINE]}), warehouse
        )
    assert collect_sorted_tuples(warehouse.packets.read(), "trace_id") == [
        ("a",),
        ("b",),
    ]


def test_storage_failure_aborts_run_without_retrying(spark, tmp_path):
    attempts = []

    def write_to_invalid_path(ids):
        attempts.append(ids)
        spark.range(1).write.parquet(
            f"{write_text_files(tmp_path, {'file': []})}/file/below"
        )

    with pytest.raises(JOB_FAILURES):
        isolate_failures(list("abcdefgh"), write_to_invalid_path)
    assert len(attempts) == 1


def test_validation_is_idempotent_and_loads_no_packets(warehouse, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", {TRACE_ID: [VALID_LINE, *MALFORMED_LINES]}
    )
    for _ in range(2):
        loading.validate_files(input_dir, warehouse.quarantine)
    assert collect_sorted_tuples(warehouse.quarantine.lines(), "n_fields") == [
        (1,),
        (1,),
        (1,),
        (2,),
        (24,),
    ]
    assert warehouse.packets.read().isEmpty()


def test_large_file_is_read_and_written_in_multiple_partitions(
    spark, warehouse, tmp_path
):
    input_dir = write_text_files(tmp_path / "in", {TRACE_ID: [VALID_LINE] * 50_000})
    loading.load_good_lines(input_dir, warehouse)
    assert (
        len(list_parquet_files(warehouse.packets.path))
        == read_lines(spark, input_dir).rdd.getNumPartitions()
        > 1
    )
    assert warehouse.packets.read().count() == 50_000


def test_per_trace_table_import_is_idempotent(spark, warehouse, tmp_path):
    spark.sql(f"CREATE DATABASE old_traces LOCATION '{tmp_path}/old'")
    legacy_df = (
        make_packet_df(spark, [make_tcp_packet(0, 1, 2)] * 2)
        .drop("trace_id")
        .toDF("timestamp", *PACKET_FIELDS[1:])
    )
    for name, df in {
        f"a{TRACE_ID}a": legacy_df,
        "anarrowa": legacy_df.drop("ip_dst"),
        "notes": legacy_df,
    }.items():
        df.write.saveAsTable(f"old_traces.{name}")

    import_tables("old_traces", warehouse)
    files_before = list_parquet_files(warehouse.packets.path)
    import_tables("old_traces", warehouse)

    assert list_parquet_files(warehouse.packets.path) == files_before
    assert read_stored_lines(warehouse) == [(TRACE_ID, VALID_LINE)] * 2
    assert collect_sorted_tuples(
        warehouse.load_ledger.latest(), "trace_id", "outcome"
    ) == [(TRACE_ID, "ok"), ("narrow", "failed")]


def test_bulk_import_preserves_trace_id_per_table(spark, warehouse, tmp_path):
    spark.sql(f"CREATE DATABASE many_traces LOCATION '{tmp_path}/many'")
    for i in range(12):
        columns = ", ".join(f"{i} AS {field}" for field in PACKET_FIELDS)
        spark.sql(f"CREATE VIEW many_traces.a{i}a AS SELECT {columns}")
    import_tables("many_traces", warehouse)
    assert collect_sorted_tuples(
        warehouse.packets.read(), "trace_id", "frame_len"
    ) == sorted((str(n), str(n)) for n in range(12))


def test_daily_counts_merge_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path
):
    daily_counts = DailyCounts(spark, str(tmp_path / "counts"))
    daily_counts.merge(
        make_packet_df(
            spark,
            [packet("202301010000", ip_ttl="64,64"), packet("202301020000", ip_ttl=1)],
        )
    )
    other_day_files = list_parquet_files(
        f"{daily_counts.table.path}/trace_date=20230102"
    )

    late_packets = make_packet_df(
        spark,
        [packet("202301011200", ip_ttl="064,7,x"), packet("202301020000", ip_ttl=9)],
    )
    daily_counts.merge(late_packets)
    daily_counts.merge(late_packets)

    expected = [("20230101", 7, 1), ("20230101", 64, 3), ("20230102", 1, 1)]
    assert (
        collect_sorted_tuples(daily_counts.counts(), "trace_date", "value", "n")
        == expected
    )
    assert (
        list_parquet_files(f"{daily_counts.table.path}/trace_date=20230102")
        == other_day_files
    )


def test_batched_incremental_merge_matches_single_merge(spark, tmp_path):
    packets = [packet(f"2023010{1 + i % 2}{i:02}00", ip_ttl=i % 3) for i in range(9)]
    incremental, single_batch = (
        DailyCounts(spark, str(tmp_path / name)) for name in ("merged", "at_once")
    )
    incremental.merge(make_packet_df(spark, packets[:2]))
    incremental.merge(make_packet_df(spark, packets), batch_size=3)
    single_batch.merge(make_packet_df(spark, packets))
    assert collect_sorted_tuples(incremental.counts()) == collect_sorted_tuples(
        single_batch.counts()
    )
