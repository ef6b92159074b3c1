"""Tests that stored summaries and features are updated incrementally as the archive changes."""

from datetime import datetime

import pytest
from pyspark.sql.functions import explode, isnotnull, lit

from tests.builders import (
    list_parquet_files,
    write_text_files,
    host,
    make_ip_packet,
    to_tsv_line,
    packet,
    make_packet_df,
    make_tcp_packet,
    collect_sorted_tuples,
    make_udp_packet,
)
from tracemill.plans.distributions.address_index import AddressIndex
from tracemill.plans.features.extraction import (
    extract_features,
    find_pending_traces,
    refresh_features,
)
from tracemill.plans.features.history import (
    OldWarehouse,
    get_history_quarantine,
    build_history_report,
    import_history,
)
from tracemill.plans.features.periods import DailyFeatures
from tracemill.plans.features.upkeep import (
    EXTRA_FEATURES,
    backfill_features,
    refresh_stale_traces,
)
from tracemill.plans.features.vector import compute_feature_vectors
from tracemill.plans.ingest.deliveries import reconcile_delivery
from tracemill.plans.sketches.address_sets import AddressSketches
from tracemill.sources.tables import create_small_df, create_string_df

KEPT = "202301010000"
REPLACED = "202301020000"
EMPTIED = "202302010000"
ADDED = "202303010000"


@pytest.fixture
def follow(spark, warehouse, tmp_path):
    """Provide a helper that runs an update before and after an archive change, then checks that a rerun writes nothing."""

    def run_updates(update):
        packet_table = warehouse.packets
        initial_packets = [
            make_ip_packet(0, 1, 2, trace_id=KEPT),
            make_ip_packet(0, 1, 3, trace_id=REPLACED),
            make_ip_packet(0, 4, 2, trace_id=EMPTIED),
        ]
        packet_table.replace(make_packet_df(spark, initial_packets))
        update(packet_table)
        new_packets = [
            make_ip_packet(0, 1, 5, trace_id=REPLACED),
            make_ip_packet(0, 6, 5, trace_id=REPLACED),
            make_ip_packet(0, 5, 1, trace_id=ADDED),
        ]
        packet_table.replace(
            make_packet_df(
                spark, [*new_packets, packet(EMPTIED, ip_src=None, ip_dst=None)]
            )
        )
        for file in list_parquet_files(f"{packet_table.path}/trace_id={KEPT}"):
            # Corrupt the unchanged trace so that the test fails if the update reads it.
            file.write_bytes(b"not Parquet")
        result = update(packet_table)
        files_before = list_parquet_files(str(tmp_path))
        update(packet_table)
        assert list_parquet_files(str(tmp_path)) == files_before
        return result

    return run_updates


def test_address_index_drops_overwritten_data(spark, follow, tmp_path):
    index = AddressIndex(spark, str(tmp_path / "index"))
    follow(index.update)
    assert collect_sorted_tuples(index.read()) == [
        (host(1), 1, 2, 1, 3, KEPT, ADDED),
        (host(2), 2, 0, 1, 1, KEPT, KEPT),
        (host(5), 5, 1, 2, 2, REPLACED, ADDED),
        (host(6), 6, 1, 0, 1, REPLACED, REPLACED),
    ]


def test_address_sketches_drop_overwritten_data(spark, follow, tmp_path):
    sketches = AddressSketches(spark, str(tmp_path / "summaries"))
    follow(sketches.update)
    assert collect_sorted_tuples(
        sketches.report().filter("level IN ('all', 'day')")
    ) == [
        ("all", "all", 4, 3, 3, None),
        ("day", KEPT[:8], 1, 1, 1, None),
        ("day", REPLACED[:8], 1, 2, 1, 0.5),
        ("day", EMPTIED[:8], 1, 0, 0, None),
        ("day", ADDED[:8], 1, 1, 1, None),
    ]


def test_daily_features_recompute_only_days_with_changed_traces(
    spark, follow, tmp_path
):
    daily_df = follow(DailyFeatures(spark, str(tmp_path / "days")).update)
    assert [
        row[1:]
        for row in collect_sorted_tuples(daily_df, "trace_date", "action", "num_pkts")
    ] == [
        *[("kept", 1), ("updated", 2)],
        *[("updated", 0), ("inserted", 1)],
    ]


def test_backfill_is_idempotent_and_repopulates_reextracted_traces(spark, warehouse):
    packets = [
        make_tcp_packet(0, 1, 2, flags=4),
        make_tcp_packet(0, 2, 1),
        make_tcp_packet(0, 1, 2),
        make_tcp_packet(0, 1, 2, tcp_flags="14,4,x"),
        packet("blank"),
    ]
    warehouse.packets.replace(make_packet_df(spark, packets))
    extract_features(warehouse)
    feature_table = warehouse.features
    extra_columns = [feature.name for feature in EXTRA_FEATURES]
    rows_before = feature_table.read().orderBy("trace_id").collect()

    assert backfill_features(warehouse.packets, feature_table, EXTRA_FEATURES) == {}
    files_before = list_parquet_files(feature_table.path)
    backfill_features(warehouse.packets, feature_table, EXTRA_FEATURES)
    assert list_parquet_files(feature_table.path) == files_before
    assert (
        feature_table.read().drop(*extra_columns).orderBy("trace_id").collect()
        == rows_before
    )

    refresh_features(["blank"], warehouse)
    assert collect_sorted_tuples(feature_table.read(), *extra_columns) == [
        (None, None),
        (0.75, 2),
    ]
    backfill_features(
        warehouse.packets,
        type(feature_table)(spark, feature_table.path),
        EXTRA_FEATURES,
    )
    assert collect_sorted_tuples(feature_table.read(), *extra_columns) == [
        (None, 0),
        (0.75, 2),
    ]


def test_refreshes_only_traces_loaded_strictly_after_extraction(spark, warehouse):
    noon = datetime(2023, 1, 1, 12)
    future = datetime(2999, 1, 1, microsecond=1)
    timestamps_by_trace = {
        "later": (future, noon),
        "equal": (noon, noon),
        "undated": (noon, None),
        "unknown": (None, None),
    }
    warehouse.packets.replace(
        make_packet_df(spark, map(packet, [*timestamps_by_trace, "new"]))
    )
    timestamps_by_trace["gone"] = future, noon
    ledger_rows = [
        (f"a{trace_id}a", "ok", extracted_at)
        for trace_id, (_, extracted_at) in timestamps_by_trace.items()
    ]
    ledger = warehouse.feature_ledger
    ledger_schema = "table_name string, outcome string, processed_at timestamp_ntz"
    ledger.append(create_small_df(spark, ledger_rows, ledger_schema).to(ledger.schema))
    load_rows = [
        (trace_id, "ok", loaded_at)
        for trace_id, (loaded_at, _) in timestamps_by_trace.items()
    ] + [("equal", "failed", future), ("new", "ok", noon)]
    loads_df = create_small_df(
        spark, load_rows, "trace_id string, outcome string, loaded_at timestamp_ntz"
    )

    assert collect_sorted_tuples(
        refresh_stale_traces(loads_df, warehouse), "trace_id"
    ) == [("later",), ("undated",)]
    assert collect_sorted_tuples(warehouse.features.read(), "trace_id") == [
        ("later",),
        ("undated",),
    ]
    assert collect_sorted_tuples(
        ledger.latest().filter("outcome = 'failed'"), "trace_id"
    ) == [("gone",)]
    assert refresh_stale_traces(loads_df, warehouse).isEmpty()


def test_history_import_matches_rows_by_counts_and_quarantines_unmatched(
    spark, warehouse, tmp_path
):
    day = "20230101"
    packet_by_suffix = {
        "1": make_tcp_packet(0, 1, 2),
        "2": make_udp_packet(0, 1, 2, (1, 2)),
        "3": make_udp_packet(0, 3, 4, (1, 2)),
        "4": make_tcp_packet(0, 5, 6),
    }
    packets_df = make_packet_df(
        spark,
        [{**row, "trace_id": day + suffix} for suffix, row in packet_by_suffix.items()],
    )
    warehouse.packets.replace(packets_df)
    legacy_df = (
        compute_feature_vectors(packets_df.filter(f"trace_id != '{day}4'"))
        .drop("trace_id")
        .withColumn("vol", lit(-1.0))
    )
    legacy_df.withColumn("copy", explode(lit([1, 2]))).drop("copy").write.parquet(
        f"{tmp_path}/old/a{day}a"
    )
    spark.range(1).write.parquet(f"{tmp_path}/old/a20230102a")
    create_string_df(
        spark, name=[f"a{day}{suffix}a" for suffix in "11235"] + ["junk"]
    ).write.parquet(f"{tmp_path}/old/succeeded")
    create_string_df(spark, name=[f"a{day}{suffix}a" for suffix in "14"]).write.parquet(
        f"{tmp_path}/old/failed"
    )

    import_history(OldWarehouse(f"{tmp_path}/old"), warehouse)
    files_before = list_parquet_files(str(tmp_path))
    import_history(OldWarehouse(f"{tmp_path}/old"), warehouse)

    assert list_parquet_files(str(tmp_path)) == files_before
    report_rows = collect_sorted_tuples(
        build_history_report(warehouse)
        .filter("feature = 'vol'")
        .drop("feature", "int_value", "array_value")
    )
    assert [row[1:] for row in report_rows] == [
        *[("imported", 2, 1, -1), ("ambiguous", 1, 0, None), ("ambiguous", 1, 0, None)],
        *[("failed", 0, 1, None), ("no_row", 1, 0, None)],
    ]
    quarantined_names = [
        name
        for (name,) in collect_sorted_tuples(
            get_history_quarantine(warehouse).read(), "name"
        )
    ]
    assert quarantined_names == [day, day, f"{day}2", f"{day}3", "a20230102a", "junk"]
    assert collect_sorted_tuples(find_pending_traces(warehouse)) == [
        (day + suffix,) for suffix in "234"
    ]


def test_reconciliation_reports_outcome_for_every_listed_or_delivered_file(
    spark, warehouse, tmp_path
):
    valid_line = to_tsv_line(make_tcp_packet(0, 1, 2))
    warehouse.packets.replace(make_packet_df(spark, [packet("old")]))
    input_dir = write_text_files(
        tmp_path / "in",
        {
            "new": [valid_line] * 2,
            ".hidden": [valid_line],
            "_SUCCESS": [],
            "cut": [valid_line, ""],
        },
    )
    listing_df = create_string_df(
        spark,
        file_path=[f"/a/extracted/{name}" for name in ("old", "new", "lost")]
        + ["/a/other"],
    )

    outcomes_df, failed_count = reconcile_delivery(
        listing_df, input_dir, warehouse, batch_size=4
    )

    assert failed_count == 3
    assert collect_sorted_tuples(
        outcomes_df.withColumn("reason", isnotnull("reason"))
    ) == [
        (".hidden", False, "loaded", 1, 0, 1, False),
        ("_SUCCESS", False, "empty", 0, 0, 0, True),
        ("cut", False, "ragged", 2, 1, 0, True),
        ("lost", True, "missing", None, None, 0, True),
        ("new", True, "loaded", 2, 0, 2, False),
        ("old", True, "skipped", None, None, 1, False),
    ]
    files_before = list_parquet_files(warehouse.packets.path)
    reconcile_delivery(listing_df, input_dir, warehouse)
    assert list_parquet_files(warehouse.packets.path) == files_before
