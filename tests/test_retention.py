"""Tests that expired traces with up-to-date features are copied to cold storage, leaving the packet store unchanged."""

import pytest

from tests.builders import (
    list_parquet_files,
    make_ip_packet,
    packet,
    make_packet_df,
    collect_sorted_tuples,
)
from tracemill.plans.ingest.retention import copy_and_verify, build_retention_plan
from tracemill.sources.stores import PacketStore
from tracemill.sources.tables import create_string_df

OLD, NEW = "202301010000", "202303020000"


def test_archives_only_expired_traces_with_up_to_date_features(spark, warehouse):
    expected_actions = {
        "000001010000": "kept",
        "202212010000": "held",
        "202212020000": "held",
        "202301300000": "archived",
        "202301310000": "kept",
        NEW: "kept",
        "202313010000": "kept",
        "undated": "kept",
    }
    warehouse.packets.replace(
        make_packet_df(spark, [packet(trace_id) for trace_id in expected_actions])
    )
    warehouse.feature_ledger.record(
        list(expected_actions), {"202212010000": "out of memory"}
    )
    warehouse.load_ledger.record(["202212020000"], {})
    assert (
        dict(
            collect_sorted_tuples(
                build_retention_plan(
                    warehouse.packets, warehouse.feature_ledger, warehouse.load_ledger
                )
            )
        )
        == expected_actions
    )


def test_overwrites_mismatched_copy_and_skips_matching_copy(spark, warehouse, tmp_path):
    source_store = warehouse.packets
    cold_store = PacketStore(spark, str(tmp_path / "cold"))
    source_store.replace(
        make_packet_df(
            spark,
            [
                *[packet(OLD, ip_src="", ip_dst=None)] * 2,
                make_ip_packet(0, 1, 2, trace_id=NEW),
            ],
        )
    )
    cold_store.replace(make_packet_df(spark, [packet(OLD, ip_src=None, ip_dst="")] * 2))
    source_files = list_parquet_files(source_store.path)

    copy_and_verify(source_store, cold_store, create_string_df(spark, trace_id=[OLD]))
    cold_files = list_parquet_files(cold_store.path)
    copy_and_verify(source_store, cold_store, create_string_df(spark, trace_id=[OLD]))

    assert cold_store.read().collect() == source_store.read([OLD]).collect()
    assert (
        list_parquet_files(source_store.path),
        list_parquet_files(cold_store.path),
    ) == (source_files, cold_files)


def test_verification_raises_when_copy_drops_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    source_store = warehouse.packets
    cold_store = PacketStore(spark, str(tmp_path / "cold"))
    source_store.replace(make_packet_df(spark, [packet(OLD)] * 2))
    monkeypatch.setattr(
        cold_store, "replace", lambda df: cold_store.append(df.distinct())
    )
    with pytest.raises(OSError, match=OLD):
        copy_and_verify(
            source_store, cold_store, create_string_df(spark, trace_id=[OLD])
        )
