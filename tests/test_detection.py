"""Tests for detectors that cannot be expressed in SQL, and boundary cases for those that can."""

from random import Random

import numpy as np
import pytest

from tests.builders import (
    ACK,
    START_EPOCH_SEC,
    SYN,
    host,
    make_ip_packet,
    packet,
    make_packet_df,
    make_tcp_packet,
    collect_sorted_tuples,
    make_udp_packet,
)
from tracemill.operators.properties import parse_packet_properties
from tracemill.plans.detection.baselines import sigma_clip_minute_counts
from tracemill.plans.detection.events import discover_anomaly_events, find_events
from tracemill.plans.detection.minutes import (
    ENTROPY_PROPERTIES,
    minute_subspace_anomalies,
    score_against_subspace,
)
from tracemill.sources.tables import read_packets, read_table


def test_residuals_match_numpy_svd(spark, data_dir):
    def compute_entropy(values):
        probabilities = values.value_counts(normalize=True)
        return -(probabilities * np.log2(probabilities)).sum()

    parsed_df = parse_packet_properties(
        read_packets(spark, data_dir), "size", *ENTROPY_PROPERTIES, required=["time_us"]
    )
    packets_pdf = parsed_df.toPandas()
    minute_groups = packets_pdf.groupby(
        ["trace_id", packets_pdf.time_us // 60_000_000 * 60]
    )
    log_volumes = [
        np.log1p(minute_groups.size()),
        np.log1p(minute_groups["size"].sum()),
    ]
    features = np.column_stack(
        [
            *log_volumes,
            *(minute_groups[name].agg(compute_entropy) for name in ENTROPY_PROPERTIES),
        ]
    )
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    residuals = standardized @ np.linalg.svd(standardized, full_matrices=False).Vh[2:].T

    actual = collect_sorted_tuples(minute_subspace_anomalies(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*group_key, n) for group_key, n in minute_groups.size().items()
    ]
    assert [row[3] for row in actual] == pytest.approx(
        (residuals**2).sum(axis=1), abs=1e-6
    )


@pytest.mark.parametrize("minutes", [0, 3])
def test_constant_traffic_has_no_residual(spark, tmp_path, minutes):
    packets_df = make_packet_df(
        spark,
        [packet(), *(make_ip_packet(60 * minute, 1, 2) for minute in range(minutes))],
    )
    assert (
        collect_sorted_tuples(
            score_against_subspace(packets_df, f"{tmp_path}/model"), "residual"
        )
        == [(0,)] * minutes
    )


def test_sigma_clipping_iterates_and_keeps_counts_at_threshold(spark):
    counts = {1: [1] * 9 + [8], 2: [2] * 30 + [10, 100, 1000]}
    packets = [
        make_ip_packet(60 * minute, 9, target)
        for target in counts
        for minute, n in enumerate(counts[target])
        for _ in range(n)
    ]
    clipped = collect_sorted_tuples(
        sigma_clip_minute_counts(make_packet_df(spark, packets))
    )
    assert clipped == [pytest.approx((1, 10, 10, 0, 1.7, 2.1)), (2, 33, 30, 3, 2, 0)]


def test_detects_one_event_per_injected_attack_and_ignores_busy_hosts(spark):
    rng = Random(11)
    packets = [packet(), packet(time_epoch=5, ip_src="::1")]
    for _ in range(1500):
        second = rng.uniform(0, 899)
        client = 100 + rng.randrange(300)
        packets += [
            make_tcp_packet(second, client, 1, (4000, 443), SYN),
            make_tcp_packet(second + 0.01, 1, client, (443, 4000), SYN | ACK),
        ]
    for i in range(120):
        packets += [
            make_tcp_packet(100 + i / 4, 2, 3, (4000, 1 + i), SYN),
            make_tcp_packet(200 + i / 4, 4, 5000 + i, (4000, 22), SYN),
            make_tcp_packet(300 + i / 4, 6000 + i, 5, (1024 + i, 80), SYN),
            make_udp_packet(400 + i / 4, 7000 + i, 6, (123, 4000)),
            make_ip_packet(500 + i / 4, 8000 + i, 7),
            make_udp_packet(600 + i / 4, 8, 9, (443, 4000)),
            make_udp_packet(600 + i / 4, 9, 8, (4000, 443)),
        ]
    events_df = find_events(make_packet_df(spark, packets)).selectExpr(
        f"first_us / 1e6 - {START_EPOCH_SEC} AS second", "*"
    )
    assert collect_sorted_tuples(
        events_df, "second", "kind", "src_ip", "dst_ip", "port", "packets"
    ) == [
        (100, "port_scan", host(2), host(3), None, 120),
        (200, "net_scan", host(4), None, 22, 120),
        (300, "syn_flood", None, host(5), 80, 120),
        (400, "udp_reflection", None, host(6), 123, 120),
        (500, "ping_flood", None, host(7), None, 120),
    ]


def test_detects_one_event_per_attack_spanning_entire_trace(spark):
    packets = [
        make_tcp_packet(i / 10, 2, 10_000 + i, (4000, 22), SYN) for i in range(9000)
    ]
    packets += [
        make_tcp_packet(i / 10, 20_000 + i, 3, (4000, 80), SYN) for i in range(9000)
    ]
    for i in range(9000):
        packets += [
            make_tcp_packet(i / 10, 30_000 + i, 1, (4000, 443), SYN),
            make_tcp_packet(i / 10, 1, 30_000 + i, (443, 4000), SYN | ACK),
        ]
    assert collect_sorted_tuples(
        find_events(make_packet_df(spark, packets)),
        "kind",
        "src_ip",
        "dst_ip",
        "packets",
    ) == [
        ("net_scan", host(2), None, 9000),
        ("syn_flood", None, host(3), 9000),
    ]


def test_small_events_are_not_filtered_out(spark):
    packets = [make_ip_packet(20 * i, 100 + i, 200 + i) for i in range(45)] + [
        make_tcp_packet(5, 2, 3, (4000, i), SYN) for i in range(6)
    ]
    assert collect_sorted_tuples(
        find_events(make_packet_df(spark, packets)), "kind", "packets"
    ) == [("port_scan", 6)]


def test_events_are_unchanged_when_lookups_are_too_large_to_broadcast(
    spark, odd_dir, request
):
    expected = collect_sorted_tuples(discover_anomaly_events(spark, odd_dir))
    request.getfixturevalue("small_limits")
    assert (
        collect_sorted_tuples(discover_anomaly_events(spark, odd_dir)) == expected != []
    )


def test_event_recall_against_ground_truth_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    detected_attacks = set(
        collect_sorted_tuples(
            discover_anomaly_events(spark, data_dir), "trace_id", "kind"
        )
    )
    labels_df = read_table(spark, data_dir, "trace_labels").join(
        read_packets(spark, data_dir), "trace_id", "left_semi"
    )
    labeled_attacks = set(collect_sorted_tuples(labels_df.where("verdict != 'normal'")))
    assert len(labeled_attacks & detected_attacks) >= 0.8 * len(labeled_attacks)
