"""Tests that reports match hand-computed results on small synthetic inputs, including thresholds and ties."""

from datetime import date, datetime
from math import log2

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    ACK,
    LABEL_SCHEMA,
    START_EPOCH_SEC,
    SYN,
    TRACE_ID,
    list_parquet_files,
    host,
    make_ip_packet,
    to_tsv_line,
    packet,
    make_packet_df,
    make_tcp_packet,
    collect_sorted_tuples,
    make_udp_packet,
)
from tracemill.catalog import REPORTS
from tracemill.plans.features.matrix import correlate_features, rank_by_separation
from tracemill.plans.features.trends import compare_with_baseline
from tracemill.schema import FEATURE_SCHEMA
from tracemill.sources.tables import create_empty_df, create_small_df

FIRST = "202301010000"
SECOND = "202301011200"
NEXT_DAY = "202301020000"
NEXT_MONTH = "202302010000"
SECOND_US = 1_000_000

TABLE_SCHEMAS = {
    "file_listing": "file_path string, size_bytes long",
    "trace_ledger": "table_name string, outcome string, reason string, processed_at timestamp_ntz",
    "trace_lines": "file_name string, line_pos long, line_text string",
    "anomaly_labels": LABEL_SCHEMA,
    "events": "ts timestamp_ntz, event_type string, props string",
}


@pytest.fixture
def report(spark, tmp_path):
    """Provide a helper that writes the given input tables and runs a report over all tables written so far."""

    def run_report(report_name, packets=(), *report_args, **tables):
        input_dfs = {
            table_name: create_small_df(spark, rows, TABLE_SCHEMAS[table_name])
            for table_name, rows in tables.items()
        }
        for table_name, df in (
            input_dfs | ({"packets": make_packet_df(spark, packets)} if packets else {})
        ).items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{table_name}.parquet")
        return REPORTS[report_name](spark, str(tmp_path), *report_args)

    return run_report


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def make_feature_df(spark, rows: list[tuple]):
    partial_df = create_small_df(
        spark, rows, "trace_id string, frac_ipv4 double, frac_ipv6 double, vol double"
    )
    return partial_df.unionByName(
        create_empty_df(spark, FEATURE_SCHEMA), allowMissingColumns=True
    ).coalesce(1)


def test_trace_discovery_ledger_status_and_archive_reconciliation(report):
    noon = datetime(2023, 1, 1, 12)
    files = [
        (f"/a/extracted/{FIRST}", 1),
        (f"/a/extracted/{SECOND}", 2),
        (f"/b/extracted/ {SECOND}", 4),
    ]
    files += [
        ("/a/extracted/Notes", 8),
        (f"/a/unzipped/{FIRST}.dump.gz", 16),
        (f"/a/other/{NEXT_MONTH}", 32),
    ]
    ledger_rows = [
        (f"a{FIRST}a", "ok", None, None),
        (f"a{FIRST}a", "failed", "later", noon),
        (NEXT_DAY, "ok", None, noon),
    ]
    ledger_rows += [
        ("axa", "failed", reason, processed_at)
        for reason, processed_at in [
            ("z", None),
            ("b", noon),
            ("a", noon),
            (None, noon),
        ]
    ]

    new_traces_df = report(
        "discover_new_traces",
        map(packet, [FIRST, FIRST, NEXT_DAY]),
        file_listing=files,
        trace_ledger=ledger_rows,
    )
    assert collect_sorted_tuples(new_traces_df) == [
        (SECOND, True, SECOND[:8], f"a{SECOND}a", 6, 1),
        ("Notes", False, None, "aNotesa", 8, 2),
    ]
    assert collect_sorted_tuples(report("ledger_status")) == [
        (FIRST, 2, 1, 1, "done", "later"),
        (NEXT_DAY, 1, 0, 0, "pending", None),
        ("x", 0, 0, 4, "failed", "b"),
    ]
    assert collect_sorted_tuples(report("archive_reconciliation")) == [
        (FIRST[:8], 1, 2, 1, 1, 2, [SECOND]),
        (NEXT_DAY[:8], 0, 0, 1, 0, 1, [NEXT_DAY]),
    ]


def test_upsert_rewrites_only_affected_trace_partitions(report, tmp_path):
    output_dir = f"{tmp_path}/out"
    valid_line = to_tsv_line(packet(frame_len=7))
    report(
        "extract_trace_features",
        [packet(trace_id, frame_len=1) for trace_id in (FIRST, SECOND, NEXT_DAY)],
        output_dir,
    )
    files_before = list_parquet_files(f"{output_dir}/features/days")

    lines = [
        (SECOND, 1, valid_line),
        (SECOND, 2, valid_line),
        (NEXT_DAY, 1, "cut"),
        (NEXT_MONTH, 1, valid_line),
    ]
    volumes_df = report(
        "upsert_trace_features", (), output_dir, trace_lines=lines
    ).filter("feature = 'vol'")
    assert collect_sorted_tuples(volumes_df, "trace_id", "action", "double_value") == [
        *[(FIRST, "kept", 1), (SECOND, "updated", 14)],
        *[(NEXT_DAY, "kept", 1), (NEXT_MONTH, "inserted", 7)],
    ]
    assert [
        file.parent.name for file in files_before - list_parquet_files(output_dir)
    ] == [f"trace_id={SECOND}"]


def test_features_aggregate_by_day_and_minute(report):
    packets = [
        {**row, "trace_id": FIRST}
        for row in (
            make_tcp_packet(0, 1, 2),
            make_udp_packet(59.999999, 1, 2, (1, 2)),
            make_tcp_packet(60, 1, 2),
        )
    ]
    packets += [
        packet(SECOND, frame_len=20),
        *(make_ip_packet(0, 1, 2, trace_id=f"2023020{day}0000") for day in range(1, 8)),
    ]

    daily_df = report("daily_features", packets).filter(
        f"feature = 'avg_frame_len' AND trace_date = '{FIRST[:8]}'"
    )
    assert collect_sorted_tuples(daily_df, "traces", "double_value") == [(2, 50)]
    minute_df = report("minute_features").filter(
        f"feature = 'num_pkts' AND trace_id <= '{SECOND}'"
    )
    assert collect_sorted_tuples(minute_df, "minute_sec", "int_value") == [
        (START_EPOCH_SEC, 2),
        (START_EPOCH_SEC + 60, 1),
    ]
    trend_rows = collect_sorted_tuples(
        report("traffic_mix_trend").filter("kind = 'tcp'")
    )
    assert [row[2:] for row in (trend_rows[0], *trend_rows[6:])] == [
        (2, 4, 0.5, 0.5),
        (0, 1, 0, 0.2),
        (0, 1, 0, 0),
    ]


def test_baseline_requires_seven_values_and_alerts_above_three_sigma(spark):
    rows = [(f"{i}", value, value, None) for i, value in enumerate([1, 3] * 4)] + [
        ("8", 5, 5.001, None)
    ]
    comparison_df = compare_with_baseline(make_feature_df(spark, rows)).filter(
        "feature LIKE 'frac_ipv_' AND trace_id IN (6, 8)"
    )
    assert collect_sorted_tuples(
        comparison_df, "baseline_n", "baseline_avg", "z", "alert"
    ) == approx_rows(
        *[(6, None, None, False)] * 2, (8, 2, 3, False), (8, 2, 3.001, True)
    )


def test_feature_correlation_and_class_separation(spark):
    features_df = make_feature_df(
        spark, [("a", 0, 4, 1), ("b", 2, 0, 1), ("c", 4, None, 3), ("d", 6, None, 3)]
    )
    verdicts_df = create_small_df(
        spark, [*zip("abcdd", "xxyyy"), ("d", None)], "trace_id string, verdict string"
    )
    assert collect_sorted_tuples(
        correlate_features(features_df).filter("traces > 0")
    ) == approx_rows(
        ("frac_ipv4", "frac_ipv6", 2, None),
        ("frac_ipv4", "vol", 4, 0.8**0.5),
        ("frac_ipv6", "vol", 2, None),
    )
    assert collect_sorted_tuples(
        rank_by_separation(features_df, verdicts_df).filter("traces > 0")
    ) == approx_rows(("frac_ipv4", 4, 0.8, 2), ("frac_ipv6", 2, 0, 3), ("vol", 4, 1, 1))
    assert (
        collect_sorted_tuples(
            correlate_features(features_df.limit(0)), "traces", "correlation"
        )
        == [(0, None)] * 4950
    )
    assert (
        collect_sorted_tuples(
            rank_by_separation(features_df.limit(0), verdicts_df),
            "traces",
            "separation",
        )
        == [(0, None)] * 100
    )


def test_cell_quality_flag_consistency_and_duplicate_reports(report):
    duplicate_packet = packet(
        frame_len=10, ip_ttl="1, ,,x", tcp_flags="0x2,0x10,0x2", tcp_flags_syn="1,1"
    )
    packets = [
        duplicate_packet,
        duplicate_packet,
        packet(ip_ttl=None, tcp_flags_syn=0),
        packet(tcp_flags_syn=0),
    ]
    cell_quality_df = report("cell_quality_report", packets).filter("field = 'ip_ttl'")
    assert collect_sorted_tuples(cell_quality_df) == [
        (TRACE_ID, "ip_ttl", 4, 1, 2, 4, 3, 2, 4)
    ]
    assert collect_sorted_tuples(
        report("flag_consistency_check").filter("flag = 'syn'")
    ) == [(TRACE_ID, "syn", 4, 2, 2, 2)]
    assert collect_sorted_tuples(report("repeated_packets")) == [
        (TRACE_ID, 4, 3, 1, 2, 10)
    ]


def test_one_minute_lateness_threshold_is_exclusive(report):
    lines = [
        ("a", line_pos, to_tsv_line(packet(time_epoch=timestamp)))
        for line_pos, timestamp in enumerate([100, 100, 40, 39.5, "x", 101])
    ]
    result_df = report(
        "capture_order_check", trace_lines=[*reversed(lines), ("b", 1, "cut")]
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", 5, 2, 1, 60_500_000),
        ("b", 0, 0, 0, 0),
    ]


def test_per_trace_frequency_reports(report):
    packets = [
        packet(
            frame_len=1,
            ip_proto="47,47,6",
            tcp_flags="0x12,12,200",
            ip_src="0.0.0.1,0.0.0.2",
            ip_dst="0.0.0.3,x",
        ),
        packet(frame_len="1,1", ip_proto="017", tcp_flags="1"),
    ]
    frequencies_df = report("value_frequencies", packets).filter("field = 'ip_proto'")
    assert [row[2:] for row in collect_sorted_tuples(frequencies_df)] == [
        (6, 1, 0.25, 0.25),
        (17, 1, 0.25, 0.5),
        (47, 2, 0.5, 1),
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(report("protocol_frequencies"))
    ] == [(6, 1, 0, 1), (17, 1, 1, 1), (47, 2, 1, 2)]
    entropy_df = report("field_entropy").filter(
        "field IN ('frame_len', 'ip_len', 'ip_proto')"
    )
    expected_entropies = approx_rows(
        (3, 1, 0, None), (0, 0, None, None), (4, 3, 1.5, 1.5 / log2(3))
    )
    assert [row[2:] for row in collect_sorted_tuples(entropy_df)] == expected_entropies
    expected_flag_words = [
        (1, "fin", 1, 0.25),
        (18, "syn+ack", 2, 0.5),
        (512, "", 1, 0.25),
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(report("tcp_flag_words"))
    ] == expected_flag_words
    expected_top_values = [
        ("ip_dst", 1, 3, 1, 0.5),
        ("ip_src", 1, 2, 1, 1 / 3),
        ("ip_src", 2, 1, 1, 1 / 3),
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(report("top_ports_and_addresses"))
    ] == expected_top_values


def test_period_rollups_and_drift_between_consecutive_traces(report):
    protocols_by_trace = {FIRST: "1,3", SECOND: "3,5", NEXT_MONTH: "x"}
    packets = [
        packet(trace_id, ip_proto=protocols)
        for trace_id, protocols in protocols_by_trace.items()
    ]
    is_ip_proto = col("field") == "ip_proto"

    moments_df = (
        report("field_moments_rollup", packets)
        .filter(is_ip_proto)
        .filter("level = 'day'")
    )
    assert [row[3:] for row in collect_sorted_tuples(moments_df)] == approx_rows(
        (4, 12, 1, 5, 3, 2, 2**0.5), (0, 0, None, None, None, None, None)
    )
    percentiles_df = report("archive_percentiles").filter(
        "level = 'all' AND p BETWEEN 25 AND 90"
    )
    assert collect_sorted_tuples(percentiles_df, "p", "value") == [
        (25, 1),
        (50, 3),
        (75, 3),
        (90, 5),
    ]
    distinct_counts = dict(
        collect_sorted_tuples(
            report("distinct_counts_rollup").filter(is_ip_proto),
            "period",
            "num_distinct",
        )
    )
    assert [
        distinct_counts[period]
        for period in (FIRST, SECOND, "20230101", "202302", "all")
    ] == [2, 2, 3, 0, 3]
    drift_df = report("distribution_drift").filter(is_ip_proto)
    assert [row[2:] for row in collect_sorted_tuples(drift_df)] == approx_rows(
        (FIRST, 0.5, 0.5, 0.5), (SECOND, None, None, None)
    )


def test_text_profile_does_not_split_cells_and_breaks_ties_by_greatest_value(report):
    events = [
        (datetime(2023, 1, 1, 23, 59), event_type, None)
        for event_type in ("a,b", "a,b", "B", "B", None)
    ]
    assert collect_sorted_tuples(report("profile_text_columns", events=events)) == [
        (date(2023, 1, 1), "event_type", 4, 2, 1, "a,b", 0.5),
        (date(2023, 1, 1), "props", 0, 0, None, None, None),
    ]


def test_header_layer_alignment_and_interarrival_times(report):
    tunnelled_packet = packet(
        time_epoch=4, ip_proto="47,6", ip_ttl=",9", ip_src="0.0.0.1"
    )
    layers_df = report(
        "header_layers",
        [tunnelled_packet, packet(time_epoch=1), packet(time_epoch=1), packet()],
    )
    assert [row[2:] for row in collect_sorted_tuples(layers_df)] == [
        (2, 1, 47, None, None, 1, None),
        (2, 2, 6, None, 9, None, None),
    ]
    assert collect_sorted_tuples(report("interarrival_profile")) == [
        (
            TRACE_ID,
            2,
            0,
            3 * SECOND_US,
            1.5 * SECOND_US,
            1.5 * SECOND_US,
            [0] * 8 + [3 * SECOND_US] * 5,
        )
    ]


def test_address_churn_counts_new_retained_returning_and_churned_sources(report):
    sources_by_trace = {FIRST: (1, 2), NEXT_DAY: (2, 3), NEXT_MONTH: (1, 1)}
    churn_df = report(
        "address_churn",
        [
            make_ip_packet(0, source, 9, trace_id=trace_id)
            for trace_id in sources_by_trace
            for source in sources_by_trace[trace_id]
        ],
    )
    assert [row[1:] for row in collect_sorted_tuples(churn_df)] == [
        (2, 2, 0, 0, 0),
        (2, 1, 1, 0, 1),
        (1, 0, 0, 1, 2),
    ]


def test_host_service_subnet_and_flow_reports(report):
    other_subnet_host = 1 << 16
    packets = [
        make_tcp_packet(0, 1, 2, size=10),
        make_tcp_packet(2, 1, 2, size=20),
        make_tcp_packet(0, 2, 1, (80, 4000), size=30),
    ]
    packets += [make_tcp_packet(0, 2, other_subnet_host, (80, 4001), size=40)]

    assert [
        row[1:] for row in collect_sorted_tuples(report("host_profiles", packets))
    ] == [
        (1, 2, 30, 1, 1, 80, 1, 30, 1, 2),
        (2, 2, 70, 2, 2, 4001, 2, 30, 1, 1),
        (other_subnet_host, 0, 0, 0, 0, None, 1, 40, 1, 3),
    ]
    assert collect_sorted_tuples(report("service_profiles")) == [
        (TRACE_ID[:6], 6, 80, 4, 100, 1, 3, 1, 20)
    ]
    expected_matrix = [("0.0.0.0/16", 3, 60, 2, 0.6), ("0.1.0.0/16", 1, 40, 1, 0.4)]
    assert [
        row[2:] for row in collect_sorted_tuples(report("subnet_traffic_matrix"))
    ] == expected_matrix
    expected_flow_sizes = approx_rows(
        (1, 2, 2, 70, 0, 2 / 3, 0.7), (2, 1, 2, 30, 2 * SECOND_US, 1 / 3, 0.3)
    )
    assert [
        row[1:] for row in collect_sorted_tuples(report("flow_size_distribution"))
    ] == expected_flow_sizes


def test_five_percent_heavy_hitter_threshold_is_inclusive(report):
    counts_by_source = {1: 52, 257: 3, 258: 2, 259: 1, 513: 2}
    packets = [
        make_ip_packet(0, source, 9)
        for source, count in counts_by_source.items()
        for _ in range(count)
    ]
    heavy_hitters_df = report("heavy_source_prefixes", packets)
    assert [row[1:] for row in collect_sorted_tuples(heavy_hitters_df)] == [
        (24, 256, 6, 3, 180),
        (32, 1, 52, 52, 3120),
        (32, 257, 3, 3, 180),
    ]
    expected_patterns = [("*|*|9|*|1", 60), ("1|*|9|*|1", 52), ("257|*|9|*|1", 3)]
    assert (
        collect_sorted_tuples(report("frequent_header_patterns"), "pattern", "packets")
        == expected_patterns
    )


def test_handshake_rtt_is_measured_from_last_syn_before_syn_ack(report):
    syn_packets = [
        make_tcp_packet(second, 1, 2, flags=SYN) for second in (1, 1, 3, 9)
    ] + [make_tcp_packet(1, 1, 3, flags=SYN)]
    syn_ack_packets = [
        make_tcp_packet(second, 2, 1, (80, 4000), SYN | ACK) for second in (0, 3.5, 4)
    ]
    handshakes_df = report("tcp_handshake_times", syn_packets + syn_ack_packets)
    assert collect_sorted_tuples(
        handshakes_df, "destination", "attempts", "rtt_us"
    ) == [(2, 2, 500_000), (3, 1, None)]


def test_entropy_alert_requires_deviation_above_one_and_a_half_bits(report):
    sources_by_minute = [(1,), (1, 1), (1, 1, 2, 3), (1, 2, 3)]
    packets = [
        make_ip_packet(60 * minute, source, 9)
        for minute, sources in enumerate(sources_by_minute)
        for source in sources
    ]
    alerts_df = report("minute_entropy_alerts", packets).filter("property = 'source'")
    expected = approx_rows(
        (0, 0, False), (0, 0, False), (1.5, 0, False), (log2(3), 0, True)
    )
    assert [row[4:] for row in collect_sorted_tuples(alerts_df)] == expected


def test_detectors_fire_at_thresholds_and_are_evaluated_against_labels(report):
    packets = []
    for case_index, (attack_count, answered_count, benign_count) in enumerate(
        [(15, 15, 0), (14, 0, 0), (16, 17, 4), (16, 17, 5)]
    ):
        scanner, syn_target, ping_target, reflection_target = (
            base + case_index for base in (10, 20, 30, 40)
        )
        packets += [
            make_tcp_packet(0, scanner, 1, (4000, port), SYN)
            for port in range(attack_count + answered_count)
        ]
        packets += [
            make_tcp_packet(0, 1, scanner, (port, 4000), SYN | ACK)
            for port in range(answered_count)
        ]
        for peer in range(100, 100 + attack_count):
            packets += [
                make_tcp_packet(5, peer, syn_target, flags=SYN),
                make_ip_packet(5, 100 + peer % 2, ping_target),
            ]
            packets += [make_udp_packet(5, peer, reflection_target, (123, 9))]
        for peer in range(100, 100 + benign_count):
            packets += [
                make_tcp_packet(5, peer, syn_target),
                make_tcp_packet(5, peer, ping_target),
                make_udp_packet(5, reflection_target, peer, (9, 123)),
            ]

    assert [
        row[1:] for row in collect_sorted_tuples(report("scan_sources", packets))
    ] == [(10, 30, 15, 1, 15, "port_scan")]
    assert [row[2:] for row in collect_sorted_tuples(report("syn_flood_targets"))] == [
        (20, 15, 15, 15, 80),
        (22, 20, 16, 16, 80),
    ]
    expected_ping_floods = [(30, 15, 15, 900, 2, 100), (32, 20, 16, 960, 2, 101)]
    assert [
        row[2:] for row in collect_sorted_tuples(report("ping_flood_targets"))
    ] == expected_ping_floods
    assert [
        row[1:6] for row in collect_sorted_tuples(report("udp_reflection_victims"))
    ] == [(40, "ntp", 15, 15, 900)]

    target_intervals = [
        (20, START_EPOCH_SEC + 5, START_EPOCH_SEC + 5),
        (20, None, None),
        (21, None, START_EPOCH_SEC + 5),
        (22, START_EPOCH_SEC + 6, None),
    ]
    labels = [
        (label_id, TRACE_ID, None, None, host(target), None, *bounds, "syn_flood")
        for label_id, (target, *bounds) in enumerate(target_intervals)
    ]
    scores = collect_sorted_tuples(report("evaluate_detectors", anomaly_labels=labels))
    assert len(scores) == 15
    assert [row[2:] for row in scores if row[1] == "syn_flood"] == [
        *[(2, 0, 3, 0, 0, 0), (1, 0, 3, 0, 0, 0)],
        (2, 1, 3, 2, 0.5, 2 / 3),
    ]


def test_flags_packets_more_than_three_hops_from_modal_hop_count(report):
    packets = [
        make_ip_packet(0, 1, 2, ip_ttl=ttl) for ttl in (54, 118, 57, 58, 64, 256, "x")
    ]
    assert collect_sorted_tuples(report("source_hop_counts", packets)) == [
        (TRACE_ID, 1, 10, 0, 10, 5, 2)
    ]
