"""Tests for the feature definitions, using traces small enough to verify by hand."""

import math

import pytest

from tests.builders import packet, make_packet_df
from tracemill.plans.features.vector import compute_feature_vectors
from tracemill.schema import FEATURE_SCHEMA, PACKET_FIELDS, PERCENTS

ADDRESSES = ["10.0.0.1", "010.0.0.1", "10.0.0.2", "::1", "", None]
TRACES = {
    "hundred": [{"ip_len": n} for n in range(1, 101)],
    "huge": [{"tcp_winsize": 10**12 + offset} for offset in (1, 2, 3)],
    "tie": [{"tcp_dstport": port} for port in ("80", "080", "443,443", "22", "junk")],
    "constant": [{"ip_ttl": "0.1", "udp_dstport": "3e9", "udp_srcport": "53.9"}] * 3,
    "addresses": [{"ip_src": address, "ip_dst": address} for address in ADDRESSES],
    "nested": [
        {
            "frame_len": 100,
            "ip_proto": "47,6",
            "ip_version": "4,4",
            "tcp_flags_syn": 1,
            "tcp_flags": "0x0002",
        },
        {
            "frame_len": "60,40",
            "ip_proto": 6,
            "ip_version": 6,
            "tcp_flags_syn": "True",
            "tcp_flags": "10",
        },
        {"frame_len": 50, "ip_proto": "1,17"},
    ],
    "nulls": [dict.fromkeys(PACKET_FIELDS)],
}


@pytest.fixture(scope="module")
def vectors(spark):
    packets = [
        packet(trace_id, **fields)
        for trace_id, rows in TRACES.items()
        for fields in rows
    ]
    return {
        row.trace_id: row
        for row in compute_feature_vectors(make_packet_df(spark, packets)).collect()
    }


def test_vector_has_117_features_in_schema_order(vectors):
    assert len(FEATURE_SCHEMA) == 117
    assert list(vectors["nulls"].asDict()) == ["trace_id", *FEATURE_SCHEMA.names]


def test_percentiles_are_not_interpolated(vectors):
    assert vectors["hundred"].percentiles_ip_len == list(PERCENTS)
    assert vectors["nested"].percentiles_tcp_flags == [2] * 8 + [16] * 5


def test_population_variance_and_stddev_are_numerically_stable(vectors):
    assert vectors["huge"].var_tcp_winsize == pytest.approx(2 / 3)
    assert vectors["huge"].stdev_tcp_winsize == pytest.approx(math.sqrt(2 / 3))
    assert (vectors["constant"].avg_ip_ttl, vectors["constant"].var_ip_ttl) == (0.1, 0)


def test_entropy_is_normalized_and_null_for_single_distinct_value(vectors):
    entropy_bits = -sum(p * math.log2(p) for p in (0.4, 0.4, 0.2))
    assert vectors["tie"].entropy_tcp_dstport == pytest.approx(
        entropy_bits / math.log2(3)
    )
    assert vectors["hundred"].entropy_ip_len == pytest.approx(1)
    assert vectors["constant"].entropy_ip_ttl is None


def test_mode_breaks_ties_by_largest_value(vectors):
    row = vectors["tie"]
    assert (
        row.num_tcp_dstport,
        row.most_used_tcp_dstport,
        row.frac_most_used_tcp_dstport,
    ) == (3, 443, 0.4)


def test_ports_are_truncated_to_integers_and_null_on_overflow(vectors):
    assert (
        vectors["constant"].most_used_udp_srcport,
        vectors["constant"].most_used_udp_dstport,
    ) == (53, None)


def test_addresses_are_counted_as_strings_and_only_source_fraction_includes_empty_values(
    vectors,
):
    row = vectors["addresses"]
    assert (row.num_ip_src, row.most_used_ip_src, row.frac_most_used_ip_src) == (
        5,
        0x0A000001,
        2 / 5,
    )
    assert (row.num_ip_dst, row.most_used_ip_dst, row.frac_most_used_ip_dst) == (
        5,
        0x0A000001,
        2 / 4,
    )


def test_nested_headers_are_counted_but_packet_count_requires_scalar_length(vectors):
    row = vectors["nested"]
    assert (row.vol, row.num_pkts, row.num_tcp_pkts, row.num_gre_pkts) == (250, 2, 2, 1)
    assert (row.frac_tcp_pkts, row.frac_udp_pkts, row.frac_tcp_flags_syn) == (
        1,
        0.5,
        0.5,
    )
    assert (row.frac_ipv4, row.frac_ipv6) == (0.5, 0.25)


def test_all_null_trace_has_zero_counts_and_null_statistics(vectors):
    for name in FEATURE_SCHEMA.names:
        assert vectors["nulls"][name] == (
            0 if name.startswith(("vol", "num_")) else None
        ), name
