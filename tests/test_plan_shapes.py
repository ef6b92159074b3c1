"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from tests.builders import packet, make_packet_df, get_query_plan
from tracemill.plans.detection.signatures import scan_sources
from tracemill.plans.distributions.frequencies import (
    tcp_flag_words,
    top_ports_and_addresses,
    value_frequencies,
)
from tracemill.plans.features.extraction import trace_feature_vectors
from tracemill.plans.features.vector import profile_addresses
from tracemill.sources.tables import read_packets


@pytest.mark.parametrize(
    ("report", "scans"),
    [(trace_feature_vectors, 3), (value_frequencies, 1), (top_ports_and_addresses, 1)],
)
def test_plan_branches_reuse_scans(spark, sample_dir, report, scans):
    result = report(spark, sample_dir)
    result.collect()
    assert (
        get_query_plan(result).partition("== Initial Plan ==")[0].count("Scan parquet")
        == scans
    )


def test_scan_prunes_unused_columns(spark, sample_dir):
    schemas = re.findall(
        r"ReadSchema: (.*)", get_query_plan(tcp_flag_words(spark, sample_dir))
    )
    assert set(schemas) == {"struct<trace_id:string,tcp_flags:string>"}


def test_address_profiling_uses_no_window_operator(spark, sample_dir):
    assert "Window" not in get_query_plan(
        profile_addresses(read_packets(spark, sample_dir), ["trace_id"])
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(top_ports_and_addresses(spark, sample_dir)),
    )


def test_flag_filter_precedes_address_parsing(spark, sample_dir):
    plan = get_query_plan(scan_sources(spark, sample_dir))
    assert (
        re.search(r"Condition : .*flags#\d+L & 18", plan).start()
        < re.search(r"RLIKE\(source#", plan).start()
    )


def test_trace_read_lists_only_its_own_partition(spark, warehouse):
    warehouse.packets.replace(make_packet_df(spark, [packet("a"), packet("b")]))
    assert [
        path.split("/")[-2] for path in warehouse.packets.traces(["b"]).inputFiles()
    ] == ["trace_id=b"]
