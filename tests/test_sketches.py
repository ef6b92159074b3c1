"""Tests that compare estimates with exact results, using enough synthetic addresses to exceed each sketch's capacity."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import host, collect_sorted_tuples
from tracemill.plans.sketches.address_counts import (
    approx_address_entropy,
    approx_heavy_hitters,
)
from tracemill.plans.sketches.address_sets import (
    approx_day_overlap,
    approx_distinct_addresses,
)
from tracemill.plans.sketches.percentiles import approx_field_percentiles
from tracemill.plans.sketches.sampling import sampled_volume_estimates
from tracemill.schema import PACKET_SCHEMA, PERCENTS
from tracemill.sources.tables import read_packets

SIZES = {
    "202301010000": 160_000,
    "202301011200": 5000,
    "202301020000": 120_000,
    "202302010000": 300,
    "202302020000": 1,
}
EDGE_CASE_TRACE_ID = "202303010000"
ADDRESS_COLUMNS = {"source": "ip_src", "destination": "ip_dst"}


@pytest.fixture(scope="module")
def truth():
    """Return valid ground-truth packets, with half the addresses Zipf-distributed and half uniform (nearly unique)."""
    rng = np.random.default_rng(10)
    n = sum(SIZES.values())
    columns = {
        "trace_id": np.repeat(list(SIZES), list(SIZES.values())),
        "length": rng.integers(0, 10**6, n),
    }
    for side in ADDRESS_COLUMNS:
        columns[side] = np.where(
            rng.random(n) < 0.5, rng.zipf(1.3, n) % 10**6, rng.integers(0, 200_000, n)
        )
    packets = pd.DataFrame(columns)
    return packets.assign(
        trace=packets.trace_id,
        day=packets.trace_id.str[:8],
        month=packets.trace_id.str[:6],
        all="all",
    )


@pytest.fixture(scope="module")
def folder(truth, tmp_path_factory):
    addresses = {
        field: truth[side].map(host) for side, field in ADDRESS_COLUMNS.items()
    }
    valid_packets = pd.DataFrame(
        {"trace_id": truth.trace_id, "frame_len": truth.length.astype(str), **addresses}
    )
    edge_case_packets = pd.DataFrame(
        {
            "trace_id": EDGE_CASE_TRACE_ID,
            "ip_src": ["", "::1,x", "x", None],
            "tcp_flags": "0x10,zz,",
        }
    )
    data_dir = tmp_path_factory.mktemp("sketches")
    pq.write_table(
        pa.Table.from_pandas(pd.concat([valid_packets, edge_case_packets])),
        data_dir / "packets.parquet",
        row_group_size=30_000,
    )
    return str(data_dir)


def test_percentile_rank_error_is_within_tolerance(spark, truth, folder):
    sorted_values = {
        (trace_id, "frame_len"): np.sort(packets.length)
        for trace_id, packets in truth.groupby("trace_id")
    }
    sorted_values[EDGE_CASE_TRACE_ID, "tcp_flags"] = np.full(4, 16)
    estimates = collect_sorted_tuples(approx_field_percentiles(spark, folder))
    assert [row[:4] for row in estimates] == [
        (*key, p, len(sorted_values[key])) for key in sorted_values for p in PERCENTS
    ]
    for trace_id, field, p, n, value in estimates:
        ranks = np.flatnonzero(sorted_values[trace_id, field] == value) + 1
        assert np.abs(ranks - np.ceil(p * n / 100)).min() <= n / 1000 + 1


def test_distinct_address_estimates_are_accurate_with_bounded_sketch_size(
    spark, truth, folder, tmp_path
):
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            approx_distinct_addresses(spark, folder, f"{tmp_path}/kept")
        )
    }
    for level in ("trace", "day", "month", "all"):
        for side, field in ADDRESS_COLUMNS.items():
            for period, exact in truth.groupby(level)[side].nunique().items():
                assert estimates[level, period, field] == pytest.approx(
                    exact, rel=0.05, abs=2
                )
    assert (
        estimates["trace", EDGE_CASE_TRACE_ID, "ip_src"],
        estimates["month", EDGE_CASE_TRACE_ID[:6], "ip_dst"],
    ) == (3, 0)
    sketches = spark.read.parquet(f"{tmp_path}/kept")
    assert sketches.where("length(ip_src) > 17000 OR length(ip_dst) > 17000").isEmpty()


def test_heavy_hitters_include_all_frequent_and_exclude_rare_addresses(
    spark, truth, folder
):
    estimates = (
        approx_heavy_hitters(spark, folder).toPandas().groupby(["trace_month", "side"])
    )
    assert set(estimates.groups) == {
        (month, side) for month in set(truth.month) for side in ADDRESS_COLUMNS
    }
    for (month, side), heavy_hitters in estimates:
        exact = truth[truth.month == month][side].value_counts()
        total = exact.sum()
        assert (
            set(exact[exact >= total / 100].index)
            <= set(heavy_hitters.address)
            <= set(exact[exact >= total / 200].index)
        )
        assert (heavy_hitters.total == total).all()
        assert (
            np.abs(
                heavy_hitters.estimate - exact[heavy_hitters.address].to_numpy()
            ).max()
            <= total / 200
        )


def test_entropy_estimate_is_within_tolerance(spark, truth, folder):
    expected = []
    for day, packets in truth.groupby("day"):
        for side in sorted(ADDRESS_COLUMNS):
            probabilities = packets[side].value_counts(normalize=True)
            expected.append(
                (
                    day,
                    side,
                    len(packets),
                    pytest.approx(
                        -(probabilities * np.log2(probabilities)).sum(), abs=0.25
                    ),
                )
            )
    assert collect_sorted_tuples(approx_address_entropy(spark, folder)) == expected


def test_jaccard_similarity_between_days_is_within_tolerance(spark, truth, folder):
    expected = [
        (
            day_a,
            day_b,
            pytest.approx(len(a & b) / len(a | b), abs=0.01),
            pytest.approx(len(a | b), rel=0.1),
        )
        for (day_a, a), (day_b, b) in combinations(
            truth.groupby("day").source.agg(set).items(), 2
        )
    ]
    assert collect_sorted_tuples(approx_day_overlap(spark, folder)) == expected


def test_sample_is_subset_of_input_and_estimates_volume(spark, truth, folder, tmp_path):
    estimates = {
        row.trace_id: row
        for row in sampled_volume_estimates(spark, folder, f"{tmp_path}/kept").collect()
    }
    sample = spark.read.parquet(f"{tmp_path}/kept")
    assert sample.schema == PACKET_SCHEMA
    assert sample.exceptAll(read_packets(spark, folder)).isEmpty()
    assert sum(row.est_packets for row in estimates.values()) == 10 * sample.count()
    assert (
        estimates[EDGE_CASE_TRACE_ID].packets,
        estimates[EDGE_CASE_TRACE_ID].est_bytes,
    ) == (4, 0)
    for trace_id, packets in truth.groupby("trace_id"):
        row = estimates[trace_id]
        assert (row.packets, row.bytes) == (len(packets), packets.length.sum())
        assert abs(row.est_packets - row.packets) <= 20 * np.sqrt(len(packets))
        assert abs(row.est_bytes - row.bytes) <= 20 * np.linalg.norm(packets.length)
