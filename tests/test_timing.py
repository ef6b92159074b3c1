"""Tests for peak detection and burstiness estimation on synthetic arrivals with known results."""

import numpy as np
import pytest

from tests.builders import (
    START_EPOCH_SEC,
    packet,
    make_packet_df,
    collect_sorted_tuples,
)
from tracemill.plans.traffic.timing import estimate_hurst, find_peaks


def test_peak_windows_are_half_open_and_ties_resolve_to_earliest(spark):
    arrivals = [
        ("0", 5),
        ("0", 5),
        ("0.999999", 1),
        ("1", 10),
        ("9.999999", "junk"),
        ("10", 3),
    ]
    packets_df = make_packet_df(
        spark,
        [packet(time_epoch=timestamp, frame_len=size) for timestamp, size in arrivals],
    )
    assert collect_sorted_tuples(
        find_peaks(packets_df), "span_sec", "start_us", "packets", "bytes"
    ) == [(1, 0, 3, 11), (10, 0, 5, 21)]


def test_hurst_is_half_for_independent_arrivals_and_higher_for_clustered(spark):
    rng = np.random.default_rng(12)
    transfers = zip(rng.uniform(0, 900, 2000), 0.2 * (1 + rng.pareto(1.2, 2000)))
    offsets_by_trace = {
        "clustered": np.concatenate(
            [
                np.arange(start, min(start + duration, 900), 0.05)
                for start, duration in transfers
            ]
        ),
        "independent": [*rng.uniform(0, 900, 10_000), -START_EPOCH_SEC],
        "untimed": [float("nan")],
    }
    packets = [
        packet(trace_id, time_epoch=f"{START_EPOCH_SEC + s:.6f}")
        for trace_id in offsets_by_trace
        for s in offsets_by_trace[trace_id]
    ]
    # Transfer durations with a tail index of 1.2 give aggregate traffic a Hurst exponent of (3 - 1.2) / 2.
    assert collect_sorted_tuples(
        estimate_hurst(make_packet_df(spark, packets)), "trace_id", "hurst"
    ) == [
        ("clustered", pytest.approx(0.9, abs=0.12)),
        ("independent", pytest.approx(0.5, abs=0.12)),
    ]


@pytest.mark.parametrize("packets", [10_000, 300_000, 10_000_000])
def test_hurst_for_independent_arrivals_is_robust_to_rate_and_timestamp_outliers(
    spark, packets
):
    arrivals_df = spark.range(packets).selectExpr(
        f"{START_EPOCH_SEC}L * 1000000 + pmod(xxhash64(id), 900000000) AS time_us"
    )
    outliers_df = spark.createDataFrame(
        [(5,), ((START_EPOCH_SEC + 1200) * 10**6,)], "time_us long"
    )
    (estimate,) = estimate_hurst(
        arrivals_df.union(outliers_df).selectExpr("'t' AS trace_id", "time_us")
    ).collect()
    assert estimate.hurst == pytest.approx(0.5, abs=0.1)
    assert (estimate.fine_dispersion, estimate.coarse_dispersion) == (
        pytest.approx(1, abs=0.1),
        pytest.approx(1, abs=0.7),
    )


def test_peaks_match_brute_force_search(spark):
    rng = np.random.default_rng(13)
    times_us = np.concatenate(
        [
            rng.integers(0, 10_000, 1500) * 10_000,
            rng.integers(39_500_000, 41_000_000, 1500),
        ]
    )
    sizes = rng.integers(0, 3, len(times_us))
    expected = []
    for span_sec in (1, 10):
        in_window = (times_us >= times_us[:, None]) & (
            times_us < times_us[:, None] + span_sec * 10**6
        )
        peak_index = np.lexsort((times_us, -(in_window @ sizes)))[0]
        expected.append(
            (
                span_sec,
                times_us[peak_index],
                in_window[peak_index].sum(),
                in_window[peak_index] @ sizes,
            )
        )
    packets = [
        packet(time_epoch=f"{time_us / 1e6:.6f}", frame_len=size)
        for time_us, size in zip(times_us, sizes)
    ]
    assert (
        collect_sorted_tuples(
            find_peaks(make_packet_df(spark, packets)),
            "span_sec",
            "start_us",
            "packets",
            "bytes",
        )
        == expected
    )
