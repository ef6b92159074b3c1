"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    SYN,
    host,
    make_ip_packet,
    packet,
    make_packet_df,
    make_tcp_packet,
    collect_sorted_tuples,
)
from tracemill.functions.tokens import address
from tracemill.plans.features.vector import compute_feature_vectors
from tracemill.plans.learning.flows import (
    classify_flows,
    build_flow_features,
    score_holdout_flows,
)
from tracemill.plans.learning.forecast import (
    forecast_minute_packets,
    forecast_holdout_traces,
)
from tracemill.plans.learning.hosts import (
    BEHAVIOUR_FEATURES,
    cluster_hosts,
    cluster_senders,
)
from tracemill.plans.learning.traces import classify_traces, cross_validate_verdicts
from tracemill.sources.tables import read_packets, read_table

LABEL_SCHEMA = (
    "label_id long, trace_id string, src_ip string, src_port int, dst_ip string, dst_port int, "
    "start_sec long, end_sec long, attack string"
)


def test_trace_classifier_meets_cross_validation_accuracy_threshold(
    spark, data_root, tmp_path
):
    traces = (
        classify_traces(spark, f"{data_root}/sf0.1", str(tmp_path))
        .toPandas()
        .sort_values("trace_id")
    )
    labelled = traces.dropna(subset="verdict")
    assert (labelled.predicted == labelled.verdict).mean() >= 0.7
    assert traces.fold.tolist() == [i % 3 for i in range(len(traces))]
    assert spark.read.parquet(f"{tmp_path}/confusion").agg(F.sum("count")).first()[
        0
    ] == len(traces)


def test_cross_validation_does_not_leak_test_fold_labels(spark, tmp_path):
    vectors = compute_feature_vectors(
        make_packet_df(
            spark,
            [
                packet("a"),
                make_tcp_packet(0, 1, 2, trace_id="b"),
                packet("c"),
                packet("d"),
            ],
        )
    )
    verdicts = [
        ("a", "scan"),
        ("a", None),
        ("b", "normal"),
        ("b", "flood"),
        ("unknown", "normal"),
    ]
    predictions = cross_validate_verdicts(
        vectors, spark.createDataFrame(verdicts, ["trace_id", "verdict"]), str(tmp_path)
    )
    assert collect_sorted_tuples(predictions) == [
        ("a", 0, "scan", None),
        ("b", 1, None, "scan"),
        ("c", 2, None, "scan"),
        ("d", 0, None, None),
    ]


def test_flow_classifier_meets_holdout_auc_and_f1_thresholds(
    spark, data_root, tmp_path
):
    flows = classify_flows(spark, f"{data_root}/sf0.1", str(tmp_path)).toPandas()
    attack_count = flows.is_attack.sum()
    roc_auc = (flows.score.rank()[flows.is_attack].mean() - (attack_count + 1) / 2) / (
        len(flows) - attack_count
    )
    f1 = (
        2
        * (flows.is_attack & flows.predicted).sum()
        / (attack_count + flows.predicted.sum())
    )
    assert roc_auc >= 0.9 and f1 >= 0.7
    assert flows.score.between(0, 1).all()
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert (metrics.roc_area, metrics.f1) == pytest.approx((roc_auc, f1), abs=0.005)


def test_flow_scoring_does_not_leak_holdout_labels(spark, tmp_path):
    packet_templates = [
        make_tcp_packet(0, 1, 2, flags=SYN),
        make_tcp_packet(500, 1, 2),
        make_ip_packet(0, 3, 2, time_epoch=None),
        packet(ip_src="::1"),
    ]
    packets = make_packet_df(
        spark,
        [
            {**row, "trace_id": trace_id}
            for trace_id in "abc"
            for row in packet_templates
        ],
    )
    labels = spark.createDataFrame(
        [{"label_id": 1, "trace_id": "c", "src_ip": host(1)}], LABEL_SCHEMA
    )
    assert collect_sorted_tuples(
        score_holdout_flows(packets, labels, str(tmp_path))
    ) == [
        ("c", 1, 2, 6, 4000, 80, 2, True, 0, False),
        ("c", 3, 2, 1, 0, 0, 1, False, 0, False),
    ]


def test_flow_features_are_unchanged_when_lookups_exceed_broadcast_limit(
    spark, odd_dir, request
):
    def collect_flow_features():
        return collect_sorted_tuples(
            build_flow_features(
                read_packets(spark, odd_dir),
                read_table(spark, odd_dir, "anomaly_labels"),
            )
        )

    expected = collect_flow_features()
    request.getfixturevalue("small_limits")
    assert collect_flow_features() == expected


def test_forecast_outperforms_previous_minute_baseline(spark, data_root, tmp_path):
    forecasts = forecast_minute_packets(
        spark, f"{data_root}/sf0.01", str(tmp_path)
    ).toPandas()
    log_counts = np.log1p(forecasts[["packets", "forecast", "previous_packets"]])
    errors = [
        ((log_counts[column] - log_counts.packets) ** 2).mean()
        for column in ("forecast", "previous_packets")
    ]
    assert errors[0] < errors[1]
    assert list(spark.read.parquet(f"{tmp_path}/errors").first()) == pytest.approx(
        errors
    )
    assert Path(tmp_path, "model").is_dir()


def test_forecast_uses_only_earlier_minutes(spark, tmp_path):
    def collect_forecasts(holdout_counts):
        counts = {"a": [5, 9, 4, 8, 3, 9], "b": [2, 7, 2, 6, 1], "c": holdout_counts}
        packets = [
            make_ip_packet(60 * m, 1, 2, trace_id=t)
            for t in counts
            for m, n in enumerate(counts[t])
            for _ in range(n)
        ]
        result = forecast_holdout_traces(
            make_packet_df(spark, [*packets, packet("c")]),
            f"{tmp_path}/{sum(holdout_counts)}",
        )
        return collect_sorted_tuples(result, "previous_packets", "forecast")

    assert (
        collect_forecasts([3, 4, 5, 6])
        == [pytest.approx(row) for row in collect_forecasts([3, 4, 5, 90, 0, 7, 7, 7])]
        != []
    )


def test_six_clusters_explain_most_host_feature_variance(spark, data_root, tmp_path):
    hosts = cluster_hosts(
        spark, f"{data_root}/sf0.01", f"{tmp_path}/centres"
    ).toPandas()
    points = np.log1p(hosts[list(BEHAVIOUR_FEATURES)])
    centroids = points.groupby(hosts.cluster).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert set(hosts.cluster) == set(range(6))
    assert (squared_distances.argmin(axis=1) == hosts.cluster).mean() >= 0.95
    assert squared_distances[hosts.index, hosts.cluster].sum() <= 0.2 * points.var(
        ddof=0
    ).sum() * len(points)
    assert np.allclose(
        [
            row[2:]
            for row in collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/centres"))
        ],
        centroids,
    )


@pytest.mark.parametrize("senders", [0, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, senders
):
    packets_by_sender = [
        [
            make_tcp_packet(0, s, 8, flags=SYN),
            make_tcp_packet(0, s, 9),
            make_ip_packet(0, s, 9, ip_dst="x", frame_len=""),
        ]
        for s in range(senders)
    ]
    hosts = cluster_senders(
        make_packet_df(spark, sum(packets_by_sender, [packet()])), f"{tmp_path}/centres"
    )
    assert collect_sorted_tuples(hosts) == [
        (source, 3, 120, 2, 1, 1, 0) for source in range(senders)
    ]
