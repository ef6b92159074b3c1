"""Tests that streaming results are independent of packet arrival order and job restarts."""

import os
import re
from collections import Counter
from dataclasses import replace
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.builders import (
    TRUNCATED_GZIP,
    START_EPOCH_SEC,
    SYN,
    TRACE_ID,
    Stopped,
    FailingLedger,
    list_parquet_files,
    write_text_files,
    make_ip_packet,
    to_tsv_line,
    packet,
    make_packet_df,
    make_packet_table,
    get_query_plan,
    make_tcp_packet,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tracemill.catalog import LIVE_TABLES
from tracemill.functions.aggregates import sum_columns
from tracemill.operators import skew
from tracemill.plans.detection.minutes import SIGNALS, minute_counts, minute_signals
from tracemill.plans.ingest.loading import build_load_audit
from tracemill.sources import tables
from tracemill.sources.tables import Table
from tracemill.streaming import anomaly_scores, live_tables, traffic
from tracemill.streaming.deduplication import store_distinct_packets
from tracemill.streaming.feeds import stream_packets
from tracemill.streaming.live_tables import TraceSummary
from tracemill.streaming.trace_files import watch_and_extract, watch_and_load


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes any new packets, runs a job until caught up and returns its output."""
    input_dir, file_ids = tmp_path / "feed", count()
    input_dir.mkdir()

    def run_job(job, packets=()):
        if packets:
            pq.write_table(
                make_packet_table(packets), input_dir / f"{next(file_ids)}.parquet"
            )
        live_table = job(stream_packets(spark, str(input_dir)), str(tmp_path / "job"))
        live_table.query.awaitTermination()
        return live_table.table.read()

    return run_job


def test_late_packets_update_existing_windows(feed):
    feed(
        traffic.track_window_traffic,
        [
            packet(time_epoch=25, frame_len=10),
            make_tcp_packet(0, 1, 2, flags=SYN),
            packet(),
        ],
    )
    windows_df = feed(
        traffic.track_window_traffic, [packet(time_epoch=19.999999, frame_len=1)]
    )
    assert collect_sorted_tuples(
        windows_df, "window_sec", "packets", "bytes", "opening"
    ) == [
        *[(-40, 1, 1, 0), (-20, 2, 11, 0), (0, 2, 11, 0), (20, 1, 10, 0)],
        *[(START_EPOCH_SEC + offset, 1, 60, 1) for offset in (-40, -20, 0)],
    ]


def test_batch_updates_profiles_only_for_affected_traces(feed, tmp_path):
    feed(
        traffic.track_field_profiles, [packet(ip_ttl="1,1"), packet("other", ip_ttl=9)]
    )
    other_trace_files = list_parquet_files(f"{tmp_path}/job/result/trace_id=other")
    profiles_df = feed(traffic.track_field_profiles, [packet(ip_ttl="5,05,junk")])
    assert collect_sorted_tuples(profiles_df) == [
        (TRACE_ID, "ip_ttl", 4, 2, 1, 5, 3, 4, 1, 5),
        ("other", "ip_ttl", 1, 1, 9, 9, 9, 0, None, 9),
    ]
    assert (
        list_parquet_files(f"{tmp_path}/job/result/trace_id=other") == other_trace_files
    )


def test_deduplicates_across_restarts_and_distinguishes_null_from_empty(feed):
    tcp_packet = make_tcp_packet(0, 1, 2)
    empty_packet = packet()
    null_packet = packet(ip_src=None)
    feed(store_distinct_packets, [tcp_packet, tcp_packet, null_packet])
    deduplicated_df = feed(
        store_distinct_packets, [tcp_packet, null_packet, empty_packet, empty_packet]
    )
    assert_same_rows(
        deduplicated_df.toArrow().to_pylist(), [tcp_packet, empty_packet, null_packet]
    )


@pytest.fixture(params=[skew.MOST_BROADCAST_ROWS, 0], ids=["few_copies", "many_copies"])
def either_comparison(request, monkeypatch):
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", request.param)


def test_deduplication_does_not_shuffle_or_sort_individual_packet_columns(
    feed, either_comparison, monkeypatch
):
    original_replace, plans = Table.replace, []

    def capture_plan_and_write(table, df, **options):
        plans.append(get_query_plan(df))
        original_replace(table, df, **options)

    monkeypatch.setattr(Table, "replace", capture_plan_and_write)
    assert (
        feed(
            store_distinct_packets,
            [make_tcp_packet(second, 1, 2) for second in (0, 1, 1)],
        ).count()
        == 2
    )
    shuffle_and_sort_inputs = re.findall(r"\) (?:Exchange|Sort)\nInput (.*)", plans[0])
    assert shuffle_and_sort_inputs and not any(
        "ip_src" in columns for columns in shuffle_and_sort_inputs
    )


def test_deduplication_preserves_distinct_rows_with_same_concatenation(
    feed, either_comparison, tmp_path
):
    # The invalid UTF-8 values are synthetic test data.
    address_pairs = [
        (b"a\tb", b"c"),
        (b"a", b"b\tc"),
        (None, b"a"),
        (b"a", None),
        (b"a", b""),
        (b"\xff", b""),
        (b"\xfe", b""),
    ]
    for batch_id, batch_pairs in enumerate([address_pairs[::2] * 2, address_pairs * 2]):
        table = make_packet_table([packet()] * len(batch_pairs)).drop_columns(
            ["ip_src", "ip_dst"]
        )
        for column_name, values in zip(["ip_src", "ip_dst"], zip(*batch_pairs)):
            table = table.append_column(
                column_name, pa.array(values, pa.binary()).view(pa.string())
            )
        pq.write_table(table, tmp_path / "feed" / f"{batch_id}.parquet")
        deduplicated_df = feed(store_distinct_packets)
    assert Counter(
        collect_sorted_tuples(
            deduplicated_df.selectExpr("binary(ip_src)", "binary(ip_dst)")
        )
    ) == Counter(address_pairs)


def test_late_packet_merges_adjacent_sessions(feed):
    def collect_session_stats(sessions_df):
        return collect_sorted_tuples(
            sessions_df.selectExpr(
                "(last_us - first_us) / 1e6", "packets", "packets_from_a"
            )
        )

    assert collect_session_stats(
        feed(
            traffic.track_sessions,
            [
                make_ip_packet(0, 1, 2),
                make_ip_packet(60, 2, 1),
                make_ip_packet(90.5, 2, 1),
            ],
        )
    ) == [
        *[(0, 1, 0)] * 2,
        (0, 1, 1),
    ]
    assert collect_session_stats(
        feed(traffic.track_sessions, [make_ip_packet(30, 1, 2)])
    ) == [(0, 1, 0), (60, 3, 2)]


def test_large_session_batch_avoids_broadcasts_and_joins(
    feed, small_limits, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args)

    initial_packets = [
        make_ip_packet(second, 1, peer) for second in (0, 60) for peer in range(2, 22)
    ]
    feed(
        traffic.track_sessions,
        [*initial_packets, make_ip_packet(0, 1, 99, trace_id="other")],
    )
    other_trace_files = list_parquet_files(f"{tmp_path}/job/result/trace_id=other")
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    sessions_df = feed(
        traffic.track_sessions, [make_ip_packet(30, peer, 1) for peer in range(12, 32)]
    )

    assert collect_sorted_tuples(
        sessions_df, "host_b", "packets", "packets_from_a"
    ) == [
        *[(peer, 1, 1) for peer in range(2, 12) for _ in range(2)],
        *[(peer, 3, 2) for peer in range(12, 22)],
        *[(peer, 1, 0) for peer in range(22, 32)],
        (99, 1, 1),
    ]
    assert (
        list_parquet_files(f"{tmp_path}/job/result/trace_id=other") == other_trace_files
    )
    assert plans and not re.findall(r"\) (BroadcastExchange|\w+Join)", "".join(plans))


@pytest.mark.parametrize("last_written", ["state", "result"])
def test_large_session_batch_replay_is_idempotent(
    feed, small_limits, monkeypatch, last_written
):
    original_replace = Table.replace

    def write_then_fail(table, *args, **options):
        original_replace(table, *args, **options)
        if table.path.endswith(last_written):
            raise Stopped

    feed(traffic.track_sessions, [make_ip_packet(0, 1, peer) for peer in range(2, 22)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Table, "replace", write_then_fail)
        feed(
            traffic.track_sessions,
            [make_ip_packet(1, 1, peer) for peer in range(12, 32)],
        )

    sessions_df = feed(traffic.track_sessions)
    assert collect_sorted_tuples(sessions_df, "host_b", "packets") == [
        (peer, 1 + (12 <= peer < 22)) for peer in range(2, 32)
    ]


def test_fanout_alert_fires_at_threshold_and_updates_on_late_data(feed):
    def feed_and_collect_alerts(packets):
        return collect_sorted_tuples(
            feed(traffic.track_fanout, packets), "targets", "alert_us"
        )

    assert (
        feed_and_collect_alerts(
            [make_tcp_packet(10 + i, 1, 2, (4000, i), SYN) for i in range(14)] * 2
        )
        == []
    )
    assert feed_and_collect_alerts([make_tcp_packet(40, 1, 3, flags=SYN)]) == [
        (15, (START_EPOCH_SEC + 40) * 10**6)
    ]
    assert feed_and_collect_alerts([make_tcp_packet(1, 1, 4, flags=SYN)]) == [
        (16, (START_EPOCH_SEC + 23) * 10**6)
    ]


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_batch_replay_after_final_write_is_idempotent(
    spark, feed, tmp_path, monkeypatch, name
):
    original_replace, written_rows = Table.replace, []

    def write_then_fail(table, *args, **options):
        original_replace(table, *args, **options)
        if table.path == f"{tmp_path}/job/result":
            written_rows.extend(
                table.read()
                .drop("batch_id", "stretch", "row_hash", "seen", "sums")
                .toArrow()
                .to_pylist()
            )
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Table, "replace", write_then_fail)
        feed(
            LIVE_TABLES[name],
            [make_tcp_packet(i, 1, 2, (4000, i), SYN) for i in range(20)],
        )

    assert written_rows
    assert_same_rows(feed(LIVE_TABLES[name]).toArrow().to_pylist(), written_rows)


def test_batches_merge_only_affected_keys_and_keep_state_compact(spark, tmp_path):
    merge_input_counts = []

    def merge_counts(df):
        merge_input_counts.append(df.count())
        return df.groupBy("trace_id", "key").agg(*sum_columns("n"))

    def make_batch(batch_id):
        return spark.range(10 * batch_id, 10 * batch_id + 11, 1, 1).selectExpr(
            "'t' AS trace_id", "id AS key", "1L AS n"
        )

    summary = TraceSummary(
        make_batch(0),
        str(tmp_path),
        ["trace_id", "key"],
        lambda df: df,
        merge_counts,
        lambda df: df,
    )
    for batch_id in range(20):
        summary.absorb(make_batch(batch_id), batch_id)

    assert max(merge_input_counts) == 12
    assert len(list_parquet_files(summary.state.path)) <= 2
    assert collect_sorted_tuples(summary.result.read(), "key", "n") == [
        (key, 1 + (key in range(10, 200, 10))) for key in range(201)
    ]


@pytest.fixture
def in_small_tasks(feed, tmp_path, monkeypatch):
    """Provide a helper that feeds a job twice, checks per-task state merge and write sizes and returns its output."""
    max_rows_per_writer = 40
    original_materialize = live_tables.materialize_counted
    file_row_counts = []

    def materialize_and_record_counts(df, label):
        materialized_df, row_count = original_materialize(df, label)
        if label == "folded":
            file_row_counts.extend(
                row["count"]
                for row in materialized_df.groupBy("_metadata.file_name")
                .count()
                .collect()
            )
        return materialized_df, row_count

    def run_job(job, packets):
        for _ in range(2):
            result_df = feed(job, packets)
            file_row_counts.extend(
                pq.read_metadata(file).num_rows
                for file in tmp_path.rglob("state/*/part-*.parquet")
            )
        assert max(file_row_counts) <= 2 * max_rows_per_writer
        return result_df

    for module in (tables, live_tables):
        monkeypatch.setattr(module, "MOST_ROWS_PER_WRITER", max_rows_per_writer)
    monkeypatch.setattr(
        live_tables, "materialize_counted", materialize_and_record_counts
    )
    return run_job


def test_anomaly_score_task_size_is_bounded_for_skewed_minute(in_small_tasks):
    scores_df = in_small_tasks(
        anomaly_scores.track_anomaly_scores,
        [make_tcp_packet(0, source, 1) for source in range(500)],
    )
    assert collect_sorted_tuples(scores_df, "minute_sec", "packets") == [
        (START_EPOCH_SEC, 1000)
    ]


def test_fanout_task_size_is_bounded_for_skewed_source(in_small_tasks):
    alerts_df = in_small_tasks(
        traffic.track_fanout,
        [make_tcp_packet(i / 10, 1, 2 + i, flags=SYN) for i in range(500)],
    )
    assert collect_sorted_tuples(alerts_df, "source", "targets", "alert_us") == [
        (1, 500, START_EPOCH_SEC * 10**6 + 1_400_000)
    ]


def test_session_task_size_is_bounded_for_skewed_trace(in_small_tasks):
    sessions_df = in_small_tasks(
        traffic.track_sessions, [make_ip_packet(0, 1, 2 + i) for i in range(500)]
    )
    assert collect_sorted_tuples(sessions_df, "host_b", "packets", "bytes") == [
        (2 + i, 2, 120) for i in range(500)
    ]


def test_profile_task_size_is_bounded_for_high_cardinality_field(in_small_tasks):
    profiles_df = in_small_tasks(
        traffic.track_field_profiles, [packet(tcp_winsize=size) for size in range(500)]
    )
    assert collect_sorted_tuples(
        profiles_df, "n", "num_distinct", "avg_value", "most_used"
    ) == [(1000, 500, 249.5, 499)]


def test_scores_match_exponentially_weighted_mahalanobis_distance(spark):
    rng, half_life = np.random.default_rng(8), 10
    signals = rng.normal(size=(1400, 6)) @ rng.normal(size=(6, 6))
    signals[80:] += 40
    rows = [
        (TRACE_ID, 60 * minute, 1, *values)
        for minute, values in enumerate(signals.tolist())
    ]
    signals_df = spark.createDataFrame(
        rows, ["trace_id", "minute_sec", "packets", *SIGNALS]
    )
    scores = (
        anomaly_scores.score_minutes(signals_df, half_life)
        .orderBy("minute_sec")
        .collect()
    )

    assert [row.score for row in scores[: anomaly_scores.WARM_UP_MINUTES]] == [
        None
    ] * anomaly_scores.WARM_UP_MINUTES
    for minute in range(anomaly_scores.WARM_UP_MINUTES, len(signals)):
        history = signals[:minute][::-1]
        weights = 0.5 ** (np.arange(len(history)) / half_life)
        deviation = signals[minute] - np.average(history, axis=0, weights=weights)
        covariance = np.cov(
            history.T, aweights=weights, ddof=0
        ) + anomaly_scores.VARIANCE_FLOOR * np.eye(6)
        assert scores[minute].score == pytest.approx(
            np.sqrt(deviation @ np.linalg.solve(covariance, deviation))
        )
    assert scores[80].alert
    assert sum(row.alert for row in scores[90:160]) <= 3


def test_streaming_scores_match_batch_scores_for_out_of_order_packets(
    spark, feed, monkeypatch
):
    monkeypatch.setattr(anomaly_scores, "_TRACES_PER_STEP", 2)
    rng = Random(9)
    offsets_sec = [rng.uniform(0, 2400) for _ in range(2000)]
    packets = [
        make_tcp_packet(
            s, rng.randrange(20), rng.randrange(5), trace_id=f"t{s // 600:.0f}"
        )
        for s in offsets_sec
    ]
    packets += [
        make_tcp_packet(2100, 1000 + i, 1, (i, 80), SYN, trace_id="t3")
        for i in range(500)
    ] + [packet("t0")]
    packets.sort(key=lambda row: row["trace_id"])

    feed(anomaly_scores.track_anomaly_scores, packets[700:])
    streaming_df = feed(anomaly_scores.track_anomaly_scores, packets[:700])

    batch_df = anomaly_scores.score_minutes(
        minute_signals(minute_counts(make_packet_df(spark, packets)))
    )
    assert_same_rows(streaming_df.toArrow().to_pylist(), batch_df.toArrow().to_pylist())
    assert collect_sorted_tuples(streaming_df.filter("alert"), "minute_sec") == [
        (START_EPOCH_SEC + 2100,)
    ]


def test_loads_each_file_once_regardless_of_modification_time(warehouse, tmp_path):
    def load_and_list_files():
        checkpoint_dir = str(tmp_path / "checkpoint")
        watch_and_load(
            str(tmp_path / "in"), warehouse, checkpoint_dir, files_per_batch=1
        ).awaitTermination()
        return list_parquet_files(str(tmp_path / "warehouse"))

    write_text_files(
        tmp_path / "in",
        {"a": [to_tsv_line(packet())] * 2, "b": ["", to_tsv_line(packet())]},
    )
    load_and_list_files()
    write_text_files(tmp_path / "in", {"c": ["cut"]})
    os.utime(tmp_path / "in" / "c", (10**9, 10**9))
    load_and_list_files()
    write_text_files(tmp_path / "in", {"_d": [to_tsv_line(packet())], "e": []})

    assert load_and_list_files() == load_and_list_files()
    audit_rows = collect_sorted_tuples(
        build_load_audit(warehouse),
        "trace_id",
        "finished_marks",
        "stored_rows",
        "ragged_lines",
    )
    assert audit_rows == [
        ("_d", 1, 1, 0),
        ("a", 1, 2, 0),
        ("b", 1, 1, 1),
        ("c", 1, 0, 1),
        ("e", 0, 0, 0),
    ]


def test_unreadable_file_does_not_block_stream(warehouse, tmp_path):
    input_dir = write_text_files(tmp_path / "in", {"a": [to_tsv_line(packet())]})
    (tmp_path / "in" / "b.gz").write_bytes(TRUNCATED_GZIP)
    watch_and_load(
        input_dir, warehouse, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_tuples(
        warehouse.load_ledger.latest(), "trace_id", "outcome"
    ) == [("a", "ok"), ("b.gz", "failed")]
    assert warehouse.packets.sections() == ["a"]


def test_extraction_restart_does_not_duplicate_features_or_ledger_entries(
    warehouse, tmp_path
):
    input_dir = write_text_files(
        tmp_path / "in",
        {TRACE_ID: [to_tsv_line(packet(frame_len=5))] * 2 + ["cut"], "junk": ["cut"]},
    )
    checkpoint_dir = str(tmp_path / "checkpoint")
    failing_warehouse = replace(
        warehouse, feature_ledger=FailingLedger(warehouse.feature_ledger, 0)
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        watch_and_extract(
            input_dir, failing_warehouse, checkpoint_dir
        ).awaitTermination()
    assert (
        warehouse.features.read().count(),
        warehouse.feature_ledger.read().count(),
    ) == (1, 0)

    watch_and_extract(input_dir, warehouse, checkpoint_dir).awaitTermination()

    assert collect_sorted_tuples(warehouse.features.read(), "trace_id", "vol") == [
        (TRACE_ID, 10)
    ]
    assert collect_sorted_tuples(
        warehouse.feature_ledger.entries(), "trace_id", "outcome"
    ) == [(TRACE_ID, "ok"), ("junk", "failed")]
    assert warehouse.load_ledger.read().count() == 2
