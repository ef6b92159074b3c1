"""Tests that the feature store and its ledger keep one current row per trace across failures and reruns."""

from dataclasses import replace

import pytest

from tests.builders import (
    Stopped,
    FailingLedger,
    list_parquet_files,
    write_text_files,
    to_tsv_line,
    packet,
    make_packet_df,
    collect_sorted_tuples,
)
from tracemill.plans.features.extraction import (
    get_or_compute_vectors,
    extract_features,
    build_extraction_report,
    find_pending_traces,
)
from tracemill.plans.features.from_files import get_file_outcomes
from tracemill.plans.features.matrix import export_matrix
from tracemill.plans.ingest.loading import load_good_lines, replace_traces
from tracemill.plans.ingest.table_per_trace import publish_views
from tracemill.schema import FEATURE_SCHEMA
from tracemill.sources.stores import Warehouse

MORNING = "202301090800"
EVENING = "202301092000"
NEXT_DAY = "202301100800"
VOLUMES = [(MORNING, 10), (EVENING, 20), (NEXT_DAY, 30)]


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.packets.replace(
        make_packet_df(
            spark,
            [
                packet(trace_id, time_epoch=5, frame_len=size)
                for trace_id, size in VOLUMES
            ],
        )
    )
    return warehouse


def collect_volumes(vectors_df):
    return collect_sorted_tuples(vectors_df, "trace_id", "vol")


def collect_outcomes(warehouse):
    return [
        row[1:]
        for row in collect_sorted_tuples(
            build_extraction_report(warehouse), "trace_id", "outcome", "feature_rows"
        )
    ]


def test_extraction_writes_feature_schema_and_is_idempotent(stocked):
    extract_features(stocked)
    stored_df = stocked.features.read()
    files_before = list_parquet_files(stocked.features.path)
    feature_dtypes = [
        (field.name, field.dataType.simpleString()) for field in FEATURE_SCHEMA
    ]
    assert stored_df.dtypes == [
        ("trace_id", "string"),
        ("trace_date", "string"),
        *feature_dtypes,
    ]
    assert collect_volumes(stored_df) == VOLUMES

    stocked.features.prepare_days(["20230109"])
    extract_features(stocked)
    assert list_parquet_files(stocked.features.path) == files_before
    assert stocked.feature_ledger.read().count() == len(VOLUMES)


def test_trace_fails_until_its_date_partition_is_prepared(stocked):
    stocked.features.prepare_days(["20230110"])
    extract_features(stocked, prepared_days_only=True)
    assert collect_outcomes(stocked) == [("failed", 0), ("failed", 0), ("ok", 1)]

    stocked.features.prepare_days(["20230109"])
    extract_features(stocked, prepared_days_only=True)
    assert collect_outcomes(stocked) == [("ok", 1)] * 3


def test_corrupt_trace_is_marked_failed_without_aborting_run(stocked):
    for file in list_parquet_files(f"{stocked.packets.path}/trace_id={MORNING}"):
        file.write_text("deliberately not Parquet")
    extract_features(stocked)
    assert collect_outcomes(stocked) == [("failed", 0), ("ok", 1), ("ok", 1)]


@pytest.mark.parametrize("recorded", [0, 1])
def test_interrupted_run_resumes_without_duplicate_or_missing_rows(stocked, recorded):
    failing_warehouse = replace(
        stocked, feature_ledger=FailingLedger(stocked.feature_ledger, recorded)
    )
    with pytest.raises(Stopped):
        extract_features(failing_warehouse, batch_size=1)
    files_before = list_parquet_files(stocked.features.table().path)

    extract_features(stocked)

    assert (
        collect_sorted_tuples(
            build_extraction_report(stocked), "feature_rows", "ok_entries"
        )
        == [(1, 1)] * 3
    )
    assert collect_volumes(stocked.features.read()) == VOLUMES
    assert (
        len(files_before),
        len(files_before & list_parquet_files(stocked.features.path)),
    ) == (recorded + 1, recorded)


def test_only_redelivered_trace_is_reprocessed(stocked, tmp_path):
    extract_features(stocked)
    files_before = list_parquet_files(stocked.features.table().path)
    replace_traces(
        write_text_files(
            tmp_path / "in", {MORNING: [to_tsv_line(packet(frame_len=7))]}
        ),
        stocked,
    )
    expected = [(MORNING, 7), *VOLUMES[1:]]
    assert collect_sorted_tuples(find_pending_traces(stocked)) == [(MORNING,)]
    assert collect_volumes(get_or_compute_vectors(stocked)) == expected

    extract_features(stocked)

    assert collect_volumes(stocked.features.read()) == expected
    assert len(files_before & list_parquet_files(stocked.features.path)) == 2
    assert find_pending_traces(stocked).isEmpty()


def test_file_outcomes_distinguish_pending_from_empty(warehouse, tmp_path):
    load_good_lines(
        write_text_files(
            tmp_path / "in", {MORNING: [to_tsv_line(packet())], EVENING: ["cut"]}
        ),
        warehouse,
    )
    assert collect_sorted_tuples(
        get_file_outcomes(warehouse), "trace_id", "status"
    ) == [(MORNING, "pending"), (EVENING, "empty")]


def test_published_views_support_per_trace_and_per_day_table_queries(spark, stocked):
    extract_features(stocked)
    stocked.features.prepare_days(["20230111"])
    for _ in range(2):
        publish_views(stocked, "archive")

    assert collect_sorted_tuples(
        spark.sql(f"SELECT timestamp, frame_len FROM archive.a{EVENING}a")
    ) == [("5", "20")]
    assert collect_sorted_tuples(spark.sql("SELECT vol FROM archive.a20230109a")) == [
        (10,),
        (20,),
    ]
    assert spark.table("archive.a20230111a").columns == FEATURE_SCHEMA.names
    assert spark.table("archive.a20230111a").isEmpty()


def test_exported_matrix_has_one_row_per_trace(spark, stocked, tmp_path):
    export_matrix(get_or_compute_vectors(stocked), str(tmp_path / "export"))
    matrix_df = spark.read.csv(f"{tmp_path}/export/matrix", header=True)
    assert len(matrix_df.columns) == 250
    assert collect_sorted_tuples(matrix_df, "trace_id", "p50_frame_len") == [
        (trace_id, f"{size}.0") for trace_id, size in VOLUMES
    ]
    scaling = (
        spark.read.parquet(f"{tmp_path}/export/scaling")
        .filter("feature = 'vol'")
        .first()
    )
    assert (scaling.mean, scaling.deviation**2) == pytest.approx((20, 200 / 3))


def test_opening_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path / "nowhere"))
