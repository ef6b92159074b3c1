"""Tests for curriculum mixing against hand-computed targets and schedule integrals."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.builders import collect_sorted_tuples
from tests.llm.corpus import write_tables, make_df, generate_text, table
from tracemill.llm.mixing import mix_sources
from tracemill.llm.queries import curriculum_mix

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, tokens long"
RECIPE_SCHEMA = "source string, schedule array<double>"


def test_document_positions_follow_source_schedule_integral(spark):
    rows = [
        (doc_id, source, 1 + doc_id % 7)
        for doc_id, source in enumerate(["fading", "late", None] * 300)
    ]
    recipe = make_df(
        spark,
        [("fading", [2.0, 0.0]), ("late", [None, -1.0, 4.0]), (None, [1.0])],
        RECIPE_SCHEMA,
    )
    docs = make_df(
        spark,
        rows,
        SIZED_DOCUMENT_SCHEMA,
        clashing="key block order row target Position",
    )
    stream, targets = mix_sources(docs, recipe, col("tokens"), budget=1.5, max_epochs=2)
    sampled_rows = stream.collect()
    target = sum(tokens for *_, tokens in rows) / 2

    assert stream.columns == [*docs.columns[:-1], "size", "epoch", "position"]
    assert [row.target for row in targets.collect()] == pytest.approx([target] * 3)
    assert [row.position for row in sampled_rows] == sorted(
        row.position for row in sampled_rows
    )
    integrals = {
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: (2 * t - 1) * abs(2 * t - 1),
        None: lambda t: t,
    }
    for source, integral in integrals.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        cumulative_sizes = list(accumulate(row.size for row in source_rows))
        midpoints = [
            running_total - row.size / 2
            for running_total, row in zip(cumulative_sizes, source_rows)
        ]
        assert [
            target * integral(row.position) for row in source_rows
        ] == pytest.approx(midpoints)
        assert abs(cumulative_sizes[-1] - target) <= 3.5
        assert len({row.doc_id for row in source_rows[:300]}) == 300


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, tmp_path
):
    # The budget is 1,650 words. Source a is capped at 20, then b's share of the rest (407.5) is capped at 380.
    # The remaining 1,250 words are split 1:5.
    lengths = {"a": [10], "b": [10] * 19, "é": [10] * 20, None: [10] * 70 + [0]}
    records = [
        (generate_text(1, length) or None, source)
        for source, source_lengths in lengths.items()
        for length in source_lengths
    ]
    docs_table = table(
        [(doc_id, *record) for doc_id, record in enumerate(records)],
        "doc_id long, text string, source string",
    )
    result = (
        curriculum_mix(spark, write_tables(tmp_path, documents=docs_table))
        .toPandas()
        .fillna({"source": "none"})
    )

    assert result.groupby("source").target.max().to_dict() == pytest.approx(
        {"a": 20, "b": 380, "é": 1250 / 6, "none": 6250 / 6}
    )
    assert result.groupby("source").taken.sum().to_dict() == {
        "a": 20,
        "b": 380,
        "é": 210,
        "none": 1040,
    }
    assert len(result) == len(records) and (result.taken <= 2 * result["size"]).all()


def test_mix_handles_edge_case_rows_regardless_of_partitioning(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "a", -4),
        (4, "unlisted", 15),
        (5, "mute", 9),
    ]
    recipe = make_df(
        spark,
        [("a", [1.0]), ("mute", [0.0, 0.0]), ("absent", [9.0]), ("blank", [])],
        RECIPE_SCHEMA,
    )
    docs = make_df(spark, rows, SIZED_DOCUMENT_SCHEMA)
    original_mix, repartitioned_mix = (
        mix_sources(df, recipe, col("tokens")).stream
        for df in (docs, docs.repartition(2))
    )
    assert collect_sorted_tuples(original_mix, "doc_id") == [(None,), (1,), (1,)]
    assert collect_sorted_tuples(original_mix) == collect_sorted_tuples(
        repartitioned_mix
    )


def test_empty_input_produces_empty_mix(spark):
    stream, targets = mix_sources(
        make_df(spark, [], SIZED_DOCUMENT_SCHEMA),
        make_df(spark, [("a", [1.0])], RECIPE_SCHEMA),
        col("tokens"),
    )
    assert stream.isEmpty() and targets.isEmpty()
