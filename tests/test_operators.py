"""Tests that compare the distributed operators with simple single-machine reference implementations."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.builders import collect_sorted_tuples
from tracemill.operators import neighbours, ordering, skew
from tracemill.operators.batches import iter_id_batches
from tracemill.operators.neighbours import find_cosine_neighbours
from tracemill.plans.distributions.any_table import profile_numbers
from tracemill.plans.traffic.similarity import count_packets_by_port
from tracemill.schema import PERCENTS
from tracemill.sources.tables import read_packets


@pytest.fixture(scope="module")
def counts():
    """Return (group, value, count) rows skewed to one group, with distinct values of varied magnitude and sign."""
    rng = Random(2)
    values = {rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 30) for _ in range(600)} | {
        0.0,
        1.7e308,
    }
    return sorted(
        (rng.choices("abc", [20, 2, 1])[0], value, rng.randrange(1, 99))
        for value in values
    )


def apply_per_group(rows, func):
    return [
        item
        for _, group in groupby(rows, lambda row: row[0])
        for item in func([row[2] for row in group])
    ]


@pytest.mark.parametrize("by_range", [False, True])
def test_running_aggregates_carry_across_blocks(spark, counts, by_range):
    df = spark.createDataFrame(counts[::-1], "g string, value double, n long")
    blocked_df = (
        ordering.with_range_blocks(df, ["g", "value"])
        if by_range
        else ordering.with_magnitude_blocks(df)
    )
    assert blocked_df.filter("g = 'a'").select("block").distinct().count() > 2

    running_sums = collect_sorted_tuples(
        ordering.with_running_sums(blocked_df, ["g"], "value", "n"),
        "g",
        "value",
        "cum_n",
        "total_n",
        "max_n",
    )
    assert [row[2:] for row in running_sums] == apply_per_group(
        counts,
        lambda values: [
            (cumsum, sum(values), max(values)) for cumsum in accumulate(values)
        ],
    )
    prior_maxima = collect_sorted_tuples(
        ordering.with_prior_max(blocked_df, ["g"], "value", "n"),
        "g",
        "value",
        "prior_max",
    )
    assert [row[2] for row in prior_maxima] == apply_per_group(
        counts, lambda values: [None, *accumulate(values[:-1], max)]
    )


def test_row_numbers_start_at_one_per_group(spark, counts):
    df = spark.createDataFrame(counts, "g string, value double, n long")
    numbered_rows = collect_sorted_tuples(
        ordering.with_row_number(df, ["g"], desc("value")), "g", "value", "position"
    )
    assert [row[2] for row in numbered_rows] == apply_per_group(
        counts, lambda values: range(len(values), 0, -1)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_above_broadcast_limit(spark, small_limits, how):
    skewed_df = spark.range(300).selectExpr(
        "if(id < 200, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id % 30 AS key", "id AS other")
    assert collect_sorted_tuples(
        skew.lookup_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_salting_splits_only_hot_keys(spark, small_limits):
    skewed_df = spark.range(600).selectExpr("if(id < 500, 0, id) AS key", "id")
    salted_key_counts = Counter(
        collect_sorted_tuples(
            skew.with_salt(skewed_df, skew.find_hot_keys(skewed_df, ["key"])),
            "key",
            "salt",
        )
    )
    assert max(salted_key_counts.values()) <= 3 * skew.ROWS_PER_SALT
    assert {salt for key, salt in salted_key_counts if key != 0} == {0}


def test_candidate_generation_prunes_most_trace_pairs(spark, data_root):
    weights = neighbours.compute_shared_dimension_weights(
        count_packets_by_port(read_packets(spark, f"{data_root}/sf0.1"))
    )
    assert (
        neighbours.candidates(weights, 5).count()
        < 0.2 * weights.select("item").distinct().count() ** 2
    )


def test_nearest_neighbours_match_brute_force_search(spark, monkeypatch):
    for name, size in {"HEAD_DIMENSIONS": 3, "BUCKETS": 4, "TILE_SIDE": 40}.items():
        monkeypatch.setattr(neighbours, name, size)
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 4, (150, 12)) * (rng.random((150, 12)) < 0.25)
    matrix[:100, 0] += rng.integers(1, 30, 100)
    matrix = np.pad(matrix[matrix.any(axis=1)], (0, 1))
    matrix[-1, -1] = 5
    norms = np.linalg.norm(matrix, axis=1)
    similarities = (matrix @ matrix.T / np.outer(norms, norms)).round(9)
    shared_dims = np.sign(matrix) @ np.sign(matrix).T
    expected = []
    for i in range(len(matrix)):
        ranked_neighbours = sorted(
            (j for j in np.flatnonzero(shared_dims[i]) if j != i),
            key=lambda j: -similarities[i, j],
        )
        expected += [
            (f"{i:03}", rank, f"{j:03}", shared_dims[i, j])
            for rank, j in enumerate(ranked_neighbours[:5], start=1)
        ]

    entries = [(f"{i:03}", int(j), int(matrix[i, j])) for i, j in np.argwhere(matrix)]
    actual = find_cosine_neighbours(
        spark.createDataFrame(entries, "item string, dimension long, n long"), 5
    )
    assert (
        collect_sorted_tuples(actual, "item", "position", "other", "shared") == expected
    )


def test_numeric_profile_without_grouping_matches_numpy(spark):
    values = np.random.default_rng(5).normal(1e6, 1, 1001)
    (profile,) = profile_numbers(
        spark.createDataFrame(values.tolist(), "double"), [], ["value"]
    ).collect()
    assert (
        profile.percentiles
        == np.percentile(values, PERCENTS, method="inverted_cdf").tolist()
    )
    assert (profile.avg_value, profile.var_value) == pytest.approx(
        (values.mean(), values.var()), rel=1e-9
    )


@pytest.mark.parametrize(
    ("size", "expected"), [(2, ["ab", "cd"]), (3, ["abc", "d"]), (9, ["abcd"])]
)
def test_batches_cover_every_id_once(spark, size, expected):
    assert [
        "".join(batch)
        for batch in iter_id_batches(
            spark.createDataFrame(list("cadb"), "string"), size
        )
    ] == expected
