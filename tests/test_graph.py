"""Tests for graph algorithms on chains and hubs, with thresholds lowered to force hub salting and disable broadcasts."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.builders import collect_sorted_tuples
from tracemill.operators import graph
from tracemill.operators.graph import connected_components, page_rank, shortest_hops

pytestmark = pytest.mark.usefixtures("small_limits")

EDGE_SCHEMA = "source long, destination long"


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(6).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(chain),
        *((leaf, 50) for leaf in range(10, 50)),
        (7, 7),
        (10, 50),
    ]
    expected = [
        (7, 7, 1),
        *((node, 10, 41) for node in range(10, 51)),
        *((node, 1000, 300) for node in sorted(chain)),
    ]
    assert (
        collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
        )
        == expected
    )


def test_page_rank_matches_power_iteration(spark):
    rng = np.random.default_rng(7)
    weights = rng.integers(1, 9, (30, 30)) * (rng.random((30, 30)) < 0.1)
    weights[0], weights[20:] = 1, 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30
    )
    scores = np.full(30, 1 / 30)
    for _ in range(5):
        scores = 0.15 / 30 + 0.85 * scores @ transition_matrix

    edges = [(int(i), int(j), int(weights[i, j])) for i, j in np.argwhere(weights)]
    ranks = collect_sorted_tuples(
        page_rank(spark.createDataFrame(edges, f"{EDGE_SCHEMA}, weight long"), 5)
    )
    assert [score for _, score, _ in ranks] == pytest.approx(scores, rel=1e-12)
    assert [in_degree for *_, in_degree in ranks] == np.count_nonzero(
        weights, axis=0
    ).tolist()


def test_shortest_hops_follows_directed_edges_per_graph_and_breaks_ties_by_smallest_origin(
    spark,
):
    edges = [
        *((2, leaf) for leaf in range(10, 40)),
        (1, 10),
        *pairwise([10, 50, 51, 52, 1]),
        (99, 1),
    ]
    edges_df = spark.createDataFrame(
        [*((*edge, "a") for edge in edges), (52, 53, "b")], f"{EDGE_SCHEMA}, g string"
    )
    start_nodes_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 2)], "g string, node long"
    )
    expected_leaves = [(leaf, 1, 2) for leaf in range(11, 40)]
    expected_chain = [(50, 2, 1), (51, 3, 1), (52, 4, 1)]
    actual = collect_sorted_tuples(
        shortest_hops(edges_df, start_nodes_df, ["g"]), "node", "hops", "origin"
    )
    assert actual == [
        (1, 0, 1),
        (2, 0, 2),
        (10, 1, 1),
        *expected_leaves,
        *expected_chain,
    ]


def test_single_task_shortest_hops_matches_iterative_result(spark, monkeypatch):
    rng = Random(7)
    edges = {
        (rng.randrange(40), rng.randrange(40), graph_id)
        for graph_id in "ab"
        for _ in range(120)
    }
    edges_df = spark.createDataFrame(sorted(edges), f"{EDGE_SCHEMA}, g string")
    start_nodes_df = spark.createDataFrame(
        [(graph_id, node) for graph_id in "ab" for node in (30, 20, 10)],
        "g string, node long",
    )
    iterative_result = collect_sorted_tuples(
        shortest_hops(edges_df, start_nodes_df, ["g"])
    )
    monkeypatch.setattr(graph, "MOST_EDGES_PER_TASK", 1000)
    assert (
        collect_sorted_tuples(shortest_hops(edges_df, start_nodes_df, ["g"]))
        == iterative_result
    )
