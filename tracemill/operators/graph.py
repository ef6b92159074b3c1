"""Iterative graph algorithms over an edge list with columns ``source`` and ``destination``.

Traffic graphs are skewed by high-degree nodes, so joins avoid shuffling all of a node's edges to one task.
Each iteration is checkpointed to a table, which truncates lineage and lets the job survive executor loss.
Graphs shrink between iterations, and once the edge count is small enough the rest is processed in a single task.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tracemill.functions.aggregates import total
from tracemill.operators.skew import (
    find_hot_keys,
    lookup_join,
    replicate_per_salt,
    with_salt,
)
from tracemill.session import ship_library
from tracemill.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_counted,
    new_scratch_path,
)
from tracemill.sources.tables import Table

# One task processes a graph of this size in about a second, using about 100 MB.
MOST_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node id in it) and the component's ``size``."""
    nodes_df = materialize(find_component_roots(edges), "nodes")
    sizes_df = nodes_df.groupBy("component").agg(F.count("*").alias("size"))
    return lookup_join(nodes_df, sizes_df, ["component"]).select(
        "node", "component", "size"
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id in its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020):
    each iteration draws a new random order and merges every node into the first node of its neighbourhood. The graph
    shrinks by a constant factor each time, so even a path graph needs only O(log n) iterations.
    """
    ship_library(edges.sparkSession)
    checkpoints = IterationCheckpoints("links")
    contractions = []
    undirected_df, metrics = checkpoints.advance(
        _to_undirected(edges, "source", "destination")
    )
    while metrics["rows"] > MOST_EDGES_PER_TASK:
        contractions.append(
            materialize_counted(
                _elect_leaders(undirected_df, len(contractions)), "leaders"
            )
        )
        undirected_df, metrics = checkpoints.advance(
            _contract_edges(undirected_df, *contractions[-1])
        )
    components_df = undirected_df.coalesce(1).mapInArrow(
        _finish_components_locally, "node long, component long"
    )
    if not contractions:
        return components_df

    # Propagate roots back through the contractions. A leader missing from the next one is a fully contracted component.
    roots_df, lookup_size = materialize_counted(components_df, "roots")
    for leaders_df, num_nodes in reversed(contractions):
        joined_df = lookup_join(
            leaders_df, roots_df.toDF("leader", "root"), ["leader"], "left", lookup_size
        )
        roots_df = joined_df.select("node", coalesce("root", "leader").alias("leader"))
        lookup_size = num_nodes
    roots_df = materialize(roots_df, "roots")
    return lookup_join(
        roots_df,
        roots_df.groupBy("leader").agg(F.min("node").alias("component")),
        ["leader"],
    ).drop("leader")


def find_local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest connected node id for nodes 0 to `size` - 1, given edges from `left` to `right`."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_degree`` of each ``node`` from distinct edges with a ``weight``.

    Scores are initialised uniformly. Dangling nodes (no outgoing edges) distribute their score evenly over all nodes.
    """
    edges = materialize(edges, "edges")
    endpoints_df = edges.selectExpr(
        "stack(2, source, weight, 0, destination, 0L, 1) AS (node, out_weight, in_degree)"
    )
    degree_aggs = [F.sum(name).alias(name) for name in ("out_weight", "in_degree")]
    dangling_score = total(when(col("out_weight") == 0, col("score"))).alias("stranded")

    # Scores are scaled by the node count N until the end, so they can be initialised to 1 before N is known.
    checkpoints = IterationCheckpoints("ranks")
    ranks_df, metrics = checkpoints.advance(
        endpoints_df.groupBy("node").agg(*degree_aggs, lit(1.0).alias("score")),
        dangling_score,
    )
    num_nodes = metrics["rows"]
    with _salted_edge_joiner(edges, ["source"]) as join_edges:
        for _ in range(iterations if num_nodes else 0):
            sources_df = ranks_df.filter("out_weight > 0").selectExpr(
                "node AS source", "score / out_weight AS rate"
            )
            contributions_df = join_edges(sources_df).selectExpr(
                "destination AS node", "rate * weight AS received"
            )
            base_score = 1 - damping + damping * metrics["stranded"] / num_nodes
            by_node = ranks_df.unionByName(
                contributions_df, allowMissingColumns=True
            ).groupBy("node")
            score = (base_score + damping * total("received")).alias("score")
            ranks_df, metrics = checkpoints.advance(
                by_node.agg(*degree_aggs, score), dangling_score
            )
    return ranks_df.select(
        "node", (col("score") / num_nodes).alias("score"), "in_degree"
    )


def shortest_hops(
    edges: DataFrame, start_nodes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a multi-source breadth-first search within each graph identified by `keys`.

    `start_nodes_df` has the key columns and ``node``. Returns each reachable ``node`` with its minimum ``hops`` and
    its ``origin``, the smallest start node at that distance. Each iteration prunes traversed edges, edges into
    visited nodes, and all edges of graphs whose search is complete.
    """
    spark = edges.sparkSession
    checkpoints = IterationCheckpoints("edges")
    ship_library(spark)
    frontier_df = start_nodes_df.select(
        *keys, "node", col("node").alias("origin")
    ).distinct()
    visited = Table(
        spark,
        new_scratch_path(spark, "reached"),
        frontier_df.withColumn("hops", lit(0)).schema.toNullable(),
    )
    for hops in count():
        frontier_df, frontier_size = materialize_counted(frontier_df, "frontier")
        visited.append(frontier_df.withColumn("hops", lit(hops)))
        for endpoint, how in (("destination", "left_anti"), ("source", "left")):
            edges = lookup_join(
                edges,
                frontier_df.withColumnRenamed("node", endpoint),
                [*keys, endpoint],
                how,
                frontier_size,
            )
        edges, _ = checkpoints.advance(edges)

        is_large = (F.count("*") > MOST_EDGES_PER_TASK).alias("large")
        active_df = (
            edges.groupBy(*keys)
            .agg(is_large, F.count("origin").alias("exits"))
            .filter("exits > 0")
        )
        graphs_df, metrics = IterationCheckpoints("graphs").advance(
            active_df, count_if("large").alias("large")
        )
        edges = lookup_join(edges, graphs_df.drop("exits"), keys, size=metrics["rows"])
        small_graphs = (
            edges.filter("NOT large").withColumn("hops", lit(hops + 1)).groupBy(*keys)
        )
        visited.append(
            small_graphs.applyInArrow(
                lambda graph: _finish_bfs_locally(keys, graph), visited.schema
            )
        )
        if not metrics["large"]:
            return visited.read()
        outgoing_df = edges.filter("large AND origin IS NOT NULL")
        frontier_df = outgoing_df.groupBy(*keys, col("destination").alias("node")).agg(
            F.min("origin").alias("origin")
        )
        edges = edges.filter("large AND origin IS NULL").drop("large", "origin")


def _finish_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.concatenate(
        [np.zeros((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)],
        axis=1,
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[
                find_local_components(len(nodes), *indices.reshape(endpoints.shape))
            ],
        }
    )


def _finish_bfs_locally(keys: Sequence[str], graph: pa.Table) -> pa.Table:
    """Complete one graph's BFS in memory. Edges with an ``origin`` point to the nodes at distance ``hops``."""
    hops = graph["hops"][0].as_py()
    adjacency = defaultdict(list)
    queue = []
    visited = {}
    for source, destination, origin in zip(
        *graph.select(["source", "destination", "origin"]).to_pydict().values()
    ):
        if origin is None:
            adjacency[source].append(destination)
        else:
            queue.append((hops, origin, destination))
    # Sorting by origin once keeps the queue ordered by (hops, origin) as it grows.
    queue.sort()
    for distance, origin, node in queue:
        if node not in visited:
            visited[node] = node, origin, distance
            queue += [
                (distance + 1, origin, neighbour) for neighbour in adjacency[node]
            ]
    nodes, origins, distances = zip(*visited.values())
    key_columns = {key: pa.repeat(graph[key][0], len(visited)) for key in keys}
    return pa.table(
        {
            **key_columns,
            "node": nodes,
            "origin": origins,
            "hops": pa.array(distances, pa.int32()),
        }
    )


@contextmanager
def _salted_edge_joiner(
    edges: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins nodes to their edges; the edges are salted and shuffled only once."""
    hot_keys_df = materialize(find_hot_keys(edges, keys), "hubs")
    join_keys = [*keys, "salt"]
    salted_df = (
        with_salt(edges, hot_keys_df)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda nodes_df: salted_df.join(
            replicate_per_salt(nodes_df, hot_keys_df), join_keys
        )
    finally:
        salted_df.unpersist()


def _to_undirected(edges: DataFrame, *endpoint_cols: str) -> DataFrame:
    return edges.select(
        least(*endpoint_cols).alias("low"), greatest(*endpoint_cols).alias("high")
    ).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: whichever of itself and its neighbours has the lowest hash for `seed`."""
    adjacency_df = edges.selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)"
    )
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), name) for name in ("node", "neighbour")
    )
    leader = when(
        F.min(neighbour_hash) < node_hash, min_by("neighbour", neighbour_hash)
    ).otherwise(col("node"))
    return adjacency_df.groupBy("node").agg(leader.alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders_df: DataFrame, num_nodes: int
) -> DataFrame:
    """Replace each edge's endpoints with their leaders, dropping self-loops and duplicate edges."""
    for endpoint in ("low", "high"):
        edges = lookup_join(
            edges,
            leaders_df.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            size=num_nodes,
        )
    return _to_undirected(
        edges.filter("low_leader != high_leader"), "low_leader", "high_leader"
    )
