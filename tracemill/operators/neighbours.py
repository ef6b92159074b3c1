"""Exact k-nearest-neighbour search over sparse count vectors using cosine similarity.

A self-join on dimension would emit every pair once per popular dimension. Instead, each vector is compressed to its
weights in the most widely shared dimensions (the *head*) and its norm within each hash bucket of the rest. The dot
product of two heads is a lower bound on cosine similarity, and that of two compressed vectors is an upper bound.

1. Use the lower bounds to set a minimum similarity for each vector's neighbours.
2. Use the upper bounds to prune pairs that cannot reach that threshold.
3. Compute the exact similarity of the remaining candidates from their full vectors.

The first two steps still score all pairs, using tiled matrix multiplication, but only candidates are emitted as rows.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tracemill.operators.ordering import top_n_per_group
from tracemill.operators.skew import lookup_join
from tracemill.sources.scratch import materialize, materialize_counted

HEAD_DIMENSIONS = 32
BUCKETS = 224

# A tile with this many compressed vectors per side uses about 50 MB.
TILE_SIDE = 1024

# Similarities are ranked at this many decimal places, and ties go to the smaller item.
SIMILARITY_DECIMALS = 9


def find_cosine_neighbours(entries_df: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest neighbours of each ``item``, among items that share a dimension with it.

    `entries_df` has one row per ``item`` (string) and ``dimension`` (long), with a positive count ``n``. The result has
    ``item``, ``position``, ``other``, ``similarity`` and the number of ``shared`` dimensions.
    """
    weights = compute_shared_dimension_weights(entries_df)
    similarities_df = (
        candidates(weights, k)
        .join(weights, "item")
        .join(
            weights.toDF("other", "dimension", "other_weight"), ["other", "dimension"]
        )
        .groupBy("item", "other")
        .agg(
            expr("sum(weight * other_weight) AS similarity"), count("*").alias("shared")
        )
    )
    top_k_df = top_n_per_group(
        similarities_df,
        ["item"],
        k,
        F.round("similarity", SIMILARITY_DECIMALS).desc(),
        "other",
    )
    return top_k_df.select("item", "position", "other", "similarity", "shared")


def compute_shared_dimension_weights(entries_df: DataFrame) -> DataFrame:
    """Return the L2-normalised ``weight`` of each entry, keeping only dimensions shared by multiple items."""
    entries_df = materialize(entries_df, "entries")
    norms_df = entries_df.groupBy("item").agg(sqrt(F.sum(F.pow("n", 2))).alias("norm"))
    shared_df = entries_df.join(
        entries_df.groupBy("dimension").count().where("count > 1"),
        "dimension",
        "left_semi",
    )
    weights = lookup_join(shared_df, norms_df, ["item"]).selectExpr(
        "item", "dimension", "n / norm AS weight"
    )
    return materialize(weights, "weights")


def candidates(weights: DataFrame, k: int) -> DataFrame:
    """Return the (``item``, ``other``) pairs that the similarity bounds cannot exclude from the item's top `k`."""

    def top_k_mask(items_pdf: pd.DataFrame, bounds: np.ndarray) -> np.ndarray:
        return bounds.argsort(axis=1).argsort(axis=1) >= bounds.shape[1] - k

    def threshold_mask(items_pdf: pd.DataFrame, bounds: np.ndarray) -> np.ndarray:
        return (
            bounds >= items_pdf[["assured"]].to_numpy() - 2 * 10.0**-SIMILARITY_DECIMALS
        )

    vectors_df, num_vectors = materialize_counted(
        _compress_vectors(weights), "short_rows"
    )
    num_blocks = num_vectors // TILE_SIDE + 1
    ranked_df = top_n_per_group(
        _find_candidate_pairs(vectors_df, num_blocks, HEAD_DIMENSIONS, top_k_mask),
        ["item"],
        k,
        desc("bound"),
    )
    thresholds_df = ranked_df.where(col("position") == k).selectExpr(
        "item", "bound AS assured"
    )
    vectors_df = materialize(
        vectors_df.join(thresholds_df, "item", "left").fillna(0, "assured"),
        "short_rows",
    )
    return _find_candidate_pairs(
        vectors_df, num_blocks, HEAD_DIMENSIONS + BUCKETS, threshold_mask
    ).drop("bound")


def _compress_vectors(weights: DataFrame) -> DataFrame:
    """Return the compressed vector of each ``item`` as non-zero indices (``places``) and values (``norms``)."""
    overlap_df = weights.groupBy("dimension").agg(
        expr("pow(sum(weight), 2) - sum(pow(weight, 2)) AS mass")
    )
    head = [
        row.dimension
        for row in overlap_df.orderBy(desc("mass"), "dimension").take(HEAD_DIMENSIONS)
    ]
    rank = array_position(lit(head).cast("array<long>"), col("dimension"))
    index = when(rank > 0, rank - 1).otherwise(
        HEAD_DIMENSIONS + pmod(xxhash64("dimension"), lit(BUCKETS))
    )
    norms_df = weights.groupBy("item", index.alias("places")).agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("norms")
    )
    vectors_df = norms_df.groupBy("item").agg(
        collect_list(struct("places", "norms")).alias("cells")
    )
    return vectors_df.select("item", "cells.places", "cells.norms")


def _find_candidate_pairs(
    rows: DataFrame,
    num_blocks: int,
    width: int,
    mask_fn: Callable[[pd.DataFrame, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the pairs that `mask_fn` selects by ``bound``, the dot product of their first `width` components.

    The helpers are nested so that Spark serialises them by value for the executors.
    """

    def to_dense(vectors_pdf: pd.DataFrame) -> np.ndarray:
        matrix = np.zeros((len(vectors_pdf), HEAD_DIMENSIONS + BUCKETS))
        for row, indices, norms in zip(
            matrix, vectors_pdf["places"], vectors_pdf["norms"]
        ):
            row[indices] = norms
        return matrix[:, :width]

    def search_tile(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        items_pdf = tile_pdf[tile_pdf["asks"]]
        others_pdf = tile_pdf[~tile_pdf["asks"]]
        item_ids = items_pdf["item"].to_numpy()
        other_ids = others_pdf["item"].to_numpy()
        bounds = (
            to_dense(items_pdf)
            @ to_dense(others_pdf).T
            * (item_ids[:, None] != other_ids)
        )
        i, j = np.nonzero(mask_fn(items_pdf, bounds) & (bounds > 0))
        return pd.DataFrame(
            {"item": item_ids[i], "other": other_ids[j], "bound": bounds[i, j]}
        )

    replicated_df = rows.selectExpr(
        "*",
        f"pmod(hash(item), {num_blocks}) AS own",
        f"explode(sequence(0, {num_blocks - 1})) AS met",
    )
    tiled_df = replicated_df.selectExpr(
        "*", "stack(2, own, met, true, met, own, false) AS (row, column, asks)"
    )
    return tiled_df.groupBy("row", "column").applyInPandas(
        search_tile, "item string, other string, bound double"
    )
