"""Weighted source mixing with a curriculum, where the weights change over the course of training.

A source's *schedule* lists its weight at evenly spaced points from the start of training to the end, with linear
interpolation in between. The integral of the schedule determines the source's token target, and the integral up to a
point gives its cumulative demand. Inverting the cumulative demand gives each document's position in the stream.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tracemill.operators.ordering import with_block_id, with_running_sums
from tracemill.operators.skew import broadcast_if_small
from tracemill.sources.scratch import materialize

# Shuffle each source in this many blocks so that no single task has to sort an entire source.
BLOCKS_PER_SOURCE = 1024


class Mix(NamedTuple):
    """The training `stream`, plus `targets` with the ``source_size`` and token ``target`` of each ``source``."""

    stream: DataFrame
    targets: DataFrame


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    token_count: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> Mix:
    """Sample `budget` times the total tokens of `docs` (``doc_id``, ``source``), sizing documents by `token_count`.

    `schedules` has one row per ``source`` with its ``schedule``. Each source is capped at `max_epochs` times its size,
    and any shortfall is redistributed to the other sources by weight. A source is read in a seeded random order,
    repeated every epoch, and stops within half a document of its target.

    The stream has one row per sampled occurrence of a document, range-sorted by ``position``: the fraction of training
    completed at the document's midpoint. Existing ``size``, ``epoch`` and ``position`` columns are overwritten.

    A null source is treated as a regular source. Documents with a null or non-positive size and sources without a
    positive weight are never sampled; null and negative weights count as 0. Duplicate rows and null ids are sampled
    like any other row, and ties in position are broken by id. Empty input returns an empty mix.
    """
    shuffle_key = xxhash64(lit(seed), "doc_id")
    sized_docs = docs.select(
        struct("source").alias("key"),
        greatest(token_count.cast("long"), lit(0)).alias("size"),
        struct(shuffle_key, "doc_id").alias("order"),
        struct("*").alias("row"),
    )
    source_sizes = sized_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "key", "left").fillna(
            0, "weight"
        ),
        "sources",
    )
    token_cap = col("source_size") * float(max_epochs)
    sources = sources.withColumn(
        "target",
        least(
            token_cap,
            col("weight") * _solve_tokens_per_weight(sources, budget, token_cap),
        ),
    )

    blocked_docs = with_block_id(
        sized_docs, pmod(xxhash64("order"), lit(BLOCKS_PER_SOURCE))
    )
    midpoint_offset = (
        col("epoch") * col("source_size") + col("cum_size") - col("size") / 2
    )
    sampled_docs = (
        with_running_sums(blocked_docs, ["key"], "order", "size")
        .join(broadcast_if_small(sources), "key")
        .withColumn(
            "epoch", explode(sequence(lit(0), lit(max(math.ceil(max_epochs), 1) - 1)))
        )
        .filter((col("size") > 0) & (midpoint_offset < col("target")))
        .withColumn(
            "position",
            _invert_cumulative_demand(midpoint_offset / col("target") * col("weight")),
        )
    )
    added_cols = ["size", "epoch", "position"]
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    stream = sampled_docs.select(*passthrough_cols, *added_cols).orderBy(
        "position", "doc_id"
    )
    return Mix(stream, sources.select("key.source", "source_size", "target"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``knots``, the cumulative ``demand`` at each knot, and the total integral as ``weight``."""
    weights = transform(
        "schedule", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    knots = when(size("schedule") == 1, concat(weights, weights)).otherwise(weights)
    n_segments = size("knots") - 1
    areas = zip_with(
        F.slice("knots", 1, n_segments),
        F.slice("knots", 2, n_segments),
        lambda a, b: (a + b) / 2 / n_segments,
    )
    demand = aggregate(
        areas,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, array_max(acc) + area),
    )
    return (
        schedules.filter(size("schedule") > 0)
        .groupBy(struct("source").alias("key"))
        .agg(F.max(knots).alias("knots"))
        .withColumn("demand", demand)
        .withColumn("weight", array_max("demand"))
    )


def _solve_tokens_per_weight(
    sources: DataFrame, budget: float, token_cap: Column
) -> float:
    """Find the tokens per unit weight that use up the budget, water-filling until no new source hits `token_cap`."""
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * tokens_per_weight >= token_cap
        remaining_tokens, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, token_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped == prev_n_capped:
            return tokens_per_weight
        tokens_per_weight = max(tokens_per_weight, remaining_tokens / uncapped_weight)
        prev_n_capped = n_capped


def _invert_cumulative_demand(demand: Column) -> Column:
    """Return the position in [0, 1] where the schedule's integral, a quadratic in each segment, reaches `demand`."""
    n_segments = size("knots") - 1
    segment = (
        least(
            size(F.filter("demand", lambda knot_demand: knot_demand <= demand)),
            n_segments,
        )
        - 1
    )
    residual = (demand - get("demand", segment)) * n_segments
    intercept = get("knots", segment)
    slope = get("knots", segment + 1) - get("knots", segment)
    fraction = try_divide(
        2 * residual,
        intercept
        + sqrt(greatest(intercept * intercept + 2 * slope * residual, lit(0.0))),
    )
    return (segment + coalesce(fraction, lit(0.0))) / n_segments
