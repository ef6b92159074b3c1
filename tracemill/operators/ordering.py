"""Running totals, preceding-row aggregates and ranks that scale to groups of any size.

A standard window function sorts a whole group in one task. Here each group is range-partitioned into *blocks*.
Window functions run within blocks, and one summary row per block is used to compute the carry-over from
preceding blocks. Group keys must not be null; wrap nullable keys in a struct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    row_number,
    sequence,
    signum,
    spark_partition_id,
)

from tracemill.sources.scratch import materialize


def with_block_id(df: DataFrame, block_id: Column) -> DataFrame:
    """Add ``block`` from the integer `block_id`, which must be non-decreasing in the sort order."""
    # With a nullable column, Spark would filter only one of its two consumers and compute their input twice.
    return df.withColumn("block", coalesce(block_id, lit(0)))


def with_magnitude_blocks(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``block`` by bucketing `column` on a fixed log scale, without sampling the data.

    Blocks are 4,096 wide near zero and 0.4% of the value at large magnitudes. This suits distinct integers
    such as header fields: ports span 16 blocks, and all finite doubles fewer than 400,000.
    """
    signed_log = signum(column) * log1p(F.abs(column) / 2**20)
    return with_block_id(df, floor(signed_log * 256))


def sum_by_magnitude_block(
    counts_df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ("n",)
) -> DataFrame:
    """Apply `with_magnitude_blocks` to partial counts and sum `columns` per group and ``value``.

    Repartitioning by block lets this aggregation and all later per-block operations share one shuffle.
    """
    block_keys = [*keys, "block"]
    by_value = (
        with_magnitude_blocks(counts_df)
        .repartition(*block_keys)
        .groupBy(*block_keys, "value")
    )
    return by_value.agg(*(F.sum(name).alias(name) for name in columns))


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``block`` by range-partitioning the rows into evenly sized blocks, regardless of their distribution.

    Range boundaries are sampled, so the result is materialized to give every consumer the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id()),
        "blocks",
    )


def with_running_sums(
    blocked_df: DataFrame, keys: Sequence[str], order_by: str, *columns: str
) -> DataFrame:
    """Add the inclusive running sum ``cum_<column>`` and the group's ``total_<column>`` and ``max_<column>``."""
    block_keys = [*keys, "block"]
    preceding_blocks = _preceding_rows_window(keys, "block")
    group_window = preceding_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_block_df = blocked_df.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in columns),
        *(F.max(name).alias(f"max_{name}") for name in columns),
    )
    block_aggs_df = per_block_df.select(
        *block_keys,
        *(
            coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(f"cum_{name}")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in columns),
        *(
            F.max(f"max_{name}").over(group_window).alias(f"max_{name}")
            for name in columns
        ),
    )
    running_window = _preceding_rows_window(block_keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"cum_{name}": col(f"cum_{name}") + F.sum(name).over(running_window)
        for name in columns
    }
    return (
        _join_block_aggregates(blocked_df, block_aggs_df, block_keys)
        .withColumns(running_sums)
        .drop("block")
    )


def with_prior_max(
    blocked_df: DataFrame, keys: Sequence[str], order_by: str, column: str
) -> DataFrame:
    """Add ``prior_max``, the maximum of `column` over the group's preceding rows (null for the first row)."""
    block_keys = [*keys, "block"]
    per_block_df = blocked_df.groupBy(*block_keys).agg(F.max(column).alias(column))
    block_aggs_df = per_block_df.select(
        *block_keys,
        F.max(column).over(_preceding_rows_window(keys, "block")).alias("prior_max"),
    )
    prior_max = greatest(
        "prior_max", F.max(column).over(_preceding_rows_window(block_keys, order_by))
    )
    return (
        _join_block_aggregates(blocked_df, block_aggs_df, block_keys)
        .withColumn("prior_max", prior_max)
        .drop("block")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. `order_by` must not produce ties."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {"block": spark_partition_id(), "serial": monotonically_increasing_id()}
    numbered_df = materialize(sorted_df.withColumns(id_cols), "positions")
    block_keys = [*keys, "block"]
    per_block_df = numbered_df.groupBy(*block_keys).agg(
        count("*").alias("size"), F.min("serial").alias("start")
    )
    rows_before = coalesce(
        F.sum("size").over(_preceding_rows_window(keys, "block")), lit(0)
    )
    offsets_df = per_block_df.select(
        *block_keys, (rows_before - col("start") + 1).alias("shift")
    )
    position = (col("serial") + col("shift")).alias("position")
    return numbered_df.join(offsets_df, block_keys).select(*df.columns, position)


def explode_trailing_windows(df: DataFrame, lookback: int) -> DataFrame:
    """Replicate each row to its own ``position`` and the next `lookback` positions, with the offset as ``age``.

    Grouping the result by position computes a sliding-window aggregate without a sort. Positions beyond the
    last input row can be recognised by having no row of age 0.
    """
    exploded_df = df.withColumn("age", explode(sequence(lit(0), lit(lookback))))
    return exploded_df.withColumn("position", col("position") + col("age"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number as ``position``.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle, so a large group
    is never sent to one partition in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def _join_block_aggregates(
    blocked_df: DataFrame, block_aggs_df: DataFrame, block_keys: list[str]
) -> DataFrame:
    # The downstream window needs a shuffle by block anyway, so a broadcast join would save nothing.
    return blocked_df.join(block_aggs_df.hint("shuffle_hash"), block_keys)


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
