"""Rollups of per-trace summaries by day, by month and across the whole archive."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tracemill.functions.names import trace_date, trace_month

# Maps each level, finest first, to a function that derives its period from a trace id or finer-grained period column.
ROLLUP_LEVELS = {
    "trace": col,
    "day": trace_date,
    "month": trace_month,
    "all": lambda _: lit("all"),
}


def roll_up(
    per_trace_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return summaries for each ``level`` (trace, day, month, all), replacing ``trace_id`` with ``period``.

    `merge_fn` aggregates rows with the same period. Each level is built from the previous one, never from packets.
    """
    summary_df = per_trace_df.withColumnRenamed("trace_id", "period")
    level_dfs = [summary_df.withColumn("level", lit("trace"))]
    for level, to_period in list(ROLLUP_LEVELS.items())[1:]:
        summary_df = merge_fn(summary_df.withColumn("period", to_period("period")))
        level_dfs.append(summary_df.withColumn("level", lit(level)))
    return reduce(DataFrame.unionByName, level_dfs)
