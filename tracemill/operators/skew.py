"""Broadcast and salted joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tracemill.sources.scratch import materialize_counted

# At this row count, a lookup table with a few small columns uses tens of megabytes.
MOST_BROADCAST_ROWS = 500_000

ROWS_PER_SALT = 50_000

# Caps the size of the hot-key broadcast. Any key beyond the cap has under 1/10,000 of the rows and is joined
# without salting.
MAX_HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join `rows` to a narrow lookup table, using a broadcast join if it is small and a salted join otherwise.

    `lookup_df` is materialized and counted first. If that has already been done, pass its row count as `size`.
    """
    if size is None:
        lookup_df, size = materialize_counted(lookup_df, "lookup")
    if size <= MOST_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small. Use for joins without hot keys."""
    lookup_df, row_count = materialize_counted(lookup_df, "lookup")
    return broadcast(lookup_df) if row_count <= MOST_BROADCAST_ROWS else lookup_df


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup_df`, salting hot keys. Supports inner, left, semi and anti joins.

    `rows` is read twice and must be mostly distinct, such as the output of an aggregation. Lookup rows are
    replicated only for hot keys.
    """
    hot_keys_df = find_hot_keys(rows, keys)
    return (
        with_salt(rows, hot_keys_df)
        .join(replicate_per_salt(lookup_df, hot_keys_df), [*keys, "salt"], how)
        .drop("salt")
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, with the number of ``salts`` each needs."""
    salt_counts_df = rows.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("salts")
    )
    return (
        salt_counts_df.filter(col("salts") > 1)
        .orderBy(desc("salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def with_salt(rows: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Add a ``salt`` derived from a hash of the row, so that it is deterministic across task retries."""
    salt = pmod(xxhash64(*rows.columns), col("salts"))
    return _with_salt_count(rows, hot_keys_df).select(*rows.columns, salt.alias("salt"))


def replicate_per_salt(lookup_df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Replicate each lookup row once per salt value of its key."""
    salts = sequence(lit(0).cast("long"), col("salts") - 1)
    return _with_salt_count(lookup_df, hot_keys_df).select(
        *lookup_df.columns, explode(salts).alias("salt")
    )


def _with_salt_count(rows: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    keys = [name for name in hot_keys_df.columns if name != "salts"]
    return rows.join(broadcast(hot_keys_df), keys, "left").fillna(1, "salts")
