"""Frequency tables of multi-valued text columns, from which nearly every statistic is derived.

Strings are counted before they are parsed. Partial aggregation before the shuffle absorbs skew from frequent values
such as port 443, and regexes and casts run once per distinct string instead of once per packet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    isnotnull,
    lit,
    posexplode,
    when,
)

from tracemill.functions.tokens import parse_field_value, evaluate_once, tokens
from tracemill.operators.ordering import sum_by_magnitude_block


def count_cells(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Return the count ``n`` per group, ``field`` and distinct ``cell``, including null cells."""
    return _count_items(_cells(df, keys, fields), keys, fields, "cell")


def count_tokens(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` and parsed ``value`` per group, ``field`` and ``token``. Null cells give a null token."""
    tokens_df = _cells(df, keys, fields).withColumn(
        "token", explode_outer(tokens(col("cell")))
    )
    return _with_parsed_value(_count_items(tokens_df, keys, fields, "token"))


def count_values_partial(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return partial counts ``n`` per group, ``field`` and ``value``, for callers that aggregate further.

    Cells are counted first so that only distinct cells are tokenised. A value may therefore span several rows.
    """
    cell_counts_df = _count_items(
        _cells(df, keys, fields).filter(col("cell") != ""), keys, fields, "cell"
    )
    tokens_df = cell_counts_df.withColumn("token", explode(tokens(col("cell"))))
    return (
        _with_parsed_value(tokens_df)
        .filter(isnotnull("value"))
        .select(*keys, "field", "value", "n")
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` per group, ``field`` and ``value``, merging tokens that parse to the same value.

    Missing and unparseable tokens produce one row with null ``value`` and ``n``, so every group and field is present.
    """
    valid_count = when(isnotnull("value"), col("n"))
    return (
        count_tokens(df, keys, fields)
        .groupBy(*keys, "field", "value")
        .agg(F.sum(valid_count).alias("n"))
    )


def count_values_in_blocks(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` per group, numeric ``field`` and ``value``, bucketed into blocks ordered by value."""
    return sum_by_magnitude_block(
        count_values_partial(df, keys, fields), [*keys, "field"]
    )


def _cells(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    # Identify fields by index until after aggregation, because an index hashes faster than a name.
    return df.select(*keys, posexplode(array(*fields)).alias("field_index", "cell"))


def _count_items(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], item_col: str
) -> DataFrame:
    counts_df = df.groupBy(*keys, "field_index", item_col).agg(count("*").alias("n"))
    return counts_df.select(
        *keys, lit(list(fields))[col("field_index")].alias("field"), item_col, "n"
    )


def _with_parsed_value(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "value", evaluate_once(parse_field_value(col("field"), col("token")))
    )
