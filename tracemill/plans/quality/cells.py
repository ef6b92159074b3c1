"""Data quality checks for raw cell values that feature extraction silently drops or does not validate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode_outer,
    when,
)

from tracemill.functions.aggregates import total
from tracemill.functions.tokens import parse_field_value, hex_word, number, tokens
from tracemill.operators.counts import count_cells
from tracemill.schema import FLAG_BITS, PACKET_FIELDS, SINGLE_FLAGS
from tracemill.sources.tables import read_packets


def profile_cell_quality(packets: DataFrame) -> DataFrame:
    """Count null and multi-valued cells, and empty, parseable and unparseable tokens, per trace and column."""
    fields = [field for field in PACKET_FIELDS if field != "time_epoch"]
    cells = count_cells(packets, ["trace_id"], fields).withColumn(
        "tokens", tokens(col("cell"))
    )
    token, layer = col("token"), col("layer")
    exploded = (
        cells.withColumn("width", array_size("tokens"))
        .select(
            "trace_id",
            "field",
            "n",
            "width",
            posexplode_outer("tokens").alias("layer", "token"),
        )
        .withColumn("readable", isnotnull(parse_field_value(col("field"), token)))
    )
    return exploded.groupBy("trace_id", "field").agg(
        _count_where(token.isNull() | (layer == 0)).alias("cells"),
        _count_where(token.isNull()).alias("null_cells"),
        _count_where(layer == 1).alias("multi_cells"),
        coalesce(F.max("width"), lit(0)).alias("max_tokens"),
        _count_where(token == "").alias("empty_tokens"),
        _count_where(col("readable")).alias("value_tokens"),
        _count_where((token != "") & ~col("readable")).alias("unreadable_tokens"),
    )


def compare_flags(packets: DataFrame) -> DataFrame:
    """Compare each header's TCP flag columns with its flags bitmask and count the results per trace and flag."""
    flag_columns = [col(f"tcp_flags_{flag}").alias(flag) for flag in SINGLE_FLAGS]
    combinations = packets.groupBy("trace_id", "tcp_flags", *flag_columns).agg(
        count("*").alias("n")
    )
    cells = combinations.unpivot(
        ["trace_id", "tcp_flags", "n"], list(SINGLE_FLAGS), "flag", "cell"
    )
    bitmask_tokens, column_tokens = (
        tokens(coalesce(name, lit(""))) for name in ("tcp_flags", "cell")
    )
    token_pairs = arrays_zip(bitmask_tokens, column_tokens)
    headers = cells.select(
        "trace_id", "flag", "n", inline(token_pairs).alias("word", "own")
    )

    bit = map_from_arrays(lit(list(FLAG_BITS)), lit(list(FLAG_BITS.values())))[
        col("flag")
    ]
    parsed = headers.withColumns(
        {
            "word": hex_word(col("word")).bitwiseAND(bit) != 0,
            "own": number(col("own")) == 1,
        }
    )
    bitmask_flag = col("word")
    column_flag = col("own")
    return parsed.groupBy("trace_id", "flag").agg(
        _count_where(bitmask_flag.isNotNull() & column_flag.isNotNull()).alias(
            "compared"
        ),
        _count_where(bitmask_flag != column_flag).alias("mismatches"),
        _count_where(bitmask_flag.isNotNull() & column_flag.isNull()).alias(
            "word_only"
        ),
        _count_where(bitmask_flag.isNull() & column_flag.isNotNull()).alias(
            "column_only"
        ),
    )


def _count_where(condition: Column) -> Column:
    return total(when(condition, col("n")))


def cell_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much raw text feature extraction drops, per trace and column."""
    return profile_cell_quality(read_packets(spark, data_dir))


def flag_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report TCP flag inconsistencies that make a trace's flag shares unreliable."""
    return compare_flags(read_packets(spark, data_dir))
