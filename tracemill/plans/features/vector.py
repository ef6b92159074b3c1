"""Compute feature vectors: 117 statistics per group of packets, for all groups in a single query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    isnotnull,
    posexplode_outer,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from tracemill.functions.aggregates import most_frequent_value, total
from tracemill.functions.tokens import number, tokens
from tracemill.operators.counts import count_values_in_blocks, count_tokens
from tracemill.operators.statistics import profile_distribution
from tracemill.schema import (
    ADDRESS_FIELDS,
    FEATURE_SCHEMA,
    MEASURED_FIELDS,
    PROTOCOLS,
    SINGLE_FLAGS,
)

# Maps each packet kind counted by `count_packets_by_kind` to the count column used as its share's denominator.
SHARE_DENOMINATORS = {
    **dict.fromkeys(PROTOCOLS, "packets"),
    **dict.fromkeys(("ipv4", "ipv6"), "versions"),
    **dict.fromkeys(SINGLE_FLAGS, "tcp"),
}


def compute_feature_vectors(
    packets: DataFrame, keys: Sequence[str] = ("trace_id",)
) -> DataFrame:
    """Return one row per group with the non-null grouping `keys` and the `FEATURE_SCHEMA` columns.

    A field without values has null statistics and zero counts. A share with a zero denominator, the entropy of a
    single value and a count that overflows its column type are null.
    """
    keys = list(keys)
    profiles = profile_distribution(
        count_values_in_blocks(packets, keys, MEASURED_FIELDS), [*keys, "field"]
    )
    field_stats = profiles.unionByName(
        profile_addresses(packets, keys), allowMissingColumns=True
    )
    stats_struct = struct(
        *(name for name in field_stats.columns if name not in (*keys, "field"))
    )
    pivoted = (
        field_stats.groupBy(*keys)
        .pivot("field", [*MEASURED_FIELDS, *ADDRESS_FIELDS])
        .agg(first(stats_struct))
    )
    aggregates = pivoted.join(count_packets_by_kind(packets, keys), keys)
    expressions = _feature_expressions()
    return aggregates.selectExpr(
        *keys,
        *(
            f"try_cast({expressions[f.name]} AS {f.dataType.simpleString()}) {f.name}"
            for f in FEATURE_SCHEMA
        ),
    )


def feature_rows(
    vectors: DataFrame, *id_columns: str, schema: StructType = FEATURE_SCHEMA
) -> DataFrame:
    """Unpivot to one row per vector and ``feature``, with the value in the int, double or array column by type."""
    templates = {
        "int": "bigint({}), NULL, NULL",
        "bigint": "{}, NULL, NULL",
        "double": "NULL, {}, NULL",
    }
    stack_args = ", ".join(
        f"'{field.name}', "
        + templates.get(field.dataType.simpleString(), "NULL, NULL, {}").format(
            field.name
        )
        for field in schema
    )
    return vectors.selectExpr(
        *id_columns,
        f"stack({len(schema)}, {stack_args}) AS (feature, int_value, double_value, array_value)",
    )


def count_packets_by_kind(packets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each kind in `SHARE_DENOMINATORS` per group, along with the denominators ``packets`` and ``versions``.

    ``packets`` counts rows whose entire frame length field is numeric, while the kinds count every nested header,
    so shares can exceed 1. The input columns are correlated and have few distinct combinations, so rows are
    pre-aggregated and only those combinations are tokenized and parsed.
    """
    fields = ["ip_proto", "ip_version", *(f"tcp_flags_{flag}" for flag in SINGLE_FLAGS)]
    combinations = packets.groupBy(*keys, *fields).agg(
        count("*").alias("n"), count(number(col("frame_len"))).alias("sized")
    )
    unpivoted = combinations.unpivot([*keys, "n", "sized"], fields, "field", "cell")
    exploded = unpivoted.select(
        "*", posexplode_outer(tokens(col("cell"))).alias("layer", "token")
    )
    conditions = {
        "versions": "field = 'ip_version' AND token IS NOT NULL",
        **{
            f"ipv{version}": f"field = 'ip_version' AND token = '{version}'"
            for version in (4, 6)
        },
        **{
            name: f"field = 'ip_proto' AND value = {code}"
            for name, code in PROTOCOLS.items()
        },
        **{flag: f"field = 'tcp_flags_{flag}' AND value = 1" for flag in SINGLE_FLAGS},
    }
    return (
        exploded.withColumn("value", number(col("token")))
        .groupBy(*keys)
        .agg(
            expr(
                "sum(if(field = 'ip_proto' AND coalesce(layer, 0) = 0, sized, 0)) AS packets"
            ),
            *(
                expr(f"sum(if({condition}, n, 0)) AS {kind}")
                for kind, condition in conditions.items()
            ),
        )
    )


def profile_addresses(packets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``num_distinct`` tokens, the ``most_used`` address and ``frac_most_used`` per group and address field.

    Address cardinality can be as high as the packet count, so addresses are only counted, never sorted.
    """
    top_count = F.max(when(isnotnull("value"), col("n")))
    return (
        count_value_usage(packets, keys, ADDRESS_FIELDS)
        .groupBy(*keys, "field")
        .agg(
            F.sum("spellings").alias("num_distinct"),
            most_frequent_value("value").alias("most_used"),
            try_divide(top_count, F.sum("n")).alias("frac_most_used"),
        )
    )


def count_value_usage(
    packets: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Count distinct tokens (``spellings``) and occurrences (``n``) per group, field and ``value``.

    The sum of ``n`` is the denominator for shares. Tokens with a null value are grouped into one row, whose ``n``
    includes only those that count towards the denominator.
    """
    return (
        count_tokens(packets, keys, fields)
        .groupBy(*keys, "field", "value")
        .agg(
            count("token").alias("spellings"),
            total(when(_is_in_denominator(), col("n"))).alias("n"),
        )
    )


def _is_in_denominator() -> Column:
    # The three denominators differ intentionally, for compatibility with existing feature archives.
    return expr(
        "CASE field WHEN 'ip_src' THEN token IS NOT NULL WHEN 'ip_dst' THEN token != '' "
        "ELSE value IS NOT NULL END"
    )


def _feature_expressions() -> dict[str, str]:
    """Map each feature to a SQL expression over the packet counts and the statistics struct named after each field."""
    expressions = {"vol": "coalesce(frame_len.total, 0)", "num_pkts": "packets"}
    for field in MEASURED_FIELDS + ADDRESS_FIELDS:
        expressions[f"num_{field}"] = f"coalesce({field}.num_distinct, 0)"
        for aggregate in ("min", "max", "avg", "var", "stdev"):
            expressions[f"{aggregate}_{field}"] = f"{field}.{aggregate}_value"
        for statistic in ("percentiles", "entropy", "most_used", "frac_most_used"):
            expressions[f"{statistic}_{field}"] = f"{field}.{statistic}"
    shares = {
        kind: f"try_divide({kind}, {denominator})"
        for kind, denominator in SHARE_DENOMINATORS.items()
    }
    expressions |= {f"num_{protocol}_pkts": protocol for protocol in PROTOCOLS}
    expressions |= {f"frac_{protocol}_pkts": shares[protocol] for protocol in PROTOCOLS}
    expressions |= {f"frac_tcp_flags_{flag}": shares[flag] for flag in SINGLE_FLAGS}
    return expressions | {"frac_ipv4": shares["ipv4"], "frac_ipv6": shares["ipv6"]}
